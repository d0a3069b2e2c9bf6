"""Retrain on new data to replace the current model, or on the same data to reproduce a run."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    map_contains_key,
    map_from_arrays,
)

from starsift.jobs.training import TrainingSetup, run_experiment, run_sweep
from starsift.ml.dataset import Dataset
from starsift.ml.evaluation import (
    SCORES,
    compute_confusion_matrix,
    compute_macro_scores,
)
from starsift.ml.features import Vectorizer
from starsift.ml.models import load_model
from starsift.ml.variants import Variant, classifier_from_tags, settings_from_tags
from starsift.operators.columns import union_by_name
from starsift.operators.keys import first_per_key
from starsift.operators.sampling import stable_split
from starsift.sources import files
from starsift.sources.workspace import materialize
from starsift.tracking.registry import REJECTED_TAG, ModelRegistry
from starsift.tracking.store import FINISHED, RunStore

# Macro averages of identical predictions can differ by this much due to summation order.
_FLOAT_TOLERANCE = 1e-12
# Tags that a re-evaluation run inherits from the model's training run.
_FIT_TAGS = ("n_train", "n_terms", "family")


def retrain(
    gold: DataFrame,
    variant: Variant,
    registry: ModelRegistry,
    store: RunStore,
    models_path: str,
) -> bool:
    """Fit `variant` on `gold`, register it as the next version and return whether it was promoted.

    The first version always becomes current. A later one must beat the current model's macro F1 on
    the same held-out reviews, or it is registered as rejected. The split is keyed on review id, so
    no version created here has been trained on a held-out review.
    """
    data = Dataset.prepare(stable_split(gold), "clean_text")
    _, path, run = run_experiment(
        variant.name, variant.classifier, variant.params, data, store, models_path
    )
    tags = {"chosen_by": "f1_score", **variant.settings}
    is_current = (col("experiment") == store.experiment) & (
        col("registry_tag") == "current"
    )
    if current := registry.versions().filter(is_current).first():
        current_f1 = _reevaluate_model(current, data, store)
        if (
            current_f1 is None
            or run.metrics["f1_score"] <= current_f1 + _FLOAT_TOLERANCE
        ):
            tags[REJECTED_TAG] = (
                f"Version {current.model_version} reached a macro F1 of {current_f1}"
            )

    details = {"f1_score": col("metrics")["f1_score"], "model_path": lit(path)}
    description = f"{variant.name} fitted on {data.n_train:,} gold reviews"
    registry.register(store.runs([run.run_id]).withColumns(details), description, tags)
    return REJECTED_TAG not in tags


def _reevaluate_model(version: Row, data: Dataset, store: RunStore) -> float | None:
    """Evaluate a saved model on the test split of `data`, log the run and return its macro F1."""
    fit_run = store.runs([version.run_id]).first()
    tags = {name: fit_run.tags.get(name) for name in _FIT_TAGS} if fit_run else {}
    tags |= {"scores_run": version.run_id, "n_test": data.n_test}
    with store.ending(
        store.start(version.run_name, fit_run and fit_run.params, tags)
    ) as run:
        model = load_model(data.spark, version.model_path)
        predictions = model.score(data.texts.filter("split = 'test'"), "text")
        run.metrics.update(
            compute_macro_scores(compute_confusion_matrix(predictions))
            .select(*SCORES)
            .first()
            .asDict()
        )
    return run.metrics["f1_score"]


def get_latest_scores(registry: ModelRegistry, store: RunStore) -> DataFrame:
    """Return each version, its `registry_tag` and the tags and metrics of its latest evaluation."""
    fit_run_id = coalesce(col("tags")["scores_run"].cast("bigint"), "run_id")
    eval_runs = (
        store.runs()
        .filter(col("run_status") == FINISHED)
        .withColumn("run_id", fit_run_id)
    )
    versions = registry.versions().select("run_id", "model_version", "registry_tag")
    return versions.join(
        first_per_key(eval_runs, ["run_id"], [desc("started_at")]), "run_id"
    )


def reproduce_runs(
    store: RunStore, run_ids: Sequence[int], models_path: str
) -> DataFrame:
    """Rerun sampling, splitting, vectorisation and fitting using only the runs' logged metadata.

    Each rerun is a new run tagged `repeat_of`. Returns the original runs with `repeat_id`,
    `repeated_f1` and `changed_predictions`, the number of test reviews on which the two saved
    models disagree.
    """
    originals = store.runs(run_ids).filter(col("run_status") == FINISHED)
    runs = originals.filter(map_contains_key("tags", "input")).collect()
    if not runs or len(runs) < len(set(run_ids)):
        raise ValueError(
            "A run that did not finish or does not name its input cannot be repeated"
        )
    sweeps = defaultdict(list)
    for run in sorted(runs, key=lambda run: run.started_at):
        sweeps[run.tags["input"], settings_from_tags(TrainingSetup, run.tags)].append(
            run
        )

    # Use a new folder so that the reruns cannot reuse an already trained model.
    folder = files.create_unique_folder(store.spark, models_path, "repeat")
    reruns = [
        _reproduce_sweep(sweep_runs, setup.load(store.spark, source), store, folder)
        for (source, setup), sweep_runs in sweeps.items()
    ]
    return originals.join(union_by_name(*reruns), "run_id")


def _reproduce_sweep(
    runs: list[Row], data: Dataset, store: RunStore, folder: str
) -> DataFrame:
    variants = [
        Variant(
            run.run_name,
            classifier_from_tags(run.tags),
            run.params,
            {"repeat_of": run.run_id},
        )
        for run in runs
    ]
    results = materialize(run_sweep(data, store, folder, variants))
    new_paths = dict(results.select("model_name", "model_path").collect())
    path_pairs = [(run.tags["model_path"], new_paths[run.run_name]) for run in runs]

    def lookup_by_name(values: list[int]) -> Column:
        names = lit([run.run_name for run in runs])
        return map_from_arrays(names, lit(values))[col("model_name")].cast("bigint")

    return results.select(
        lookup_by_name([run.run_id for run in runs]).alias("run_id"),
        col("run_id").alias("repeat_id"),
        col("f1_score").alias("repeated_f1"),
        lookup_by_name(_count_prediction_mismatches(path_pairs, data)).alias(
            "changed_predictions"
        ),
    )


def _count_prediction_mismatches(
    path_pairs: list[tuple[str, str]], data: Dataset
) -> list[int]:
    """Count differing test predictions for each pair of saved linear models, in a single pass."""
    texts = data.texts.filter("split = 'test'")
    vectorizers: list[Vectorizer] = []

    def predict_label(path: str) -> Column:
        model = load_model(data.spark, path)
        if model.vectorizer not in vectorizers:
            vectorizers.append(model.vectorizer)
        features_col = f"features_{vectorizers.index(model.vectorizer)}"
        return model.prediction(data.spark, features_col).predicted_label

    counts = [
        count_if(predict_label(left) != predict_label(right))
        for left, right in path_pairs
    ]
    for index, vectorizer in enumerate(vectorizers):
        texts = vectorizer.transform(texts, "text", f"features_{index}")
    return list(texts.agg(*counts).first())
