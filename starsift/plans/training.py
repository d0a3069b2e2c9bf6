"""Queries that fit, apply and compare sentiment classifiers."""

from dataclasses import asdict

from pyspark.ml import classification
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, map_keys, map_values, when

from starsift.jobs import retraining, training
from starsift.jobs.feed import refresh_gold
from starsift.jobs.ingestion import build_gold, refine
from starsift.jobs.training import TrainingSetup
from starsift.ml import studies
from starsift.ml.dataset import Dataset
from starsift.ml.evaluation import (
    SCORES,
    compute_confusion_matrix,
    compute_macro_scores,
)
from starsift.ml.models import load_model, read_coefficients
from starsift.ml.naive_bayes import top_discriminative_terms
from starsift.ml.variants import (
    BAYES_VARIANTS,
    STANDARD_VARIANTS,
    VARIANTS_BY_NAME,
    Variant,
)
from starsift.operators.gold import with_plain_text
from starsift.operators.silver import to_silver
from starsift.plans import inputs
from starsift.plans.inputs import TEXT_COL, Site
from starsift.schemas import GOLD_COLUMNS
from starsift.sources import layers
from starsift.sources.tables import table_path
from starsift.sources.workspace import materialize
from starsift.tracking.registry import ModelRegistry

_LOGISTIC = VARIANTS_BY_NAME["LR_C1"].classifier


def _predict_test_split(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    model = VARIANTS_BY_NAME[variant].classifier.fit(
        inputs.load_dataset(spark, data_dir)
    )
    test_df = inputs.load_split_reviews(spark, data_dir).filter(col("split") == "test")
    return model.score(test_df, TEXT_COL).drop(TEXT_COL, "split")


def _load_training_sample(spark: SparkSession, data_dir: str) -> Dataset:
    return TrainingSetup(TEXT_COL).load(spark, table_path(data_dir, "labelled_reviews"))


def _param_columns() -> tuple[Column, Column]:
    value = map_values("params")[0].cast("double")
    return map_keys("params")[0].alias("param_name"), value.alias("param_value")


def _tag_columns(**types: str) -> list[Column]:
    return [
        col("tags")[name].cast(data_type).alias(name)
        for name, data_type in types.items()
    ]


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate, log and save the eleven standard variants on a 40% sample of the reviews."""
    site = Site.new(spark, "training")
    dataset = _load_training_sample(spark, data_dir)
    results = training.run_sweep(dataset, site.store, site.path("models"))
    return results.select("model_name", *_param_columns(), "n_train", "n_test", *SCORES)


def run_reproduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the standard variants, rerun them from logged metadata alone, and compare results."""
    site = Site.new(spark, "training")
    training.run_sweep(
        _load_training_sample(spark, data_dir), site.store, site.path("models")
    )
    run_ids = [run.run_id for run in site.store.runs().collect()]
    weighting = when(col("tags")["balanced"].cast("boolean"), "balanced").otherwise(
        "none"
    )
    return retraining.reproduce_runs(site.store, run_ids, site.path("models")).select(
        col("run_name").alias("model_name"),
        *_param_columns(),
        *_tag_columns(max_iterations="int"),
        weighting.alias("weighting"),
        *_tag_columns(
            seed="int",
            sample_fraction="double",
            test_fraction="double",
            max_terms="int",
        ),
        *_tag_columns(n_train="bigint", n_test="bigint"),
        col("metrics")["f1_score"].alias("f1_score"),
        "repeated_f1",
        "changed_predictions",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on gold, apply the feed, retrain, and promote the new model if it is better."""
    site = Site.new(spark, "training")
    registry = ModelRegistry(spark, site.path("registry"))

    def retrain() -> None:
        gold = layers.read_layer(spark, site.folders.gold)
        variant = VARIANTS_BY_NAME["LR_C1"]
        retraining.retrain(gold, variant, registry, site.store, site.path("models"))

    reviews = to_silver(inputs.bronze(spark, data_dir), needed=GOLD_COLUMNS)
    build_gold(reviews, site.folders.gold, site.store, by_month=True)
    retrain()
    refresh_gold(inputs.feed(spark, data_dir), site.folders.gold)
    retrain()
    return retraining.get_latest_scores(registry, site.store).select(
        "model_version",
        *_tag_columns(n_train="bigint", n_terms="int", n_test="bigint"),
        *[col("metrics")[name].alias(name) for name in SCORES],
        "registry_tag",
    )


def single_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one logistic regression experiment with C = 5, and return its logged params and metrics."""
    site = Site.new(spark, "training")
    variant = VARIANTS_BY_NAME["LR_C5"]
    dataset = inputs.load_dataset(spark, data_dir)
    result = training.run_experiment(
        variant.name,
        variant.classifier,
        variant.params,
        dataset,
        site.store,
        site.path("models"),
    )
    records = site.store.records([result.run.run_id]).filter(
        col("kind").isin("param", "metric")
    )
    value = coalesce("num_value", col("str_value").try_cast("double"))
    return records.select("run_name", "kind", "entry_name", value.alias("entry_value"))


def complement_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank MLlib's complement naive Bayes (for imbalanced classes) against the standard variants."""
    estimator = classification.NaiveBayes(modelType="complement", smoothing=1.0)
    variant = Variant("CNB_alpha1", estimator, {"alpha": estimator.getSmoothing()})
    site = Site.new(spark, "training")
    dataset = inputs.load_dataset(spark, data_dir)
    variants = [variant, *STANDARD_VARIANTS]
    ranked = training.with_rank(
        training.run_sweep(dataset, site.store, site.path("models"), variants)
    )
    return ranked.select(
        "model_name", *_param_columns(), "n_train", "n_test", *SCORES, "model_rank"
    )


def reviews_to_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, train on a stratified split without sampling, and register the best model."""
    site = Site.new(spark, "training")
    gold = refine(inputs.bronze(spark, data_dir), site.folders, site.store)
    setup = TrainingSetup("plain_text", sample_fraction=1, stratified=True)
    texts = with_plain_text(gold).select("review_id", "plain_text", "sentiment_label")
    dataset = setup.prepare(materialize(texts))
    results = training.run_sweep(dataset, site.store, site.path("models"))
    ranked = training.register_best(
        results, ModelRegistry(spark, site.path("registry")), setup
    )
    return ranked.select(
        "model_name", "n_train", "n_test", *SCORES, "model_rank", "registered"
    )


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes with alpha 1, and return its log probabilities and log priors."""
    coefficients = read_coefficients(
        spark, inputs.fit_and_save_model(spark, data_dir, "NB_alpha1")
    )
    return coefficients.withColumnsRenamed(
        {"coefficient": "log_prob", "intercept": "log_prior"}
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment on the test set using naive Bayes with alpha 0.2."""
    predictions = _predict_test_split(spark, data_dir, "NB_alpha02")
    return predictions.withColumnRenamed("decision_score", "log_score")


def naive_bayes_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four naive Bayes smoothing values, fitting all models from one shared aggregation."""
    site = Site.new(spark, "training")
    dataset = inputs.load_dataset(spark, data_dir)
    results = training.run_sweep(
        dataset, site.store, site.path("models"), BAYES_VARIANTS
    )
    alpha = col("params")["alpha"].cast("double").alias("alpha")
    return results.select("model_name", alpha, "n_test", *SCORES)


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes model's 20 most discriminative terms for each label."""
    return top_discriminative_terms(
        read_coefficients(
            spark, inputs.fit_and_save_model(spark, data_dir, "NB_alpha1")
        )
    )


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression with C = 1, and return its coefficients."""
    return read_coefficients(spark, inputs.fit_and_save_model(spark, data_dir, "LR_C1"))


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of the held-out reviews with class-balanced logistic regression."""
    return _predict_test_split(spark, data_dir, "LR_C1")


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit squared-hinge linear SVMs with C = 1, and return their coefficients."""
    return read_coefficients(
        spark, inputs.fit_and_save_model(spark, data_dir, "SVM_OVR_C1")
    )


def linear_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment on the test set using a linear SVM."""
    return _predict_test_split(spark, data_dir, "SVM_OVR_C1")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a logistic regression model with its vocabulary, then reload it to score all of gold."""
    path = Site.new(spark, "scoring").path("predictions")
    columns = ["review_id", "product_id", "sentiment_label", "clean_text"]
    model_path = inputs.fit_and_save_model(spark, data_dir, "LR_C1")
    training.score_reviews(inputs.gold(spark, data_dir, columns), model_path, path)
    return layers.read_layer(spark, path).drop("decision_score")


def category_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a saved logistic regression on gold by category to find where it underperforms."""
    model = load_model(spark, inputs.fit_and_save_model(spark, data_dir, "LR_C1"))
    group_cols = ["product_category"]
    gold = inputs.gold(spark, data_dir, [*group_cols, "sentiment_label", "clean_text"])
    return compute_macro_scores(
        compute_confusion_matrix(model.score(gold, "clean_text"), group_cols),
        group_cols,
    )


def class_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class logistic regression metrics with and without balanced class weights."""
    return studies.compare_weighting(
        inputs.labelled(spark, data_dir), TEXT_COL, _LOGISTIC
    )


def split_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each model family's F1 varies across four train/test splits."""
    variants = [
        VARIANTS_BY_NAME[name] for name in ("LR_C1", "SVM_OVR_C1", "NB_alpha02")
    ]
    return studies.scores_across_splits(
        inputs.labelled(spark, data_dir), TEXT_COL, variants, studies.STABILITY_SEEDS
    ).select("model_name", "split_seed", "n_train", "n_test", "f1_score", "f1_range")


def sample_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model trained on a 40% sample with one trained on the full training set."""
    reviews = inputs.labelled(spark, data_dir)
    return studies.compare_sample_sizes(reviews, TEXT_COL, _LOGISTIC, [40, 100])


def iteration_cap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression convergence under three iteration limits."""
    reviews = inputs.labelled(spark, data_dir)
    return studies.compare_iteration_limits(
        reviews, TEXT_COL, _LOGISTIC, [10, 100, 5_000]
    )


def final_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the variant to deploy by F1, worst-class performance, stability and training cost.

    All eleven standard variants are refitted on four splits. The best is flagged as `selected`,
    then fitted on the default split, logged, saved and registered. Its row has `model_version` set.
    """
    scores = studies.scores_across_splits(
        inputs.labelled(spark, data_dir),
        TEXT_COL,
        STANDARD_VARIANTS,
        studies.STABILITY_SEEDS,
    )
    ranking = materialize(studies.select_model(scores))
    selected = [
        VARIANTS_BY_NAME[row.model_name] for row in ranking.filter("selected").collect()
    ]
    site = Site.new(spark, "training")
    dataset = inputs.load_dataset(spark, data_dir)
    results = training.run_sweep(dataset, site.store, site.path("models"), selected)
    registry = ModelRegistry(spark, site.path("registry"))
    registry.register(
        results.withColumnRenamed("model_name", "run_name"),
        "Sentiment classifier with the best blend of F1, robustness, stability and cost",
        {"chosen_by": "selection_score", **asdict(studies.SelectionWeights())},
    )
    versions = registry.versions().selectExpr("run_name AS model_name", "model_version")
    return ranking.join(versions, "model_name", "left")
