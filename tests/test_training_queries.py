"""Test training queries with no SQL equivalent by their accuracy on held-out sample reviews."""

import math
from functools import cache

import pytest
from starsift.ml.variants import VARIANTS_BY_NAME
from starsift.plans import training
from starsift.plans.features_sql import TFIDF_FEATURES
from starsift.plans.ingestion_sql import (
    GOLD_INCREMENTAL_REFRESH,
    GOLD_INGESTION,
    LAYER_CTES,
)
from starsift.plans.sentiment_sql import STRIP_SPECIAL_CHARACTERS
from starsift.plans.training_sql import NAIVE_BAYES_SWEEP
from tests import dense
from tests.support import run_sql, sample_dir


@pytest.fixture(scope="module")
def result(spark):
    return cache(lambda query: query(spark, sample_dir("sf0.01")).toPandas())


def sql(statement):
    return run_sql(statement, sample_dir("sf0.01")).to_pandas()


def macro_f1(predictions):
    pairs = list(zip(predictions.sentiment_label, predictions.predicted_label))
    return dense.macro_scores(pairs)[2]


@pytest.mark.parametrize(
    ("fit", "predict"),
    [
        (training.logistic_regression_fit, training.logistic_regression_predictions),
        (training.linear_svm_fit, training.linear_svm_predictions),
    ],
)
def test_predictions_match_scores_from_fitted_coefficients(result, fit, predict):
    predictions = result(predict).set_index("review_id")
    terms = sql(TFIDF_FEATURES).query("split == 'test'").merge(result(fit), on="term")
    per_label = terms.eval("part = weight * coefficient").groupby(
        ["review_id", "sentiment_label"]
    )
    scores = (per_label.part.sum() + per_label.intercept.first()).unstack()

    assert (
        predictions.predicted_label[scores.index].tolist()
        == scores.idxmax(axis=1).tolist()
    )
    assert predictions.decision_score[scores.index].values == pytest.approx(
        scores.max(axis=1)
    )
    assert macro_f1(predictions) >= 0.6


def test_model_training_sweeps_all_standard_variants(result):
    sweep = result(training.model_training).set_index("model_name")
    assert {
        name: {row.param_name: row.param_value} for name, row in sweep.iterrows()
    } == {name: variant.params for name, variant in VARIANTS_BY_NAME.items()}
    [(n_train, n_test)] = set(zip(sweep.n_train, sweep.n_test))
    assert n_train + n_test == pytest.approx(1_600, abs=155)
    assert n_test == math.ceil((n_train + n_test) / 5)
    assert sweep.f1_score.max() >= 0.55


def test_single_experiment_reports_params_and_metrics(result):
    entries = (
        result(training.single_experiment).set_index(["kind", "entry_name"]).entry_value
    )
    assert entries["param"].to_dict() == {"C": 5}
    assert set(entries["metric"].index) == {"precision", "recall", "f1_score"}
    assert entries["metric", "f1_score"] >= 0.6


def test_complement_nb_baseline_is_ranked_with_standard_variants(result):
    ranked = result(training.complement_bayes_baseline).set_index("model_name")
    assert set(ranked.index) == {"CNB_alpha1", *VARIANTS_BY_NAME}
    assert ranked.sort_values("model_rank").f1_score.is_monotonic_decreasing
    naive_bayes_f1 = sql(NAIVE_BAYES_SWEEP).set_index("alpha").f1_score[1]
    assert ranked.f1_score["NB_alpha1"] == pytest.approx(naive_bayes_f1)
    assert naive_bayes_f1 < ranked.f1_score["CNB_alpha1"] < ranked.f1_score["LR_C1"]


def test_training_runs_are_reproducible(result):
    runs = result(training.run_reproduction).set_index("model_name")
    sweep = result(training.model_training).set_index("model_name")
    assert runs.f1_score.to_dict() == pytest.approx(sweep.f1_score.to_dict())
    assert runs.repeated_f1.tolist() == pytest.approx(runs.f1_score.tolist())
    assert set(runs.changed_predictions) == {0}
    data_params = zip(
        runs.seed, runs.sample_fraction, runs.test_fraction, runs.max_terms
    )
    assert set(data_params) == {(42, 0.4, 0.2, 50_000)}
    fit_params = zip(runs.index.str[:2], runs.weighting, runs.max_iterations.fillna(0))
    assert set(fit_params) == {
        ("LR", "balanced", 5_000),
        ("SV", "none", 5_000),
        ("NB", "none", 0),
    }


def test_retraining_evaluates_both_versions_on_refreshed_test_set(result):
    old, new = (
        result(training.retrain_and_promote).sort_values("model_version").itertuples()
    )
    is_test = "('0x' || md5('split:42:' || review_id)[:8])::BIGINT % 10000 < 2000"
    counts_before, counts_after = (
        sql(f"SELECT {is_test} AS is_test FROM ({gold_sql})").is_test.value_counts()
        for gold_sql in (GOLD_INGESTION, GOLD_INCREMENTAL_REFRESH)
    )
    assert (old.n_train, new.n_train) == (counts_before[False], counts_after[False])
    assert old.n_test == new.n_test == counts_after[True]
    assert min(old.f1_score, new.f1_score) >= 0.6
    is_better = new.f1_score > old.f1_score
    expected_tags = ("superseded", "current") if is_better else ("current", "rejected")
    assert (old.registry_tag, new.registry_tag) == expected_tags


def test_end_to_end_pipeline_registers_best_model(result):
    ranked = result(training.reviews_to_best_model).sort_values("model_rank")
    label_counts = sql(STRIP_SPECIAL_CHARACTERS).sentiment_label.value_counts()
    n_test = sum(math.ceil(count / 5) for count in label_counts)
    assert set(zip(ranked.n_train, ranked.n_test)) == {
        (label_counts.sum() - n_test, n_test)
    }
    assert ranked.model_rank.tolist() == list(range(1, 12))
    assert ranked.registered.tolist() == [True] + [False] * 10
    assert ranked.f1_score.is_monotonic_decreasing and ranked.f1_score.max() >= 0.6


def test_saved_model_scores_every_gold_review(result):
    predictions = result(training.saved_model_scoring)
    with_text = predictions.merge(
        sql(GOLD_INGESTION), how="outer", validate="one_to_one"
    )
    assert len(with_text) == len(predictions)
    assert set(with_text.groupby("clean_text").predicted_label.nunique()) == {1}
    assert macro_f1(predictions) >= 0.6


def test_category_scores_match_saved_model_predictions(result):
    categories = sql(
        f"WITH {LAYER_CTES} SELECT review_id, product_category FROM categorised"
    )
    predictions = result(training.saved_model_scoring).merge(categories).fillna("none")
    expected = {
        name: macro_f1(rows) for name, rows in predictions.groupby("product_category")
    }
    scores = (
        result(training.category_model_scores)
        .fillna("none")
        .set_index("product_category")
    )
    assert scores.f1_score.to_dict() == pytest.approx(expected)


def test_balanced_weights_do_not_reduce_minority_class_recall(result):
    scores = result(training.class_weight_comparison).set_index(
        ["weighting", "sentiment_label"]
    )
    assert scores.recall["balanced", "neutral"] >= scores.recall["none", "neutral"]
    default_f1 = macro_f1(result(training.logistic_regression_predictions))
    assert scores.f1_score["balanced"].mean() == pytest.approx(default_f1)


def test_both_sample_sizes_are_evaluated_on_full_test_set(result):
    comparison = result(training.sample_size_comparison).set_index("sample_percent")
    predictions = result(training.logistic_regression_predictions)
    assert set(comparison.n_test) == {len(predictions)}
    assert comparison.n_train[100] == 4_000 - len(predictions)
    assert comparison.n_train[40] == pytest.approx(
        0.4 * comparison.n_train[100], abs=140
    )
    assert comparison.f1_score[40] >= 0.55
    assert comparison.f1_score[100] == pytest.approx(macro_f1(predictions))


def test_objective_does_not_increase_with_more_iterations(result):
    fits = result(training.iteration_cap_comparison).sort_values("max_iterations")
    assert fits.max_iterations.tolist() == [10, 100, 5_000]
    assert fits.iterations.between(1, fits.max_iterations).all()
    assert fits.objective.is_monotonic_decreasing and fits.f1_score.iloc[-1] >= 0.6


def test_selected_model_is_within_tolerance_of_best_f1(result):
    ranking = result(training.final_model_selection)
    [selected] = ranking[ranking.selected].itertuples()
    assert set(ranking.model_name) == set(VARIANTS_BY_NAME)
    assert (selected.model_version, ranking.model_version.count()) == (1, 1)
    assert selected.converged and selected.mean_f1 >= max(
        0.6, ranking.mean_f1.max() - 0.03
    )
