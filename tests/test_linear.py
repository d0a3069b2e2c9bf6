from contextlib import nullcontext
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from starsift.ml import blocks, conditioning, kernels, lbfgs
from starsift.ml.linear import LinearSvm, LogisticRegression, fit_classifiers
from tests import dense
from tests.support import collect_sorted

CLASSIFIERS = {
    "balanced logistic": LogisticRegression(1, balanced=True),
    "plain logistic": LogisticRegression(10),
    "soft svm": LinearSvm(0.1),
    "hard svm": LinearSvm(50),
}


@pytest.fixture(scope="module")
def models(dataset):
    return dict(fit_classifiers(CLASSIFIERS, dataset))


def search(loss_fn, size, max_iterations=1_000, tolerance=1e-4):
    optimizer = lbfgs.minimize(size, np.copy, max_iterations, tolerance)
    try:
        weights = next(optimizer)
        while True:
            weights = optimizer.send(loss_fn(weights))
    except StopIteration as stop:
        return stop.value


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("tolerance", [1e-1, 1e-6])
def test_lbfgs_does_not_report_convergence_prematurely(seed, tolerance):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(20, 30)) * np.logspace(-1, 1.5, 30)
    targets = rng.normal(size=20)

    def squared_loss(weights):
        residuals = features @ weights - targets
        return residuals @ residuals / 2, features.T @ residuals

    optimum = np.linalg.solve(np.eye(30) + features.T @ features, features.T @ targets)
    solution = search(squared_loss, 30, tolerance=tolerance)
    assert solution.converged
    assert solution.objective <= (squared_loss(optimum)[0] + optimum @ optimum / 2) * (
        1 + tolerance
    )


@pytest.mark.parametrize("seed", range(5))
def test_lbfgs_converges_quickly_when_loss_dominates_regularization(seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(200, 30)) * np.logspace(0, 1, 30)
    targets = rng.normal(size=200)
    sample_weight = 1e15

    def squared_loss(weights):
        residuals = features @ weights - targets
        return (
            sample_weight * residuals @ residuals / 2,
            sample_weight * features.T @ residuals,
        )

    solution = search(squared_loss, 30, tolerance=1e-3)
    assert solution.converged and solution.iterations < 60
    assert solution.objective <= squared_loss(np.linalg.lstsq(features, targets)[0])[
        0
    ] * (1 + 1e-3)


def test_lbfgs_stops_immediately_when_initialized_at_minimum():
    solution = search(lambda weights: (1.0, np.zeros(2)), 2)
    assert (solution.objective, solution.iterations, solution.converged) == (1, 1, True)


def objectives_and_minima(labelled, classifier, model) -> np.ndarray:
    """Return the model's objective and the Newton's method reference minimum for each label."""
    train_rows = collect_sorted(
        labelled.filter("split = 'train'"), "review_text", "sentiment_label"
    )
    texts, labels = zip(*train_rows)
    vectors = dense.tfidf(texts, model.vectorizer.vocabulary["term"].to_pylist())
    loss_type = (
        "logistic" if isinstance(classifier, LogisticRegression) else "squared hinge"
    )

    pairs = []
    for label, coefficients, intercept in zip(
        model.labels, model.coefficients, model.intercepts
    ):
        is_target = np.array(labels) == label
        signed_features = (
            np.column_stack([vectors, np.ones(len(texts))])
            * np.where(is_target, 1, -1)[:, None]
        )
        class_weight = 1 / (3 * is_target.mean()) if classifier.balanced else 1
        costs = classifier.C * np.where(is_target, class_weight, 1)
        objective = dense.objective(
            loss_type, signed_features, costs, np.append(coefficients, intercept)
        )
        pairs.append(
            (objective, dense.minimize_objective(loss_type, signed_features, costs))
        )
    return np.transpose(pairs)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_per_label_objective_matches_newton_minimum(labelled, models, name):
    classifier = CLASSIFIERS[name]
    model = models[name]
    objectives, minima = objectives_and_minima(labelled, classifier, model)
    assert all(objectives <= minima * (1 + classifier.tolerance))
    assert model.diagnostics["converged"]
    assert model.diagnostics["objective"] == pytest.approx(sum(objectives), rel=1e-6)
    assert max(1 - minima / objectives) <= model.diagnostics["proven_gap"] + 1e-6


def test_fit_stopped_on_plateau_is_near_minimum(labelled, dataset, monkeypatch):
    # Simulate millions of rows, where the lower bound is too loose to trigger convergence.
    monkeypatch.setattr(
        lbfgs, "_best_blend", lambda lower_bound, centre, *args: (0.0, centre)
    )
    for name, model in fit_classifiers(CLASSIFIERS, dataset):
        objectives, minima = objectives_and_minima(labelled, CLASSIFIERS[name], model)
        assert all(objectives <= minima * 1.005)
        assert "settled" in model.diagnostics["stopped_by"]
        assert model.diagnostics["proven_gap"] == 1


def test_scatter_matrix_matches_dense_reference(labelled, dataset, monkeypatch):
    monkeypatch.setattr(conditioning, "_CORRELATED_TERMS", 20)
    texts = [
        text
        for text, in collect_sorted(labelled.filter("split = 'train'"), "review_text")
    ]
    vectors = dense.tfidf(texts, dataset.vectorizer.vocabulary["term"].to_pylist())
    expected = len(vectors) * np.cov(vectors.T, bias=True)

    with blocks.training_blocks(dataset) as block_table:
        scatter = conditioning.Scatter.measure(block_table, len(dataset.vectorizer))

    np.testing.assert_allclose(
        scatter.squares, [*expected.diagonal(), len(vectors)], atol=1e-5
    )
    np.testing.assert_allclose(scatter.products, expected[:20, :20], atol=1e-5)


@pytest.mark.parametrize("most_entries", [0, 6, 30])
def test_pairwise_gram_matrix_matches_dense_reference(monkeypatch, most_entries):
    monkeypatch.setattr(kernels, "_MAX_PAIRED_ENTRIES", most_entries)
    rng = np.random.default_rng(0)
    shape = (kernels._MIN_PAIRED_ROWS, 30)
    matrix = rng.random(shape) * (rng.random(shape) < rng.random((shape[0], 1)) ** 2)
    gram_matrix = kernels._compute_gram_matrix(
        *matrix.nonzero(), matrix[matrix > 0], *shape
    )
    np.testing.assert_allclose(gram_matrix, matrix.T @ matrix, rtol=1e-5)


def test_training_blocks_rebalance_skewed_partitions(spark, dataset, monkeypatch):
    monkeypatch.setattr(kernels, "_BLOCK_ROWS", 1)
    monkeypatch.setattr(blocks, "_MIN_ROWS_PER_TASK", dataset.n_train // 4)
    skewed_df = dataset.texts.repartition(
        spark.sparkContext.defaultParallelism, "sentiment_label"
    )
    with blocks.training_blocks(replace(dataset, texts=skewed_df)) as block_table:
        partition_sizes = block_table.rows.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == dataset.n_train
    assert max(partition_sizes) <= dataset.n_train / len(partition_sizes) + len(
        dataset.labels
    )


@pytest.mark.parametrize("size", [0, 1, 2, 77])
def test_blockwise_matrix_inversion(size):
    features = np.random.default_rng(size).normal(size=(50, size))
    matrix = np.eye(size) + features.T @ features
    np.testing.assert_allclose(
        conditioning._invert_positive_definite(matrix) @ matrix, np.eye(size), atol=1e-9
    )


def test_correlation_preconditioning_reaches_same_minimum_in_fewer_passes(
    dataset, models, monkeypatch
):
    monkeypatch.setattr(conditioning, "_CORRELATED_TERMS", 0)
    without_correlations = CLASSIFIERS["plain logistic"].fit(dataset).diagnostics
    with_correlations = models["plain logistic"].diagnostics
    assert with_correlations["passes"] < without_correlations["passes"]
    assert with_correlations["objective"] == pytest.approx(
        without_correlations["objective"], rel=1e-3
    )


def test_slowest_converging_model_is_yielded_last(models):
    assert list(models)[-1] == "hard svm"


def test_standalone_uncached_multi_task_fit_matches_joint_fit(
    dataset, models, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    monkeypatch.setattr(kernels, "_BLOCK_ROWS", 4)
    monkeypatch.setattr(kernels, "_BAND_ENTRIES", 16)
    monkeypatch.setattr(blocks, "_MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(blocks, "_MAX_FETCHED_BYTES", 1)
    monkeypatch.setattr(blocks, "cached", nullcontext)
    standalone_model = CLASSIFIERS["balanced logistic"].fit(dataset)
    joint_model = models["balanced logistic"]
    np.testing.assert_allclose(
        standalone_model.coefficients, joint_model.coefficients, atol=1e-6
    )


@pytest.mark.parametrize("fetched_bytes", [2**15, 2**30])
def test_pass_collects_single_aggregate_regardless_of_task_count(
    dataset, monkeypatch, collected_bytes, fetched_bytes
):
    shape = len(dataset.labels), len(dataset.vectorizer)
    summarize = partial(kernels.weights_by_label, label_count=shape[0])
    monkeypatch.setattr(kernels, "_BLOCK_ROWS", 10)
    monkeypatch.setattr(blocks, "_MAX_FETCHED_BYTES", fetched_bytes)
    with blocks.training_blocks(dataset) as block_table:
        expected = block_table.total(summarize, shape, np.float64)
        repartitioned = blocks.SparseBlockTable(
            block_table.rows.repartition(8), 8, block_table.idf
        )
        np.testing.assert_allclose(
            repartitioned.total(summarize, shape, np.float64), expected
        )
    assert collected_bytes[-1] < 1.1 * expected.nbytes


def test_fit_reports_non_convergence_at_iteration_limit(dataset, models):
    diagnostics = LinearSvm(50, max_iterations=2).fit(dataset).diagnostics
    assert (diagnostics["iterations"], diagnostics["converged"]) == (2, False)
    assert diagnostics["stopped_by"] == "limit,limit,limit"
    assert diagnostics["objective"] > models["hard svm"].diagnostics["objective"]


def test_rejects_invalid_hyperparameters():
    with pytest.raises(ValueError, match="positive"):
        LinearSvm(C=0)
