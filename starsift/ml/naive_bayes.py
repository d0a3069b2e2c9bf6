"""Multinomial naive Bayes on TF-IDF weights.

MLlib's version also smooths the class priors. Here the priors are unsmoothed class frequencies.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from starsift.ml.blocks import SparseBlockTable
from starsift.ml.dataset import Dataset
from starsift.ml.features import explode_sparse_vector
from starsift.ml.kernels import weights_by_label
from starsift.ml.models import LinearModel, load_term_totals
from starsift.operators.keys import top_n_per_key


def term_totals(data: Dataset, blocks: SparseBlockTable | None = None) -> np.ndarray:
    """Sum TF-IDF weights by label and term, giving sufficient statistics for any smoothing value.

    Reuses a saved model's totals or the cached training `blocks` when available, to avoid
    rereading the training texts.
    """
    shape = len(data.labels), len(data.vectorizer)
    for path in data.saved_models:
        if (saved_totals := load_term_totals(data.spark, path)) is not None:
            return saved_totals.reshape(shape)
    if blocks is not None:
        return blocks.total(
            partial(weights_by_label, label_count=shape[0]), shape, np.float64
        )
    weight_sums = (
        data.train.select("label", explode_sparse_vector("features"))
        .groupBy("label", "term_index")
        .agg(F.sum("weight"))
    )
    # Safe to collect: there is at most one row per label and vocabulary term.
    labels, term_indices, weights = (
        column.to_numpy() for column in weight_sums.toArrow().columns
    )
    totals = np.zeros(shape)
    totals[labels, term_indices] = weights
    return totals


@dataclass(frozen=True)
class NaiveBayes:
    """A multinomial naive Bayes classifier with additive smoothing `alpha`."""

    alpha: float = 1.0

    def __post_init__(self):
        if not self.alpha > 0:
            raise ValueError(f"alpha must be positive, not {self.alpha}")

    def fit(self, data: Dataset, totals: np.ndarray | None = None) -> LinearModel:
        """Fit a model with log probabilities as coefficients and log priors as intercepts."""
        totals = term_totals(data) if totals is None else totals
        smoothed = totals + self.alpha
        return LinearModel(
            data.vectorizer,
            data.labels,
            coefficients=np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
            intercepts=np.log(
                [num_rows / data.n_train for num_rows in data.label_rows.values()]
            ),
            term_totals=totals,
            diagnostics={"passes": 1, "converged": True},
        )


def top_discriminative_terms(coefficients: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` terms per label by log probability ratio to the likeliest other label."""
    term_window = Window.partitionBy("term").orderBy("sentiment_label")
    max_other_coef = greatest(
        F.max("coefficient").over(
            term_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.max("coefficient").over(
            term_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    log_ratios = coefficients.withColumn(
        "log_ratio", col("coefficient") - max_other_coef
    ).dropna()
    # Round so that floating-point noise from summation order does not break ties.
    sort_cols = [F.round("log_ratio", 8).desc(), "term"]
    top_terms = top_n_per_key(
        log_ratios, ["sentiment_label"], sort_cols, top_n, "term_rank"
    )
    return top_terms.select("sentiment_label", "term_rank", "term", "log_ratio")
