"""Deterministic sampling and train/test splits that do not sort or shuffle the reviews."""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from starsift.functions.draws import DRAW_BITS, is_sampled, draw
from starsift.operators.keys import collect_at_most

SEED = 42
SAMPLE_FRACTION = 0.4
TEST_FRACTION = 0.2

_MAX_STRATA = 1_000
_BUCKET_BITS = 10


def in_sample(fraction: float, seed: int = SEED, key: str = "review_id") -> Column:
    """Return a sample membership predicate. Smaller samples are subsets of larger ones."""
    return is_sampled(col(key), fraction, "sample", seed)


def sample(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str = "review_id",
) -> DataFrame:
    """Keep each row independently with probability `fraction`."""
    return rows if fraction == 1 else rows.filter(in_sample(fraction, seed, key))


def _with_split(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def stable_split(
    rows: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "review_id",
) -> DataFrame:
    """Add `split` by key alone. Sizes are approximate, but existing rows are never reassigned."""
    return _with_split(rows, is_sampled(col(key), test_fraction, "split", seed))


def exact_split(
    rows: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "review_id",
    stratify_by: str | None = None,
) -> DataFrame:
    """Add `split`, with exactly ceil(n x test_fraction) test rows in the table or in each stratum.

    Each row gets a pseudorandom sort key, and the rows with the lowest ones form the test set.
    The threshold is found from histograms, which reduces the split to a per-row comparison.
    `key` must be unique.
    """
    if not 0 < test_fraction <= 1:
        raise ValueError(
            f"The test fraction must be above 0 and at most 1, not {test_fraction}"
        )
    stratum = col(stratify_by) if stratify_by else lit("")
    sort_key = struct(
        draw(col(key), "split", seed).alias("draw"), col(key).alias("key")
    )
    sort_keys_df = rows.select(stratum.alias("stratum"), sort_key.alias("ticket"))

    is_test = when(lit(False), False)
    for value, threshold in _find_test_thresholds(
        sort_keys_df, Fraction(str(test_fraction))
    ).items():
        upper_bound = struct(
            lit(threshold.draw).alias("draw"), lit(threshold.key).alias("key")
        )
        is_test = is_test.when(stratum.eqNullSafe(value), sort_key <= upper_bound)
    return _with_split(rows, is_test)


def _find_test_thresholds(sort_keys_df: DataFrame, test_fraction: Fraction) -> dict:
    """Find the highest sort key in each stratum's test set.

    Each pass counts the sort keys in 1,024 buckets and narrows the search to the bucket that
    contains the threshold, until that bucket is small enough to collect.
    """
    remaining: dict = {}
    shift, has_large_bucket = DRAW_BITS, True
    while True:
        is_final_pass = not has_large_bucket or shift == 0
        shift = max(0, shift - _BUCKET_BITS)
        bucket = col("ticket") if is_final_pass else shiftright("ticket.draw", shift)

        boundaries, has_large_bucket = {}, False
        for stratum, histogram in _collect_histograms(sort_keys_df, bucket).items():
            test_size = math.ceil(test_fraction * sum(count for _, count in histogram))
            remaining.setdefault(stratum, test_size)
            for value, count in histogram:
                if count >= remaining[stratum]:
                    boundaries[stratum] = value
                    has_large_bucket |= count > 2**_BUCKET_BITS
                    break
                remaining[stratum] -= count
        if is_final_pass or not boundaries:
            return boundaries

        at_boundary = when(lit(False), False)
        for stratum, value in boundaries.items():
            at_boundary = at_boundary.when(
                col("stratum").eqNullSafe(stratum), bucket == value
            )
        sort_keys_df = sort_keys_df.filter(at_boundary)


def _collect_histograms(sort_keys_df: DataFrame, bucket: Column) -> dict:
    """Collect each stratum's (bucket, count) pairs, sorted by bucket."""
    counts = sort_keys_df.groupBy("stratum", bucket.alias("bucket")).count()
    histograms = defaultdict(list)
    for stratum, *entry in collect_at_most(
        counts, _MAX_STRATA << _BUCKET_BITS, "strata buckets"
    ):
        histograms[stratum].append(entry)
    return {stratum: sorted(entries) for stratum, entries in histograms.items()}


def compute_class_weights(
    rows: DataFrame, label_col: str = "sentiment_label"
) -> DataFrame:
    """Compute balanced class weights, N / (K x n), so all K labels count equally in training."""
    label_counts = rows.groupBy(label_col).agg(F.count("*").alias("reviews"))
    # The unpartitioned window is safe because there is only one row per label.
    mean_class_size = avg("reviews").over(Window.partitionBy())
    return label_counts.withColumn("class_weight", mean_class_size / col("reviews"))


def compare_sample_distribution(
    gold: DataFrame,
    group_cols: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compare each group's row count and share between the full table and its `sample`."""
    group_counts = gold.groupBy(*group_cols).agg(
        F.count("*").alias("gold_rows"),
        count_if(in_sample(fraction, seed)).alias("sample_rows"),
    )
    totals = group_counts.agg(array(F.sum("gold_rows"), F.sum("sample_rows"))).scalar()
    return group_counts.select(
        *group_cols,
        "gold_rows",
        try_divide("gold_rows", totals[0]).alias("gold_share"),
        "sample_rows",
        try_divide("sample_rows", totals[1]).alias("sample_share"),
    )
