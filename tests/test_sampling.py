import hashlib
import math

import pytest
from pyspark.sql.functions import col, concat, count_if, lit, when

from starsift.operators import sampling
from tests.support import create_df, collect_sorted


def reviews(spark, count):
    label = when(col("id") == 0, "lonely").when(col("id") % 3 > 0, "common")
    return spark.range(count).select(
        concat(lit("R"), "id").alias("review_id"), label.alias("sentiment_label")
    )


def get_holdout_ids(split_df):
    return {row.review_id for row in split_df.filter("split = 'test'").collect()}


@pytest.mark.parametrize("count", [0, 1, 5, 15, 16])
def test_holdout_size_is_one_fifth_rounded_up(spark, count):
    assert len(
        get_holdout_ids(sampling.exact_split(reviews(spark, count)))
    ) == math.ceil(count / 5)


@pytest.mark.parametrize("bucket_bits", [2, 10])
def test_histogram_refinement_selects_lowest_hashes_per_stratum(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(sampling, "_BUCKET_BITS", bucket_bits)
    df = reviews(spark, 700)
    expected = set()
    for label in ["lonely", "common", None]:
        ids = [row.review_id for row in df.collect() if row.sentiment_label == label]
        ids.sort(
            key=lambda review_id: hashlib.md5(
                f"split:42:{review_id}".encode()
            ).hexdigest()
        )
        expected.update(ids[: math.ceil(len(ids) / 5)])
    assert (
        get_holdout_ids(sampling.exact_split(df, stratify_by="sentiment_label"))
        == expected
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = reviews(spark, 300)
    baseline_ids = get_holdout_ids(sampling.exact_split(df))
    assert get_holdout_ids(sampling.exact_split(df.repartition(7))) == baseline_ids
    assert get_holdout_ids(sampling.exact_split(df, seed=1)) != baseline_ids


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        get_holdout_ids(sampling.stable_split(reviews(spark, n))) for n in (300, 900)
    )
    assert before == {review_id for review_id in after if int(review_id[1:]) < 300}


def test_sampling_is_independent_of_splitting(spark):
    sampled_df = sampling.sample(sampling.stable_split(reviews(spark, 20_000)))
    sizes = dict(sampled_df.groupBy("split").count().collect())
    assert sizes == pytest.approx({"train": 6_400, "test": 1_600}, rel=0.08)


def test_small_fraction_sample_has_expected_size_and_is_subset_of_larger_sample(spark):
    in_smaller = sampling.in_sample(0.00004)
    in_larger = sampling.in_sample(0.00014)
    counts = (
        reviews(spark, 3_000_000)
        .agg(*map(count_if, [in_smaller, in_larger, in_smaller & ~in_larger]))
        .first()
    )
    assert tuple(counts) == pytest.approx((120, 420, 0), rel=0.25)


def test_balanced_class_weights(spark):
    df = create_df(spark, "sentiment_label string", zip("abcccc"))
    assert collect_sorted(sampling.compute_class_weights(df)) == [
        ("a", 1, 2),
        ("b", 1, 2),
        ("c", 4, 0.5),
    ]
