from collections import Counter

import pytest
from pyspark.sql.functions import month

from starsift.operators import sketches
from starsift.plans import features, quality
from starsift.sources.tables import read_table
from tests.dense import extract_terms
from tests.support import collect_sorted, sample_dir


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs):
    return (
        sample_dir("sf0.01") if request.param == "sample" else data_dirs[request.param]
    )


def exact_term_counts(spark, data_dir):
    texts = collect_sorted(
        read_table(spark, data_dir, "labelled_reviews"), "review_text"
    )
    return Counter(term for (text,) in texts for term in extract_terms(text))


def test_distinct_ids_are_estimated_per_load_and_overall(spark, data_dir):
    bronze_df = read_table(spark, data_dir, "raw_reviews")
    bronze_rows = collect_sorted(
        bronze_df, "source_file", "review_id", "product_id", "customer_id"
    )
    estimates = collect_sorted(quality.approx_bronze_profile(spark, data_dir))
    assert {row[0] for row in estimates} == {row[0] for row in bronze_rows} | {None}
    for source, row_count, *estimated in estimates:
        rows = [row for row in bronze_rows if source in (None, row[0])]
        exact = [len({row[column] for row in rows} - {None}) for column in (1, 2, 3)]
        assert row_count == len(rows)
        assert estimated == pytest.approx(exact, rel=0.05)


def test_merged_incremental_sketches_match_full_recompute(spark, data_dirs):
    bronze_df = read_table(spark, data_dirs["odd"], "raw_reviews")
    is_early = month("ingestion_timestamp") == 4
    early_df, late_df = (
        sketches.summarize_loads(bronze_df.filter(predicate))
        for predicate in (is_early, ~is_early)
    )
    expected_df = sketches.estimate_distinct_ids(sketches.summarize_loads(bronze_df))
    assert collect_sorted(
        sketches.estimate_distinct_ids(early_df.union(late_df))
    ) == collect_sorted(expected_df)


def test_frequent_term_estimates_are_within_error_bound(spark, data_dir):
    exact = exact_term_counts(spark, data_dir)
    total = exact.total()
    estimates = collect_sorted(features.approx_frequent_terms(spark, data_dir))
    assert {row[0] for row in estimates} >= {
        t for t, n in exact.items() if n >= total / 1_000
    }
    for term, estimate, reported_total in estimates:
        assert reported_total == total
        assert abs(estimate - exact[term]) <= total / 2_000 <= exact[term]


def test_term_cardinality_estimates_are_within_error_bound(spark, data_dir):
    exact = exact_term_counts(spark, data_dir)
    estimates = collect_sorted(features.approx_term_cardinality(spark, data_dir))
    assert [row[0] for row in estimates] == (["bigram", "unigram"] if exact else [])
    for ngram_type, occurrences, estimate in estimates:
        counts = [
            n for term, n in exact.items() if (" " in term) == (ngram_type == "bigram")
        ]
        assert occurrences == sum(counts)
        assert estimate == pytest.approx(len(counts), rel=0.05)
