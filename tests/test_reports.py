"""Test reports against small, hand-computed examples covering ties, nulls and boundary values."""

import math
from datetime import date

import pytest

from starsift.ml.evaluation import with_label_share
from starsift.ml.features import Vectorizer
from starsift.ml.naive_bayes import top_discriminative_terms
from starsift.operators import profiling, sampling, trends
from starsift.operators.gold import bronze_to_gold
from starsift.schemas import GOLD_COLUMNS
from starsift.tracking import history
from tests.support import (
    HEADER,
    assert_same_rows,
    create_bronze_df,
    create_df,
    line,
    make_review,
    collect_sorted,
    utc,
)

MARCH = date(2024, 3, 1)
LATER_LOAD = {"ingestion_timestamp": utc(2024, 7, 2), "source_file": "landing/2024q2"}
SCORED_RUNS_SCHEMA = "run_id long, experiment string, run_name string, f1_score double"
RUN_RECORDS_SCHEMA = (
    "record_id long, run_id long, kind string, entry_name string, num_value double,"
    " str_value string, logged_at timestamp"
)


def gold(spark, *row_overrides):
    rows = [
        make_review(f"R{index}", **overrides)
        for index, overrides in enumerate(row_overrides)
    ]
    return bronze_to_gold(
        create_bronze_df(spark, rows), [*GOLD_COLUMNS, "product_category"]
    )


def test_version_count_ignores_reloads_and_distinguishes_null_positions(spark):
    rows = [
        *[
            make_review("reloaded"),
            make_review("reloaded"),
            make_review("reloaded", **LATER_LOAD),
        ],
        make_review("changed", helpful_votes=None, total_votes=1),
        make_review("changed", helpful_votes=1, total_votes=None),
        *[make_review(None), make_review(None), make_review("single")],
    ]
    assert collect_sorted(
        profiling.find_duplicate_ids(create_bronze_df(spark, rows))
    ) == [
        ("changed", 2, 2, 1),
        ("reloaded", 3, 1, 2),
        (None, 2, 1, 1),
    ]


def test_review_counts_as_new_only_in_first_load(spark):
    rows = [
        *[
            make_review("A"),
            make_review("A"),
            make_review(None, product_id=None, review_date=None),
        ],
        make_review("A", **LATER_LOAD),
        make_review("B", product_id="P2", review_date=date(2099, 1, 1), **LATER_LOAD),
    ]
    assert collect_sorted(profiling.profile_loads(create_bronze_df(spark, rows))) == [
        ("landing/2024q1", 3, 1, 1, 1, 1, MARCH, MARCH),
        ("landing/2024q2", 2, 2, 2, 0, 1, MARCH, date(2099, 1, 1)),
    ]


def test_funnel_counts_deduplicated_review_under_retained_row_category(spark):
    rows = [
        make_review("A", product_category=None),
        make_review("A"),
        make_review("B", star_rating=0),
        make_review("C", review_body=" five5 "),
        make_review("D", review_body="sixsix"),
    ]
    assert collect_sorted(
        profiling.compute_layer_funnel(
            create_bronze_df(spark, rows), "product_category"
        )
    ) == [
        ("Kitchen", 4, 3, 2, 1, 0.25),
        (None, 1, 1, 1, 1, 1.0),
    ]


def test_audit_counts_each_line_once_per_error_type_and_skips_header(spark):
    files = {
        "blank": ["", " \t"],
        "faulty": [
            "",
            "two\tcells",
            line(star_rating="4.0", total_votes=2**31, review_date="2023-02-29") + "\t",
            line(star_rating="", helpful_votes=-(2**31), review_date="2024-2-29"),
            "short",
        ],
        "shouting": [HEADER.upper(), HEADER],
    }
    rows = [
        (n, name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts)
    ]
    lines_df = create_df(
        spark, "line_id long, file_name string, line_no long, line_text string", rows
    )
    assert collect_sorted(profiling.audit_files(lines_df)) == [
        ("blank", False, 0, 2, 0, 0, 0, 0),
        ("faulty", False, 3, 1, 1, 1, 1, 1),
        ("shouting", True, 1, 0, 0, 0, 1, 1),
    ]


def test_product_vote_totals_avoid_int32_overflow(spark):
    int32_max = 2**31 - 1
    reviews_df = gold(
        spark,
        {"star_rating": 2, "helpful_votes": int32_max, "total_votes": None},
        {
            "star_rating": 3,
            "helpful_votes": int32_max,
            "total_votes": None,
            "verified_purchase": "y",
        },
    )
    assert collect_sorted(trends.summarize_products(reviews_df)) == [
        ("P1", 2, 1, 1, 1, 0, 2.5, 0.5, 2 * int32_max, 0, MARCH, MARCH)
    ]


def test_sentiment_shift_requires_seven_reviews_and_breaks_ties_by_lowest_id(spark):
    seven_reviews = [{"star_rating": rating} for rating in (5, 5, 5, 3, 3, 3, 1)]
    reviews_df = gold(spark, *seven_reviews, *[{"product_id": "six only"}] * 6)
    assert collect_sorted(trends.sentiment_shift(reviews_df)) == [
        ("P1", 7, 0.5, -1.0, 1.5)
    ]


def test_label_distribution_by_month_and_verified_purchase(spark):
    reviews_df = gold(
        spark,
        {"star_rating": 2, "review_date": date(2024, 2, 29), "verified_purchase": None},
        {"star_rating": 3},
        {"star_rating": 4, "review_date": date(2024, 3, 31)},
        {"product_category": None},
    )
    assert collect_sorted(trends.monthly_sentiment(reviews_df, "product_category")) == [
        ("Kitchen", date(2024, 2, 1), 1, 1, 0, 0, -1.0),
        ("Kitchen", MARCH, 2, 0, 1, 1, 0.5),
        (None, MARCH, 1, 0, 0, 1, 1.0),
    ]
    by_flag = collect_sorted(trends.label_distribution(reviews_df, "verified_purchase"))
    assert by_flag == [(False, 1, 1, 0, 0, -1.0), (True, 3, 0, 1, 2, 2 / 3)]


@pytest.mark.parametrize(
    ("fraction", "sampled"), [(0, [(0, None), (0, None)]), (1, [(3, 0.75), (1, 0.25)])]
)
def test_sample_distribution_includes_unsampled_groups(spark, fraction, sampled):
    reviews_df = gold(spark, {}, {}, {}, {"product_category": None})
    shares = collect_sorted(
        sampling.compare_sample_distribution(reviews_df, ["product_category"], fraction)
    )
    assert shares == [("Kitchen", 3, 0.75, *sampled[0]), (None, 1, 0.25, *sampled[1])]


def test_coverage_counts_occurrences_and_empty_vectors(spark):
    rows = [("1", "train", "aa aa bb"), ("2", "test", "bb cc"), ("3", "test", "")]
    texts_df = create_df(spark, "review_id string, split string, text string", rows)
    vectorizer = Vectorizer.fit(texts_df.filter("split = 'train'"), "text")
    assert collect_sorted(vectorizer.coverage(texts_df, "text", "split", [2, 4])) == [
        (2, "test", 2, 3, 0, 0.0, 2),
        (2, "train", 1, 5, 3, 0.6, 0),
        (4, "test", 2, 3, 1, 1 / 3, 1),
        (4, "train", 1, 5, 5, 1.0, 0),
    ]


def test_discriminative_terms_rank_by_margin_over_best_other_label(spark):
    weights = {
        "a": (-1.0, -3.0, -9.0),
        "b": (-2.0, -4.0, -4.0),
        "c": (-5.0, -1.0, -2.0),
    }
    rows = [
        (label, term, value)
        for term in weights
        for label, value in zip("xyz", weights[term])
    ]
    coefficients_df = create_df(
        spark, "sentiment_label string, term string, coefficient double", rows
    )
    assert collect_sorted(top_discriminative_terms(coefficients_df, 1)) == [
        ("x", 1, "a", 2.0),
        ("y", 1, "c", 1.0),
        ("z", 1, "c", -1.0),
    ]


def test_label_shares_are_per_model_and_true_label(spark):
    rows = [("m", "x", 3), ("m", "x", 1), ("m", "y", 2), ("n", "x", 5)]
    confusion_df = create_df(
        spark, "model string, sentiment_label string, pairs long", rows
    )
    shares = collect_sorted(
        with_label_share(confusion_df, ["model"]), "pairs", "label_share"
    )
    assert shares == [(1, 0.25), (2, 1.0), (3, 0.75), (5, 1.0)]


def test_variant_medians_handle_odd_and_even_run_counts_and_null_names(spark):
    scores = {"odd": [0.25, 1.0, 1.0], "even": [0.0, 0.25, 0.5, 1.0], None: [0.5]}
    runs = [(name, f1) for name in scores for f1 in scores[name]]
    scored_df = create_df(
        spark,
        SCORED_RUNS_SCHEMA,
        [(n, f"e{n % 2}", *run) for n, run in enumerate(runs)],
    )
    assert collect_sorted(history.compare_variants(scored_df)) == [
        ("even", 4, 2, 0.4375, 0.375, 0.0, 1.0, 6),
        ("odd", 3, 2, 0.75, 1.0, 0.25, 1.0, 1),
        (None, 1, 1, 0.5, 0.5, 0.5, 0.5, 7),
    ]


def test_parameters_compare_numerically_using_latest_logged_value(spark):
    scored_df = create_df(
        spark, SCORED_RUNS_SCHEMA, [(1, "e", "LR_a", 0.25), (2, "e", "LR_b", 0.75)]
    )
    logged_params = [
        (1, "C", "5"),
        (1, "C", "1"),
        (2, "C", "1.0"),
        (2, "solver", "exact"),
    ]
    rows = [
        (n, run_id, "param", name, None, value, utc(2024, 1, 1))
        for n, (run_id, name, value) in enumerate(logged_params)
    ]
    assert_same_rows(
        collect_sorted(
            history.compare_parameters(
                scored_df, create_df(spark, RUN_RECORDS_SCHEMA, rows)
            )
        ),
        [("LR", "C", 1.0, 2, 0.5, 0.25, 0.75)],
    )


def test_metric_changes_skip_failed_runs_and_null_or_nan_values(spark):
    statuses = {1: "FINISHED", 2: "FAILED", 3: "FINISHED", 4: "FINISHED"}
    runs_df = create_df(
        spark,
        "run_id long, run_status string, experiment string, run_name string, started_at timestamp",
        [(*run, "e", "silver", utc(2024, 1, 1)) for run in statuses.items()],
    )
    logged_metrics = [(1, 9.0), (1, 5.0), (1, math.nan), (2, 6.0), (3, None), (4, 3.0)]
    rows = [
        (n, run_id, "metric", "m", x, None, utc(2024, 1, 1))
        for n, (run_id, x) in enumerate(logged_metrics)
    ]
    changes_df = history.compute_metric_changes(
        runs_df, create_df(spark, RUN_RECORDS_SCHEMA, rows), ["silver"]
    )
    actual = collect_sorted(
        changes_df, "run_id", "metric_value", "previous_value", "value_change"
    )
    assert actual == [(4, 3.0, 5.0, -2.0), (1, 5.0, None, None)]
