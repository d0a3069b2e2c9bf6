"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from starsift.ml.naive_bayes import NaiveBayes
from starsift.operators.gold import bronze_to_gold, to_gold
from starsift.operators.silver import cast_to_silver_types
from starsift.operators.terms import count_terms
from starsift.plans import features, inputs, quality, sentiment
from tests.support import create_bronze_df, make_review


@pytest.fixture
def plan(spark, data_dirs, capsys):
    def explain(query):
        (query(spark, data_dirs["sample"]) if callable(query) else query).explain()
        return capsys.readouterr().out

    return explain


def test_reviews_are_partially_deduplicated_before_shuffle(plan):
    plan_text = plan(inputs.gold)
    assert plan_text.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(review_id.*\n.*WindowGroupLimit.*Partial",
        plan_text,
    )


def test_per_product_limit_is_applied_before_shuffle(plan):
    plan_text = plan(sentiment.latest_product_reviews)
    assert re.search(
        r"Exchange hashpartitioning\(product_id.*\n.*WindowGroupLimit.*Partial",
        plan_text,
    )


def test_reports_use_column_pruning_and_predicate_pushdown(plan, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan_text = plan(sentiment.sentiment_summary)
    assert "review_headline" not in plan_text and "product_title" not in plan_text
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(review_body\)", plan_text)
    assert "review_text" not in plan(features.class_weights)


def test_preview_filters_to_candidate_review_ids(plan, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    assert "LessThanOrEqual(review_id," in plan(sentiment.gold_preview)


def test_review_bodies_are_shuffled_only_for_unresolved_ties(spark, plan):
    equivalent_rows = [
        make_review("A"),
        make_review("A", review_body="Another usable text"),
    ]
    assert "Exchange" not in plan(
        bronze_to_gold(create_bronze_df(spark, equivalent_rows), ["review_id"])
    )
    tied_df = create_bronze_df(
        spark, [*equivalent_rows, make_review("A", review_body="no")]
    )
    plan_text = plan(bronze_to_gold(tied_df, ["review_id"]))
    assert plan_text.count("Exchange hashpartitioning") == 1
    assert re.search(
        "Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi", plan_text, re.DOTALL
    )


def test_silver_to_gold_has_no_shuffle_or_python_udf(plan):
    plan_text = plan(
        lambda spark, data_dir: to_gold(
            cast_to_silver_types(inputs.bronze(spark, data_dir))
        )
    )
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize("query", [features.stratified_split, features.training_sample])
def test_splitting_neither_sorts_nor_shuffles(plan, query):
    assert not re.search("Exchange|Sort|Window", plan(query))


@pytest.mark.parametrize(
    "query",
    [
        quality.bronze_null_counts,
        quality.gold_quality_metrics,
        quality.source_file_audit,
    ],
)
def test_report_computes_all_metrics_in_one_scan(plan, query):
    assert plan(query).count("FileScan") == 1


def test_count_terms_tokenizes_and_shuffles_once(plan):
    plan_text = plan(lambda *args: count_terms(inputs.labelled(*args), inputs.TEXT_COL))
    assert (plan_text.count("regexp_extract_all"), plan_text.count("Exchange")) == (
        1,
        1,
    )


def test_count_terms_avoids_explode(plan, labelled):
    assert "Generate" not in plan(count_terms(labelled, inputs.TEXT_COL))


def test_scoring_uses_one_arrow_udf_and_no_shuffle(plan, dataset):
    model = NaiveBayes().fit(dataset)
    plan_text = plan(lambda *args: model.score(inputs.labelled(*args), inputs.TEXT_COL))
    assert (
        plan_text.count("ArrowEvalPython"),
        plan_text.count("regexp_extract_all"),
    ) == (1, 1)
    assert "Exchange" not in plan_text
