"""Test that the data collected to the driver per training pass does not grow with task count."""

import pytest

from starsift.ml import blocks, lbfgs
from starsift.plans import training
from starsift.sources.tables import table_path
from tests import dense
from tests.support import create_bronze_df, create_df, make_review

QUERIES = [
    training.final_model_selection,
    training.run_reproduction,
    training.split_stability,
    training.reviews_to_best_model,
    training.complement_bayes_baseline,
    training.model_training,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reviews"))
    rows = dense.generate_reviews(300)
    ratings = {"negative": 1, "neutral": 3, "positive": 5}
    raw_reviews = [
        make_review(key, review_body=text, star_rating=ratings[label])
        for key, text, label in rows
    ]
    create_df(spark, dense.LABELLED_SCHEMA, rows).write.parquet(
        table_path(root, "labelled_reviews")
    )
    create_bronze_df(spark, raw_reviews).write.parquet(table_path(root, "raw_reviews"))
    return root


@pytest.mark.parametrize("query", QUERIES)
def test_driver_collects_at_most_one_aggregate_at_a_time(
    spark, data_dir, monkeypatch, collected_bytes, query
):
    original_total = blocks.SparseBlockTable.total
    task_counts = []
    aggregate_bytes = []

    def spy_total(block_table, *args):
        sums = original_total(block_table, *args)
        task_counts.append(block_table.tasks)
        aggregate_bytes.append(4 * sums.size)
        return sums

    monkeypatch.setattr(blocks.SparseBlockTable, "total", spy_total)
    monkeypatch.setattr(blocks, "_MIN_ROWS_PER_TASK", 30)
    # Every pass aggregates the same way, so stop each fit after its first iteration.
    monkeypatch.setattr(lbfgs, "_has_settled", lambda values, tolerance: True)
    assert query(spark, data_dir).collect()
    assert min(task_counts) > 1
    assert max(collected_bytes) < 1.1 * max(aggregate_bytes)
