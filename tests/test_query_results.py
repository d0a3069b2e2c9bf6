"""Compare each built-in query with its reference SQL, where one exists, on three datasets."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future

import pytest
from pyspark.sql.functions import isnull

from starsift.plans import ingestion, quality, streams
from starsift.plans.catalogue import discover_queries
from starsift.plans.streams_sql import USABLE_DELIVERIES
from starsift.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, REQUIRED_COLUMNS
from starsift.session import JobPool
from tests.support import assert_matches_sql, collect_sorted, run_sql

TIME_ZONE_KEY = "spark.sql.session.timeZone"
QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# Run-specific timestamp and path columns, which the reference SQL cannot reproduce.
RUN_COLUMNS = {
    "bronze_ingestion": ["ingestion_timestamp", "source_file"],
    "bronze_ingestion_unquoted": ["ingestion_timestamp"],
    "stream_bronze_ingestion": ["ingestion_timestamp"],
    "gold_manifest": ["created_at"],
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, data_dirs) -> Iterator[str]:
    """Yield each dataset directory, using a non-UTC session time zone for the "odd" dataset."""
    original_time_zone = spark.conf.get(TIME_ZONE_KEY)
    spark.conf.set(
        TIME_ZONE_KEY,
        "Asia/Kathmandu" if request.param == "odd" else original_time_zone,
    )
    yield data_dirs[request.param]
    spark.conf.set(TIME_ZONE_KEY, original_time_zone)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Return a comparison future per selected query. Jobs are small, so they run concurrently."""

    def compare(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        for column in RUN_COLUMNS.get(name, []):
            assert result_df.filter(isnull(column)).isEmpty()
            result_df = result_df.drop(column)
        assert_matches_sql(result_df, SQL[name], data_dir)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with JobPool(spark, 6) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_gold_stream_keeps_one_valid_record_per_review(spark, data_dir):
    gold_rows = collect_sorted(streams.stream_gold_append(spark, data_dir))
    valid_rows = collect_sorted(run_sql(USABLE_DELIVERIES, data_dir))
    assert set(gold_rows) <= set(valid_rows)
    assert sorted(row[0] for row in gold_rows) == sorted({row[0] for row in valid_rows})


def test_schema_check_reports_invalid_table_and_continues(spark, data_dirs):
    report = collect_sorted(quality.schema_check(spark, data_dirs["sample"]))
    assert len(report) == 4 * len(BRONZE_COLUMNS)
    assert {table for table, *_, passed in report if not passed} == {"labelled_reviews"}
    assert {column for _, column, _, required, _ in report if required} == set(
        REQUIRED_COLUMNS
    )
    missing = {
        (table, column) for table, column, present, _, _ in report if not present
    }
    assert {column for table, column in missing if table == "review_feed"} == {
        "ingestion_timestamp",
        "source_file",
    }


def test_schema_snapshot_reports_column_types_per_layer(spark, data_dirs):
    snapshot = collect_sorted(
        ingestion.layer_schema_snapshot(spark, data_dirs["sample"])
    )
    assert [row[2] for row in snapshot] == [
        *BRONZE_COLUMNS,
        *GOLD_COLUMNS,
        *BRONZE_COLUMNS,
    ]
    assert [row for row in snapshot if row[2] == "star_rating"] == [
        ("bronze", 8, "star_rating", "int"),
        ("gold", 6, "star_rating", "int"),
        ("silver", 8, "star_rating", "float"),
    ]
