"""Helpers for building small tables and comparing results."""

import math
import os
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import BRONZE_SCHEMA, FEED_SCHEMA, RAW_COLUMNS

HEADER = "\t".join(RAW_COLUMNS)

# A valid synthetic review. Tests override only the fields they exercise.
_DEFAULT_REVIEW = {
    "marketplace": "US",
    "customer_id": "C1",
    "review_id": "R1",
    "product_id": "P1",
    "product_parent": "F1",
    "product_title": "Kettle",
    "product_category": "Kitchen",
    "star_rating": 5,
    "helpful_votes": 1,
    "total_votes": 2,
    "vine": "N",
    "verified_purchase": "Y",
    "review_headline": "Fine",
    "review_body": "Boils water well",
    "review_date": date(2024, 3, 1),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the tables of {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_review(review_id="R1", **overrides) -> dict:
    lineage = {"ingestion_timestamp": utc(2024, 4, 2), "source_file": "landing/2024q1"}
    return {**_DEFAULT_REVIEW, **lineage, "review_id": review_id, **overrides}


def delivery(delivery_id: int, review_id="R1", **overrides) -> dict:
    metadata = {"delivery_id": delivery_id, "arrived_at": utc(2025, 1, 6, 12)}
    return {**metadata, **_DEFAULT_REVIEW, "review_id": review_id, **overrides}


def line(review_id="R1", **overrides) -> str:
    return "\t".join(
        map(str, {**_DEFAULT_REVIEW, "review_id": review_id, **overrides}.values())
    )


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_bronze_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, BRONZE_SCHEMA, rows)


def create_feed_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, FEED_SCHEMA, rows)


def _sort_key(row: tuple):
    non_floats = [
        (v is None, v) for v in row if not isinstance(v, float) and v is not None
    ]
    return (
        [v is None for v in row],
        non_floats,
        [v for v in row if isinstance(v, float)],
    )


def collect_sorted(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float then float values. Rows with nulls sort last."""
    table = table.select(list(columns)) if columns else table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(collect_sorted(result), collect_sorted(expected))
