"""Helpers for intermediate tables, row keys, and packing rows to avoid column name collisions."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from starsift.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from starsift.sources import files
from starsift.sources.workspace import create_scratch_folder, get_shared_folder

Materializer = Callable[[DataFrame], DataFrame]

KEY_BYTES = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    # Reading the table back truncates the lineage, so upstream shuffle files can be cleaned up.
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize `rows` until the application ends, so a returned DataFrame can depend on them."""
    return write_table(
        rows, files.join(create_scratch_folder(rows.sparkSession), "rows")
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared folder, and clean up on exit."""
    table_ids = itertools.count()
    with files.passing_folder(
        spark, get_shared_folder(spark), "starsift-steps"
    ) as temp_dir:
        yield lambda rows: write_table(
            rows, files.join(temp_dir, f"table-{next(table_ids)}")
        )


def serialize_row(row: Column) -> Column:
    """Serialize any struct to JSON so that different values produce different strings."""
    return to_json(row, _LOSSLESS_JSON_OPTIONS)


def content_key(content: Column) -> Column:
    """Hash a string or binary column to a 128-bit key with negligible collision probability."""
    return substring(unhex(sha2(content, 256)), 1, KEY_BYTES)


def document_key() -> Column:
    """Return a hash key that identifies a row by its `doc_id` and `text`."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return content_key(concat_ws("\0", doc_id, "text"))


def pack(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unpack(packed: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct and append `columns`, replacing any fields with the same name."""
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return packed.select(
        *(col("row").getField(name).alias(name) for name in fields),
        *(column.alias(name) for name, column in columns.items()),
    )
