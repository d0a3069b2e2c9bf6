"""Parquet storage layers that support full overwrites and partition-level merges.

Layer metadata is stored next to the data, under underscore-prefixed names that readers ignore.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.change_log import ChangeLog, is_change_log

SCHEMA_FILE = "_schema.json"
_MERGE_ROWS = "_merge/rows"
_MERGE_JOURNAL = "_merge/pending.json"


class IncompleteLayerError(RuntimeError):
    """Raised when a layer is missing or its last write did not complete."""


def save_schema(rows: DataFrame, path: str) -> None:
    """Write the schema of `rows` as a JSON file."""
    files.write_json(rows.sparkSession, path, rows.schema.jsonValue())


def load_schema(spark: SparkSession, path: str) -> StructType | None:
    """Load a schema written by `save_schema`, or return None if the file does not exist."""
    schema_json = files.read_json(spark, path)
    return StructType.fromJson(schema_json) if schema_json else None


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a completed write from this library or another Spark job."""
    markers = SCHEMA_FILE, files.SUCCESS_FILE
    return any(files.exists(spark, files.join(path, name)) for name in markers)


def write_layer(
    rows: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    rebalance: bool = True,
    measures: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Overwrite the layer at `path` and return the `measures` aggregates for the written rows.

    The aggregates are observed during the write, so they need no extra scan. Partitioned data is
    rebalanced first, so a small partition becomes one file and a large one is split across tasks.
    Disable `rebalance` when there are too few partitions to justify the shuffle.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", partition_by)
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    save_schema(rows, files.join(path, SCHEMA_FILE))
    return observation.get if measures else {}


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a fully written layer, or the current snapshot if the layer is a `ChangeLog`.

    If a merge was interrupted after writing its journal, the result includes its staged changes.
    """
    if is_change_log(spark, path):
        return ChangeLog.open(spark, path).read()
    if not is_write_complete(spark, path):
        raise IncompleteLayerError(f"No finished layer at {path}")
    schema = load_schema(spark, files.join(path, SCHEMA_FILE))
    reader = spark.read.schema(schema) if schema else spark.read
    layer_df = reader.parquet(path)
    journal = files.read_json(spark, files.join(path, _MERGE_JOURNAL))
    if not journal:
        return layer_df
    unchanged_df = layer_df.filter(~col(journal["column"]).isin(journal["values"]))
    return unchanged_df.unionByName(reader.parquet(files.join(path, _MERGE_ROWS)))


def require_partition(layer_df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Return `layer_df`, raising ValueError if it lacks the partition column needed to merge."""
    if partition_by not in layer_df.columns:
        raise ValueError(f"The layer at {path} is not stored by {partition_by}")
    return layer_df


def merge_layer(
    changed_keys: DataFrame, updates_df: DataFrame, path: str, partition_by: str
) -> list[str]:
    """Replace the rows matching `changed_keys` with `updates_df`; return the rewritten partitions.

    Keys must be unique on both sides, and a changed key with no update is deleted. `partition_by`
    is the layer's date partition column, such as a month, so it has low cardinality.

    Only changed partitions are rewritten. The merged rows are first staged and recorded in a
    journal. A failure before that point leaves the layer unchanged; after it, `read_layer` returns
    the merged rows and the next merge completes the overwrite. Concurrent merges are not supported.
    """
    spark = updates_df.sparkSession
    _complete_merge(spark, path)
    layer_df = require_partition(read_layer(spark, path), path, partition_by)
    changed_partitions = _find_changed_partitions(
        layer_df, changed_keys, updates_df, partition_by
    )
    if changed_partitions:
        unchanged_df = layer_df.join(
            changed_keys, changed_keys.columns, "left_anti"
        ).select(layer_df.columns)
        merged_df = unchanged_df.unionByName(updates_df).filter(
            col(partition_by).isin(changed_partitions)
        )
        write_layer(merged_df, files.join(path, _MERGE_ROWS))
        journal = {"column": partition_by, "values": changed_partitions}
        files.write_json(spark, files.join(path, _MERGE_JOURNAL), journal)
        _complete_merge(spark, path)
    return changed_partitions


def _distinct_values(rows: DataFrame, column: str) -> list[str]:
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def _find_changed_partitions(
    layer_df: DataFrame,
    changed_keys: DataFrame,
    updates_df: DataFrame,
    partition_by: str,
) -> list[str]:
    """Return partitions that gain or lose a row, comparing hashes to avoid shuffling full rows."""
    keys = changed_keys.columns
    columns = layer_df.columns
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).alias("digest")
    existing_df, incoming_df = (
        df.select(*keys, partition_by, row_hash) for df in (layer_df, updates_df)
    )

    matched_df = existing_df.join(changed_keys, keys, "left_semi")
    # Scan only the keys across the layer, then read full rows only from matching partitions.
    matched_df = matched_df.filter(
        col(partition_by).isin(_distinct_values(matched_df, partition_by))
    )
    counts_df = matched_df.union(incoming_df).groupBy(existing_df.columns).count()
    return _distinct_values(counts_df.filter(col("count") == 1), partition_by)


def _complete_merge(spark: SparkSession, path: str) -> None:
    journal_path = files.join(path, _MERGE_JOURNAL)
    journal = files.read_json(spark, journal_path)
    if not journal:
        return
    column = journal["column"]
    merged_df = read_layer(spark, files.join(path, _MERGE_ROWS))
    writer = merged_df.hint("rebalance", column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", column)
    # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
    for value in set(journal["values"]).difference(_distinct_values(merged_df, column)):
        partition_path = files.join(path, f"{column}={value}")
        merged_df.drop(column).filter(lit(False)).write.parquet(
            partition_path, "overwrite"
        )
    files.write_json(spark, journal_path, None)
