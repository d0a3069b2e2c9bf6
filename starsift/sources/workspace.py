"""Folders that every executor can reach, made under the cluster's `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, name: str) -> str:
    """Create a job output folder that persists after the application exits."""
    return files.create_unique_folder(
        spark, get_shared_folder(spark), f"starsift-{name}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data that is deleted when the application exits."""
    return files.create_unique_folder(
        spark, get_shared_folder(spark), "starsift-scratch", temporary=True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
