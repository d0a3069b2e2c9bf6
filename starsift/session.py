"""Spark session configuration and helpers for parallelism and concurrent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Small Arrow batches let a Python worker process one batch while the next is transferred.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# For queries whose shuffle files are not reused after execution.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTINGS_LOCK = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library gives the same results with any other session."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starsift").config(map=config).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and any explicit shuffle partition count."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Holds a lock so that other threads do not mistake temporary values for explicit configuration.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class JobPool(ThreadPoolExecutor):
    """Thread pool that runs independent Spark actions concurrently in the caller's job group."""

    def __init__(self, spark: SparkSession, max_workers: int = 4):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
