"""Shared streaming utilities for reading file sources, deduplicating and starting queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.session import default_settings
from starsift.sources import files
from starsift.sources.change_log import ChangeLog
from starsift.sources.layers import SCHEMA_FILE, save_schema
from starsift.sources.raw_files import FILE_STREAM_OPTIONS

# Maximum input size per micro-batch, so that a backlog is committed incrementally.
MAX_BATCH_BYTES = 2**36

# State is unbounded because jobs must retain every ID and accept late data. RocksDB keeps it
# off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, Spark's default checkpoint manager runs several shell commands per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files of any age from `folder`, passing `options` to the file source."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS | options)
        .parquet(folder)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, regardless of how far apart duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a key would be shuffled to
    one task. Each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@dataclass(frozen=True)
class Target:
    """The output path, checkpoint location and trigger interval of a streaming query.

    Without an `interval` such as '1 minute', the query processes all available data and stops.
    In either mode, restarting it with the same target resumes from the checkpoint.
    """

    path: str
    checkpoint: str
    interval: str | None = None

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append the stream's rows, each exactly once, to a layer that `read_layer` can read."""
        query = self._start(
            stream_df, stream_df.writeStream.format("parquet").option("path", self.path)
        )
        save_schema(stream_df, files.join(self.path, SCHEMA_FILE))
        return query

    def upsert(self, stream_df: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert the updated rows of a stateful stream into a `ChangeLog`."""
        table = ChangeLog.create(
            stream_df.sparkSession, self.path, stream_df.schema, keys
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(table.upsert)
        return self._start(stream_df, writer)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to `process_batch`, which must be idempotent."""
        return self._start(stream_df, stream_df.writeStream.foreachBatch(process_batch))

    def _start(self, stream_df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = stream_df.sparkSession
        # A new checkpoint restarts batch IDs at 0, so batches would be skipped or overwritten.
        if not files.list_names(spark, self.checkpoint) and files.list_names(
            spark, self.path
        ):
            raise ValueError(
                f"{self.path} holds rows that {self.checkpoint} knows nothing of"
            )
        settings = dict(_STATE_SETTINGS)
        if spark.sparkContext.master.startswith("local"):
            # Streams cannot coalesce partitions, and the default of 200 overloads a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if files.is_local(spark, self.checkpoint) and files.is_local(spark, self.path):
            settings.update(_LOCAL_DISK_SETTINGS)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
