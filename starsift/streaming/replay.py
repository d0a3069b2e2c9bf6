"""Backfills that replay stored data through a streaming job.

Data is moved into a landing folder over several rounds. In each round the job resumes from its
checkpoint, processes the new files and stops, just as a scheduled run would.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources import files, raw_files
from starsift.sources.workspace import create_scratch_folder
from starsift.streaming.runtime import MAX_BATCH_BYTES, Target, read_parquet_stream

REPLAY_ROUNDS = 3
# Staging folders are moved whole, so the number of moves does not grow with the number of files.
_NUM_STAGING_FOLDERS = 64
_BATCH_LIMIT = {"maxBytesPerTrigger": str(MAX_BATCH_BYTES)}

StreamJob = Callable[[DataFrame, Target], StreamingQuery]


def replay_table(
    df: DataFrame,
    schema: StructType,
    job: StreamJob,
    target: Target,
    num_rounds: int = REPLAY_ROUNDS,
) -> None:
    """Replay `df` through `job`, distributing its rows round-robin across `num_rounds` rounds."""
    spark = df.sparkSession
    staging_dir = files.join(create_scratch_folder(spark), "waiting")
    round_index = pmod(monotonically_increasing_id(), lit(num_rounds))
    df.withColumn("wave", round_index).write.partitionBy("wave").parquet(staging_dir)
    landing_dir = create_scratch_folder(spark)
    stream_df = read_parquet_stream(spark, landing_dir, schema, **_BATCH_LIMIT)
    _replay_staged_files(
        spark, staging_dir, landing_dir, num_rounds, lambda: job(stream_df, target)
    )


def replay_files(
    lines_df: DataFrame, job: StreamJob, target: Target, num_rounds: int = REPLAY_ROUNDS
) -> None:
    """Replay the raw files archived in `lines_df` through `job`. No file is split across rounds."""
    spark = lines_df.sparkSession
    staging_dir = files.join(create_scratch_folder(spark), "waiting")
    raw_files.restore_files(lines_df, staging_dir, shelves=_NUM_STAGING_FOLDERS)
    landing_dir = create_scratch_folder(spark)
    stream_df = raw_files.stream_raw(spark, landing_dir, **_BATCH_LIMIT)
    _replay_staged_files(
        spark, staging_dir, landing_dir, num_rounds, lambda: job(stream_df, target)
    )


def _replay_staged_files(
    spark: SparkSession,
    staging_dir: str,
    landing_dir: str,
    num_rounds: int,
    start_query: Callable[[], StreamingQuery],
) -> None:
    names = files.list_names(spark, staging_dir)
    for round_index in range(max(1, min(num_rounds, len(names)))):
        for name in names[round_index::num_rounds]:
            files.move(
                spark, files.join(staging_dir, name), files.join(landing_dir, name)
            )
        start_query().awaitTermination()
