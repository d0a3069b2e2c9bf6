"""Two-pass uniform shuffle of an arbitrarily large table into shards.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second
loads, shuffles and writes one bucket at a time. The concatenated buckets form a uniformly random
permutation of the table, which is split into shards with equal row counts.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from starsift.llm.arrays import SLICE_BYTES, Batches, lengths_to_offsets
from starsift.llm.tables import (
    content_key,
    pack,
    scratch_tables,
    serialize_row,
    unpack,
    write_table,
)
from starsift.session import get_parallelism

_MIN_BUCKETS = 256
_MAX_BUCKETS_PER_TASK = 32
_COPIES_PER_RUN = 1_024


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle `docs` into a new shard-partitioned Parquet table at `output_dir` and return it.

    Adds `shard` and `slot`, the row's zero-based position in its shard. Shard sizes differ by at
    most one row. The order is determined by the rows, `seed` and `bucket_bytes`, regardless of
    input partitioning or cluster size.

    Accepts any schema, nulls and texts of any length. Existing `shard` and `slot` columns are
    replaced. Duplicate rows are preserved and shuffled independently. If there are fewer rows than
    shards, some shards are empty. Empty input produces an empty table.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    spark = docs.sparkSession
    row_json = serialize_row(col("row"))
    keyed = pack(docs).withColumns(
        {"key": content_key(row_json), "bytes": octet_length(row_json)}
    )
    copy_count = count("*").alias("copies")

    with scratch_tables(spark) as materialize:
        key_stats = materialize(
            keyed.groupBy("key").agg(copy_count, F.sum("bytes").alias("bytes"))
        )
        totals = key_stats.agg(F.sum("copies"), F.sum("bytes"), F.max("copies")).first()
        row_count, byte_count, max_copies = (total or 0 for total in totals)
        num_buckets = max(_MIN_BUCKETS, math.ceil(byte_count / bucket_bytes))
        num_tasks = min(
            num_buckets,
            max(get_parallelism(spark), num_buckets // _MAX_BUCKETS_PER_TASK),
        )

        def assign_buckets(distinct_rows: DataFrame) -> DataFrame:
            bucket = pmod(xxhash64(lit(seed), "key", "copy"), lit(num_buckets))
            exploded = _explode_copies(distinct_rows, max_copies).withColumn(
                "bucket", bucket
            )
            return exploded.withColumn(
                "task", expr(f"int(bucket * {num_tasks} DIV {num_buckets})")
            )

        task_row_counts = dict(
            assign_buckets(key_stats).groupBy("task").count().collect()
        )

    if max_copies > 1:
        distinct = keyed.groupBy("key").agg(first("row").alias("row"), copy_count)
    else:
        distinct = keyed.select("key", "row", lit(1).cast("long").alias("copies"))
    bucketed = (
        assign_buckets(distinct)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("bucket", "key", "copy")
        .select("bucket", "row")
    )
    task_starts = lengths_to_offsets(
        [task_row_counts.get(task, 0) for task in range(num_tasks)]
    )
    shard_starts = np.array(
        [-(-shard * row_count // num_shards) for shard in range(num_shards)]
    )
    output_schema = bucketed.selectExpr(
        "row", "0L AS slot", "0 AS shard"
    ).schema.toNullable()
    shuffled = bucketed.mapInArrow(
        partial(_shuffle, seed, task_starts, shard_starts), output_schema
    )
    sharded = unpack(shuffled, slot=col("slot"), shard=col("shard"))
    return write_table(
        sharded.sortWithinPartitions("shard", "slot"), output_dir, partition_by="shard"
    )


def _explode_copies(distinct_rows: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row `copies` times, indexed by `copy`, splitting large counts across tasks."""
    zero = lit(0).cast("long")
    last_index = col("copies") - 1
    if max_copies <= _COPIES_PER_RUN:
        return distinct_rows.withColumn("copy", explode(sequence(zero, last_index)))
    run_starts = sequence(zero, last_index, lit(_COPIES_PER_RUN))
    runs = distinct_rows.withColumn("run", explode(run_starts))
    run_end = least(col("run") + _COPIES_PER_RUN - 1, last_index)
    return runs.repartition("key", "run").withColumn(
        "copy", explode(sequence("run", run_end))
    )


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _group_batches_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    """Yield (bucket, rows) for each bucket. The batches must be sorted by bucket."""

    def iter_bucket_slices() -> Iterator[tuple[int, pa.Array]]:
        for batch in batches:
            runs = np.unique(
                batch["bucket"].to_numpy(), return_index=True, return_counts=True
            )
            for bucket, start, length in zip(*runs):
                yield int(bucket), batch["row"].slice(start, length)

    for bucket, group in itertools.groupby(iter_bucket_slices(), itemgetter(0)):
        yield bucket, pa.concat_arrays([rows for _, rows in group])


def _shuffle(
    seed: int, task_starts: np.ndarray, shard_starts: np.ndarray, batches: Batches
) -> Batches:
    row_offset = task_starts[TaskContext.get().partitionId()]
    for bucket, rows in _group_batches_by_bucket(batches):
        permutation = fisher_yates(
            len(rows), np.random.default_rng([seed % 2**64, bucket])
        )
        for indices in np.array_split(
            permutation, min(len(rows), 1 + rows.nbytes // SLICE_BYTES)
        ):
            positions = row_offset + np.arange(len(indices))
            shard_ids = (
                np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
            )
            slots = positions - shard_starts[shard_ids]
            yield pa.record_batch(
                {"row": rows.take(indices), "slot": slots, "shard": shard_ids}
            )
            row_offset += len(indices)
