"""Training vectors cached on the executors as sparse matrix blocks for iterative training."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

from starsift.ml import kernels
from starsift.ml.dataset import Dataset
from starsift.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from starsift.sources.workspace import cached

# Every task returns dense partial sums, so it needs enough rows to amortize that cost.
_MIN_ROWS_PER_TASK = 6_000
# Keep partitions small enough to recompute, even if the job starts with few executors.
_MAX_ROWS_PER_TASK = 2_000_000
# Partial sums are sliced so that each reduce task fetches roughly this many bytes.
_MAX_FETCHED_BYTES = 8 * 2**20
_BYTES = StructType().add("bytes", BinaryType())
_SLICES = StructType().add("slice", IntegerType()).add("bytes", BinaryType())


@dataclass(frozen=True)
class SparseBlockTable:
    """A cached table in which each row is a sparse matrix of several thousand reviews."""

    rows: DataFrame
    tasks: int
    idf: Broadcast

    def total(
        self,
        aggregator: kernels.BlockAggregator,
        shape: tuple[int, ...],
        dtype: type = np.float32,
    ) -> np.ndarray:
        """Apply `aggregator` to each partition's blocks in one pass and sum the resulting arrays.

        The reduction runs on the executors, so the driver collects one array for any task count.
        """
        size, idf = math.prod(shape), self.idf
        total_bytes = self.tasks * size * np.dtype(dtype).itemsize
        n_slices = min(self.tasks, total_bytes // _MAX_FETCHED_BYTES + 1)
        sums = self.rows.mapInArrow(
            lambda batches: kernels.aggregate_blocks(
                batches, aggregator, idf.value, dtype, n_slices
            ),
            _SLICES,
        )
        if self.tasks > 1:
            sums_by_slice = sums.repartitionById(n_slices, "slice")
            # Training takes hundreds of passes, so shuffle files would accumulate without cleanup.
            with default_settings(self.rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
                sums = sums_by_slice.mapInArrow(
                    partial(kernels.merge_sums, dtype), _SLICES
                )
        return kernels.concat_slice_sums(
            dtype, sums.toArrow().to_batches(), size
        ).reshape(shape)


@contextmanager
def training_blocks(data: Dataset) -> Iterator[SparseBlockTable]:
    """Cache the training split of `data` within a `with` block. Lost partitions are recomputed."""
    vectorizer_broadcast = data.vectorizer.share(data.spark)
    # Every pass waits for its slowest task, so give each core the same number of equal partitions.
    n_cores = data.spark.sparkContext.defaultParallelism
    tasks_per_core = data.n_train // (n_cores * _MAX_ROWS_PER_TASK) + 1
    n_tasks = max(1, min(n_cores * tasks_per_core, data.n_train // _MIN_ROWS_PER_TASK))
    texts = data.train_texts.repartition(n_tasks) if n_tasks > 1 else data.train_texts
    blocks = texts.mapInArrow(
        lambda batches: kernels.pack_blocks(batches, *vectorizer_broadcast.value),
        _BYTES,
    )
    idf = data.spark.sparkContext.broadcast(data.vectorizer.idf)
    try:
        with cached(blocks.coalesce(n_tasks)) as cached_blocks:
            yield SparseBlockTable(cached_blocks, n_tasks, idf)
    finally:
        vectorizer_broadcast.unpersist()
        idf.unpersist()
