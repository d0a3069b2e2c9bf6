"""NumPy views of Arrow columns, for code that runs on executors."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. An empty segment sums to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_by_size(sizes: ArrayLike, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices. A slice may exceed `limit` by less than the size of its last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(slice_ids)]
    return [slice(start, stop) for start, stop in itertools.pairwise(boundaries)]


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and row offsets for a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting `data` at `offsets`, measured in elements, not bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the offsets of a list column into its flattened values."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def to_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Combine columns of equal length into one struct column."""
    return pa.record_batch(fields).to_struct_array()


def sanitize_utf8(column: str) -> Column:
    """Cast a column to Python-safe strings: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    column: str,
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to the full, sanitized texts in `column`, in slices of about `limit` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        results = []
        for row_slice in slice_by_size(sizes, limit):
            results.append(kernel(texts[row_slice]))
            # Workers are reused, so memory retained by Arrow would affect all later jobs.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimiser does not run it for both a filter and a projection.
    kernel_udf = arrow_udf(apply, result_type).asNondeterministic()
    return kernel_udf(sanitize_utf8(column))
