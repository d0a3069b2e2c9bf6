"""Sparse matrix kernels that Spark tasks run on their local record batches.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from starsift.functions.term_batches import find_terms, downcast_indices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A subset of a count matrix's rows, as (row indices, column indices). The second array has one
# column per row and one entry per occurrence, padded to equal length with the matrix width.
PaddedBucket = tuple[np.ndarray, np.ndarray]
# A batch of training reviews, as (labels, inverse L2 norms, term counts by review, term counts by
# term). A feature weight is inverse norm x count x idf.
Block = tuple[np.ndarray, np.ndarray, list[PaddedBucket], list[PaddedBucket]]
# Computes sums over blocks, given the IDF weights of their terms.
BlockAggregator = Callable[[Iterable[Block], np.ndarray], np.ndarray]
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# A one-vs-rest problem, as (loss function, positive label, positive class weight).
Problem = tuple[Loss, int, float]

_TIE = 1e-12
_BLOCK_ROWS = 10_000
# Target entries per bucket, sized so that multiplying a bucket stays within the CPU cache.
_BAND_ENTRIES = 8_192
# Computing the Gram matrix from pairwise products is faster when there are many sparse rows.
_MIN_PAIRED_ROWS = 2_000
_MAX_PAIRED_ENTRIES = 80


def _vectors_to_coo(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of sparse MLlib vectors to COO (row, column, value) arrays."""
    columns = vectors.field("indices")
    values = vectors.field("values")
    arrays = pc.list_parent_indices(columns), columns.flatten(), values.flatten()
    return tuple(array.to_numpy() for array in arrays)


def _lookup_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and term index of each in-vocabulary unigram or bigram occurrence."""
    terms, rows, codes = find_terms(texts)
    term_indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
    in_vocabulary = term_indices >= 0
    return rows[in_vocabulary], term_indices[in_vocabulary]


def _compute_tfidf_weights(
    rows: np.ndarray, columns: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate occurrences into COO (row, column, count x idf) arrays, sorted by row."""
    flat_indices = downcast_indices(rows.astype(np.int64) * len(idf) + columns)
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(unique_indices.astype(np.int64), len(idf))
    return rows, columns, counts * idf[columns]


def _inverse_l2_norms(
    rows: np.ndarray, weights: np.ndarray, num_rows: int
) -> np.ndarray:
    norms = np.sqrt(np.bincount(rows, weights * weights, num_rows))
    return 1 / np.where(norms > 0, norms, 1)


def tfidf_vectors(
    texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> pa.StructArray:
    """Convert preprocessed texts to L2-normalized sparse MLlib vectors, ignoring unknown terms."""
    num_rows, width = len(texts), len(vocabulary)
    rows, columns, weights = _compute_tfidf_weights(
        *_lookup_terms(texts, vocabulary), idf
    )
    weights *= _inverse_l2_norms(rows, weights, num_rows)[rows]

    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, width, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, weights),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def predict_labels(
    vectors: pa.StructArray, coefficients: np.ndarray, intercepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each vector's top label. Ties resolve to the lowest index."""
    rows, columns, values = _vectors_to_coo(vectors)
    dot_products = [
        np.bincount(rows, label_coefs[columns] * values, len(vectors))
        for label_coefs in coefficients
    ]
    scores = np.array(dot_products) + intercepts[:, None]
    max_scores = scores.max(axis=0)
    return np.argmax(scores >= max_scores - _TIE, axis=0), max_scores


def _bucket_by_length(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> Iterator[PaddedBucket]:
    """Pack occurrences into buckets, grouping rows of similar length to reduce padding."""
    columns_by_row = downcast_indices(
        np.append(columns[np.argsort(downcast_indices(rows), kind="stable")], width)
    )
    lengths = np.bincount(rows)
    row_offsets = np.cumsum(lengths) - lengths
    remaining_rows = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining_rows):
        positions = np.arange(lengths[remaining_rows[0]])[:, None]
        bucket_rows, remaining_rows = np.split(
            remaining_rows, [max(1, _BAND_ENTRIES // len(positions))]
        )
        entry_indices = np.where(
            positions < lengths[bucket_rows], row_offsets[bucket_rows] + positions, -1
        )
        yield downcast_indices(bucket_rows), columns_by_row[entry_indices]


def _buckets_to_coordinates(buckets: list[PaddedBucket], width: int) -> np.ndarray:
    """Unpack `buckets` into row and column indices, dropping the padding."""
    padded = [
        np.stack(np.broadcast_arrays(*bucket)).reshape(2, -1) for bucket in buckets
    ]
    coordinates = np.concatenate([np.empty((2, 0), np.uint8), *padded], axis=1)
    return coordinates.compress(coordinates[1] < width, axis=1).astype(int)


def _sparse_dense_matmul(
    buckets: list[PaddedBucket], dense: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a sparse count matrix by `dense`, with one lookup per occurrence for all columns."""
    width = dense.shape[1]
    # NumPy gathers 16-byte rows much faster than 12-byte rows.
    padded = np.zeros((len(dense) + 1, 4 if width == 3 else width), np.float32)
    padded[:-1, :width] = dense
    product = np.zeros((num_rows, padded.shape[1]), np.float32)
    for rows, columns in buckets:
        gathered = padded.take(columns, axis=0).reshape(len(columns), -1)
        product[rows] = (np.ones(len(columns), np.float32) @ gathered).reshape(
            len(rows), -1
        )
    return product[:, :width]


def pack_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack batches of (label, preprocessed text) into rows that each hold a pickled `Block`."""
    tables = (pa.table(batch) for batch in batches)
    for batch in (chunk for table in tables for chunk in table.to_batches(_BLOCK_ROWS)):
        review_indices, term_indices = _lookup_terms(batch["text"], vocabulary)
        rows, _, weights = _compute_tfidf_weights(review_indices, term_indices, idf)
        block = (
            downcast_indices(batch["label"].to_numpy()),
            _inverse_l2_norms(rows, weights, len(batch)),
            list(_bucket_by_length(review_indices, term_indices, len(vocabulary))),
            list(_bucket_by_length(term_indices, review_indices, len(batch))),
        )
        yield pa.record_batch({"bytes": [pickle.dumps(block)]})


def _serialize_slice(
    slice_id: int, sums: np.ndarray, precision: type
) -> pa.RecordBatch:
    payload = sums.astype(precision).tobytes()
    return pa.record_batch(
        {"slice": np.array([slice_id], np.int32), "bytes": [payload]}
    )


def _iter_buffers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Buffer]:
    return (payload.as_buffer() for batch in batches for payload in batch["bytes"])


def aggregate_blocks(
    batches: Iterator[pa.RecordBatch],
    aggregator: BlockAggregator,
    idf: np.ndarray,
    precision: type,
    num_slices: int,
) -> Iterator[pa.RecordBatch]:
    """Apply `aggregator` to a task's packed blocks and yield one row of partial sums per slice."""
    sums = aggregator(map(pickle.loads, _iter_buffers(batches)), idf)
    for slice_id, slice_sums in enumerate(np.array_split(sums.ravel(), num_slices)):
        yield _serialize_slice(slice_id, slice_sums, precision)


def _sum_by_slice(
    precision: type, batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for slice_id, payload in zip(
            batch["slice"].to_pylist(), _iter_buffers([batch])
        ):
            sums = np.frombuffer(payload, precision)
            if slice_id not in totals:
                totals[slice_id] = np.zeros(len(sums))
            totals[slice_id] += sums
    return totals


def merge_sums(
    precision: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge rows of partial sums into one row per slice."""
    for slice_id, total in _sum_by_slice(precision, batches).items():
        yield _serialize_slice(slice_id, total, precision)


def concat_slice_sums(
    precision: type, batches: Iterable[pa.RecordBatch], size: int
) -> np.ndarray:
    """Concatenate the per-slice totals in slice order, or return `size` zeros for empty input."""
    totals = _sum_by_slice(precision, batches)
    return np.concatenate(
        [totals[slice_id] for slice_id in sorted(totals)] or [np.zeros(size)]
    )


def weights_by_label(
    blocks: Iterable[Block], idf: np.ndarray, label_count: int
) -> np.ndarray:
    """Sum TF-IDF weights by label and term, returning a flat array in label-major order."""
    totals = np.zeros(label_count * len(idf))
    for labels, inverse_norms, by_review, _ in blocks:
        rows, term_indices = _buckets_to_coordinates(by_review, len(idf))
        flat_indices = labels[rows].astype(np.int64) * len(idf) + term_indices
        totals += np.bincount(
            flat_indices, inverse_norms[rows] * idf[term_indices], len(totals)
        )
    return totals


def _gram_matrix_from_pairs(
    lengths: np.ndarray, columns: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Compute the Gram matrix from pairwise products within rows of the given `lengths`."""
    row_offsets = np.cumsum(lengths) - lengths
    upper = np.zeros(width * width)
    # `np.add.at` is many times slower on an array with an unpickled dtype.
    weights = weights.view(np.float64)
    for length in np.unique(lengths[lengths > 1]):
        entry_indices = row_offsets[lengths == length] + np.arange(length)[:, None]
        entry_columns = columns[entry_indices]
        values = weights[entry_indices]
        for i in range(1, length):
            flat_indices = entry_columns[i - 1] * width + entry_columns[i:]
            np.add.at(upper, flat_indices.ravel(), (values[i - 1] * values[i:]).ravel())
    upper = upper.reshape(width, width)
    gram = upper + upper.T
    np.fill_diagonal(gram, np.bincount(columns, weights * weights, width))
    return gram


def _compute_gram_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    width: int,
) -> np.ndarray:
    """Compute X.T @ X for a COO matrix X whose entries are unique and sorted by row."""
    lengths = np.bincount(rows, minlength=num_rows)
    is_dense_row = (lengths > _MAX_PAIRED_ENTRIES) | (num_rows < _MIN_PAIRED_ROWS)
    in_dense_row = is_dense_row[rows]
    dense_row_indices = np.cumsum(is_dense_row) - 1
    dense = np.zeros((is_dense_row.sum(), width), np.float32)
    dense[dense_row_indices[rows[in_dense_row]], columns[in_dense_row]] = weights[
        in_dense_row
    ]
    if is_dense_row.all():
        return dense.T @ dense
    sparse_gram = _gram_matrix_from_pairs(
        lengths[~is_dense_row], columns[~in_dense_row], weights[~in_dense_row], width
    )
    return dense.T @ dense + sparse_gram


def column_moments(
    blocks: Iterable[Block], idf: np.ndarray, leading: int
) -> np.ndarray:
    """Return column sums, sums of squares and the Gram matrix of the first `leading` columns.

    The results are concatenated into one flat array. The sums and sums of squares include an
    all-ones intercept column after the term columns.
    """
    moments = np.zeros((2, len(idf) + 1))
    gram = np.zeros((leading, leading))
    for labels, inverse_norms, by_review, _ in blocks:
        rows, columns, weights = _compute_tfidf_weights(
            *_buckets_to_coordinates(by_review, len(idf)), idf
        )
        weights *= inverse_norms[rows]
        moments[:, :-1] += [
            np.bincount(columns, weights**power, len(idf)) for power in (1, 2)
        ]
        moments[:, -1] += len(labels)
        is_leading = columns < leading
        entries = rows[is_leading], columns[is_leading], weights[is_leading]
        gram += _compute_gram_matrix(*entries, len(labels), leading)
    return np.concatenate([moments, gram], axis=None)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ln(1 + exp(-margin)) and its derivative."""
    losses = np.log(1 + np.exp(-np.abs(margins))) - np.minimum(margins, 0)
    return losses, np.exp(-losses) - 1


def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return max(0, 1 - margin)^2 and its derivative."""
    hinge = np.maximum(0, 1 - margins)
    return hinge * hinge, -2 * hinge


def gradients_and_losses(
    blocks: Iterable[Block],
    idf: np.ndarray,
    problems: Sequence[Problem],
    points: np.ndarray,
) -> np.ndarray:
    """Return one column per problem: the gradient of its total loss, followed by that loss.

    Each problem is evaluated at its column of `points`, which holds one coefficient per term
    followed by the intercept.
    """
    idf_scaled_coefs = (idf[:, None] * points[:-1]).astype(np.float32)
    term_gradients = np.zeros(idf_scaled_coefs.shape)
    intercept_gradients, losses = np.zeros((2, len(problems)))
    for labels, inverse_norms, by_review, by_term in blocks:
        dot_products = _sparse_dense_matmul(by_review, idf_scaled_coefs, len(labels))
        row_gradients = np.empty_like(dot_products)
        for i, (loss_fn, label, class_weight) in enumerate(problems):
            is_positive = labels == label
            signs = 2.0 * is_positive - 1
            sample_weights = 1 + (class_weight - 1) * is_positive
            row_losses, derivatives = loss_fn(
                signs * (inverse_norms * dot_products[:, i] + points[-1, i])
            )
            score_gradients = sample_weights * signs * derivatives
            row_gradients[:, i] = inverse_norms * score_gradients
            intercept_gradients[i] += score_gradients.sum()
            losses[i] += (sample_weights * row_losses).sum()
        term_gradients += _sparse_dense_matmul(by_term, row_gradients, len(idf))
    return np.vstack([idf[:, None] * term_gradients, intercept_gradients, losses])
