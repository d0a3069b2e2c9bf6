"""Executor-side helpers that encode overlapping text passages as sparse TF-IDF vectors."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

UNKNOWN_TERM_ID = -1
_HASH_BASE = 0x9E3779B97F4A7C15
# Scripts from the CJK radicals onward don't put spaces between words, so each character is a word.
_FIRST_CJK_CODE_POINT = 0x2E80
_ENTRIES_PER_BATCH = 512


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "Sparse":
        downcast_columns = self.columns.astype(np.min_scalar_type(self.shape[1]))
        order = np.argsort(downcast_columns, kind="stable")
        return Sparse(
            self.columns[order], self.rows[order], self.values[order], self.shape[::-1]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        row_offsets = lengths_to_offsets(lengths)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]).tolist():
            row_indices = np.flatnonzero(lengths == length)
            entry_indices = row_offsets[row_indices, None] + np.arange(length)
            values = self.values[entry_indices][:, None]
            columns = self.columns[entry_indices]
            batch_size = max(1, _ENTRIES_PER_BATCH // length)
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(row_indices), batch_size)
            ):
                product[row_indices[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product


class Passages(NamedTuple):
    """Word ranges, each with the index of its source text."""

    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def build_alphanumeric_table() -> np.ndarray:
    """Build a boolean lookup table marking which code points are alphanumeric."""
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def hash_words(
    texts: list[str], alnum_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lowercased alphanumeric words, and each text's word offset."""
    lowercased = [text.lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    is_alnum = alnum_table.take(code_points)
    is_non_cjk_alnum = is_alnum & (code_points < _FIRST_CJK_CODE_POINT)
    is_boundary = ~(is_non_cjk_alnum[:-1] & is_non_cjk_alnum[1:])
    before_starts = np.flatnonzero(is_alnum[1:] & is_boundary)
    word_ends = np.flatnonzero(is_alnum[:-1] & is_boundary)

    # Polynomial rolling hash: subtract two prefix sums, then rescale to cancel the word's offset.
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(code_points)))
    prefix_sums = powers * code_points
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = powers[::-1][before_starts] * np.uint64(
        pow(_HASH_BASE, -len(code_points), 2**64)
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowercased])
    return (
        prefix_sums[word_ends] - prefix_sums[before_starts]
    ) * inverse_powers, np.searchsorted(before_starts, text_starts)


def lookup_term_ids(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each word hash in `vocabulary`, or `UNKNOWN_TERM_ID` if it is absent."""
    return (
        pc.index_in(hashes, pa.array(vocabulary)).fill_null(UNKNOWN_TERM_ID).to_numpy()
    )


def split_passages(offsets: np.ndarray, width: int) -> Passages:
    """Split texts into passages of up to `width` words with 50% overlap, covering every word."""
    stride = width // 2
    text_lengths = np.diff(offsets)
    passage_counts = np.where(
        text_lengths > 0, 1 + -(-np.maximum(text_lengths - width, 0) // stride), 0
    )
    text_ids = offsets_to_segment_ids(lengths_to_offsets(passage_counts))
    starts = offsets[text_ids] + concat_ranges(0, passage_counts) * stride
    return Passages(text_ids, starts, np.minimum(width, offsets[text_ids + 1] - starts))


def count_terms(
    term_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (range index, term ID, count) for known terms in each word range, sorted by range."""
    is_known = term_ids != UNKNOWN_TERM_ID
    known_offsets = lengths_to_offsets(is_known)
    known_starts = known_offsets[starts]
    known_lengths = known_offsets[starts + lengths] - known_starts
    keys = (
        offsets_to_segment_ids(lengths_to_offsets(known_lengths)) << 32
        | term_ids[is_known][concat_ranges(known_starts, known_lengths)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def tf_idf(term_ids: np.ndarray, passages: Passages, idf: np.ndarray) -> Sparse:
    """Compute one L2-normalized TF-IDF row per passage, weighting terms by (1 + log count) * IDF.

    Out-of-vocabulary words have no column, but each adds to the norm as if it had the median IDF.
    """
    n_passages = len(passages.starts)
    rows, columns, counts = count_terms(term_ids, passages.starts, passages.lengths)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[columns]
    unknown_counts = passages.lengths - np.bincount(rows, counts, n_passages)
    norms = np.sqrt(
        np.bincount(rows, values**2, n_passages) + unknown_counts * np.median(idf) ** 2
    )
    return Sparse(
        rows, columns, (values / norms[rows]).astype(np.float32), (n_passages, len(idf))
    )
