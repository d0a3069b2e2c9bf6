"""Burrows-Wheeler transforms (BWT) of string shards, merged by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics 30, 2014). It computes how the shards' rows
interleave without reading the strings or reordering rows within a shard. As in Egidi and Manzini
(SPIRE 2017), resolved rows are skipped, and the steps at which rows diverge give the longest common
prefix (LCP) array. Each step doubles the length of the sorted prefixes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import lengths_to_offsets

# Every string ends in this symbol. Byte b is encoded as symbol b + 1.
TERMINATOR = 0
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class MergedSuffixes(NamedTuple):
    """The rows of all shards in suffix order. Rows are numbered consecutively across shards."""

    interleave: np.ndarray
    common_prefix: np.ndarray


def _group_sorted_keys(
    sorted_keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's group start position and a mask of tied keys. `positions` must ascend."""
    is_boundary = np.ones(len(positions) + 1, bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_boundary[1:-1])
    return np.maximum.accumulate(positions * is_boundary[:-1]), ~(
        is_boundary[:-1] & is_boundary[1:]
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard by prefix doubling."""
    size = len(symbols)
    padded = np.concatenate([symbols + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]

    starts = np.arange(size)
    positions = np.arange(size)
    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    prefix_len = _SYMBOLS_PER_KEY
    while len(starts):
        order = np.argsort(keys)
        suffixes[positions] = starts = starts[order]
        group_starts, is_tied = _group_sorted_keys(keys[order], positions)
        rank[starts] = group_starts + 1
        starts = starts[is_tied]
        positions = positions[is_tied]
        keys = rank[starts] << 32 | rank[np.minimum(starts + prefix_len, size)]
        prefix_len *= 2
    return suffixes


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT (the symbol preceding each sorted suffix) and its suffix array."""
    suffixes = build_suffix_array(symbols)
    return symbols[suffixes - 1], suffixes


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Interleave the rows of several BWTs, ordered by at least their first `depth` symbols.

    `common_prefix` is the LCP length of each row and the previous row, capped at `depth`.
    Terminators never compare equal, so a common prefix cannot cross a string boundary.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in transforms])
    size = int(offsets[-1])
    # LF mapping: the k-th c in a BWT corresponds to the k-th suffix starting with c. Its inverse
    # gives each row's first symbol and the row of the suffix that starts one symbol later.
    next_row = [
        np.argsort(bwt, kind="stable") + offset
        for bwt, offset in zip(transforms, offsets)
    ]
    next_row = np.concatenate(next_row).astype(np.int32)
    first_symbols = np.concatenate(transforms)[next_row]

    rows = np.arange(size)
    positions = np.arange(size)
    interleave = np.empty(size, np.int64)
    keys = np.where(first_symbols == TERMINATOR, rows - size, first_symbols)
    rank = np.empty(size, np.int32)
    steps = []
    prefix_len = 1
    while True:
        # Keys are already sorted within each shard, so this stable sort merges one run per shard.
        order = np.argsort(keys, kind="stable")
        interleave[positions] = merged = rows[order]
        rank = rank.copy()
        rank[merged], is_tied = _group_sorted_keys(keys[order], positions)
        steps.append((prefix_len, rank, next_row))
        if prefix_len >= depth or not is_tied.any():
            return MergedSuffixes(
                interleave, np.minimum(_compute_lcp_array(interleave, steps), depth)
            )

        is_unresolved = np.empty(len(rows), bool)
        is_unresolved[order] = is_tied
        rows = rows[is_unresolved]
        positions = positions[is_tied]
        successors = next_row[rows]
        keys = rank[rows].astype(np.int64) << 32 | rank.take(successors)
        next_row = next_row.copy()
        next_row[rows] = next_row.take(successors)
        prefix_len *= 2


def _compute_lcp_array(
    interleave: np.ndarray, steps: list[tuple[int, np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP lengths of adjacent rows by replaying the doubling steps in reverse.

    Rows with equal rank at a step share a prefix of that length, so comparison resumes after it.
    """
    left = interleave[:-1].copy()
    right = interleave[1:].copy()
    lengths = np.zeros(len(interleave), np.int64)
    for prefix_len, rank, next_row in reversed(steps):
        matches = np.flatnonzero(rank[left] == rank[right])
        lengths[1:][matches] += prefix_len
        left[matches] = next_row[left[matches]]
        right[matches] = next_row[right[matches]]
    return lengths
