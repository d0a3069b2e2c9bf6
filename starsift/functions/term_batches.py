"""Term extraction and counting over Arrow batches of `text.normalize_for_tokenization` output.

This module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIGURES = ("term_count", "doc_count")
# Above this size a task merges its buffered counts, and flushes them if they still exceed half of it.
_HELD_BYTES = 48 * 2**20
# Translation table that maps each non-token ASCII character to a space.
_SPACED = bytes(
    b if b > 127 or chr(b).isalnum() or chr(b) == "_" else ord(" ") for b in range(256)
)


def downcast_indices(indices: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits, which also sorts fastest."""
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and text of each token, in order."""
    # A slice shares its parent batch's buffers, so copy it to get only its own bytes.
    *layout_buffers, data_buffer = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(data_buffer.to_pybytes().translate(_SPACED))
    parts = pc.split_pattern(
        pa.Array.from_buffers(texts.type, len(texts), [*layout_buffers, translated]),
        " ",
    )
    is_token = pc.greater(pc.binary_length(parts.flatten()), 1)
    return pc.list_parent_indices(parts).filter(
        is_token
    ).to_numpy(), parts.flatten().filter(is_token)


def find_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct unigrams and bigrams, plus each occurrence's row index and term index."""
    row_indices, tokens = _tokenize(texts)
    encoded_tokens = tokens.dictionary_encode()
    unigrams = encoded_tokens.dictionary
    codes = encoded_tokens.indices.to_numpy().astype(np.int64)
    is_bigram = row_indices[:-1] == row_indices[1:]
    encoded_bigrams = pa.array(
        (codes[:-1] * len(unigrams) + codes[1:])[is_bigram]
    ).dictionary_encode()
    bigram_tokens = map(
        unigrams.take, np.divmod(encoded_bigrams.dictionary.to_numpy(), len(unigrams))
    )
    bigrams = pc.binary_join_element_wise(*bigram_tokens, pa.scalar(" ", unigrams.type))
    return (
        pa.concat_arrays([unigrams, bigrams]),
        np.concatenate([row_indices, row_indices[1:][is_bigram]]),
        np.concatenate([codes, len(unigrams) + encoded_bigrams.indices.to_numpy()]),
    )


def _count_terms(texts: pa.Array) -> pa.Table:
    terms, row_indices, term_indices = find_terms(texts)
    term_doc_keys = np.sort(downcast_indices(term_indices * len(texts) + row_indices))
    repeated_terms = term_doc_keys[1:][term_doc_keys[1:] == term_doc_keys[:-1]].astype(
        np.int64
    ) // len(texts)
    term_counts = np.bincount(term_indices, minlength=len(terms))
    doc_counts = term_counts - np.bincount(repeated_terms, minlength=len(terms))
    return pa.table({"term": terms, "term_count": term_counts, "doc_count": doc_counts})


def _merge_term_counts(partial_counts: list[pa.Table]) -> pa.Table:
    by_term = pa.concat_tables(partial_counts).group_by("term", use_threads=False)
    sums = by_term.aggregate([(name, "sum") for name in FIGURES])
    return pa.table(
        {"term": sums["term"], **{name: sums[f"{name}_sum"] for name in FIGURES}}
    )


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial `term_count` and `doc_count` aggregates, which the caller must sum by `term`."""
    buffered_counts = []
    for batch in batches:
        buffered_counts.append(_count_terms(batch["text"]))
        if sum(counts.nbytes for counts in buffered_counts) > _HELD_BYTES:
            buffered_counts = [_merge_term_counts(buffered_counts)]
            if buffered_counts[0].nbytes > _HELD_BYTES // 2:
                yield from buffered_counts.pop().to_batches()
    if buffered_counts:
        yield from _merge_term_counts(buffered_counts).to_batches()
