"""Word splitting and cached tokenization that encodes each distinct word only once."""

import itertools
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from starsift.llm.arrays import (
    to_binary_array,
    byte_view,
    list_offsets,
    lengths_to_offsets,
)
from starsift.sources import files

Loaded = TypeVar("Loaded")
# The concatenated token ids of a batch of texts, and the start offset of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 256


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts, and each text's start offset."""

    coded: pa.DictionaryArray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words matching `WORD_PATTERN`."""
    split_texts = pc.ascii_split_whitespace(texts)
    flattened = split_texts.flatten()
    is_word = pc.binary_length(flattened).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[list_offsets(split_texts)]
    return Words(flattened.filter(is_word).dictionary_encode(), offsets)


class WordEncoder:
    """Encodes words as token ids, caching about `capacity` bytes of words and ids.

    The cache is a pair of Arrow arrays, so a cached word is never converted to a Python object.
    Each call scans the cache once, a cost amortized over slices of about `WORD_SLICE_BYTES`.
    """

    def __init__(
        self, encode: Callable[[list[str]], Encoded], capacity: int = 24 << 20
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, words: Words) -> Encoded:
        distinct_words = words.coded.dictionary.cast(pa.string())
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))

        data, offsets = byte_view(
            self._ids.take(cache_indices).take(words.coded.indices)
        )
        while self._words and self._words.nbytes + self._ids.nbytes > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        ids = data.view(np.uint32)
        return ids, offsets[words.offsets] // ids.itemsize

    def _learn(self, words: pa.Array) -> None:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        new_ids = (
            to_binary_array(*self._encode(word_list[start : start + _WORDS_PER_CALL]))
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, words])


def flatten_token_ids(id_lists: list[list[int]]) -> Encoded:
    """Flatten lists of token ids into one array, and return it with each list's start offset."""
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return (
        np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32, offsets[-1]),
        offsets,
    )


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return files.join(folder, name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or a URI accessible to Spark."""
    return files.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()


def broadcast_vocabulary(
    spark: SparkSession, vocabulary: bytes, load: Callable[[bytes], Loaded]
) -> Callable[[], Loaded]:
    """Broadcast a vocabulary and return a getter for tasks that loads it once per Python worker."""
    vocabulary_broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_load() -> Loaded:
        state = vocabulary_broadcast.value
        if "loaded" not in state:
            state["loaded"] = load(state["vocabulary"])
        return state["loaded"]

    return get_or_load
