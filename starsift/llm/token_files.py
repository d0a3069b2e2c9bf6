"""Read and write a tokenized corpus as flat files that a training loop can memory-map.

Documents are sorted by ascending doc_id, and each task writes its own part files:

    part-N.tokens    concatenated token ids, as little-endian uint16 or uint32
    part-N.offsets   each document's start offset in the part, plus the final end offset, as uint64
    part-N.doc_ids   the doc_id of each document, as an Arrow stream
    manifest.json    the token dtype, and each part's global token and document offsets

The manifest is written last, so its presence marks the output as complete.
"""

import itertools
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from starsift.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    sanitize_utf8,
    slice_by_size,
)
from starsift.llm.task_files import (
    create,
    open_mapped,
    part_name,
    resolve_empty_output_dir,
)
from starsift.llm.words import (
    WORD_SLICE_BYTES,
    Encoded,
    WordEncoder,
    flatten_token_ids,
    broadcast_vocabulary,
    read_vocabulary,
    split_words,
)
from starsift.sources import files

Encoder = Callable[[pa.Array], Encoded]

_MANIFEST = "manifest.json"
_OFFSET_TYPE = "<u8"
# Chosen because it is rare in prose and encodes to a single token in any vocabulary.
_SEPARATOR = "`"
_SPACING_PROBE = " One  two,\tthree\n\nfour 5 "


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
) -> dict:
    """Tokenize each document, append `end_id`, and write the token ids to a new `folder`.

    `tokenizer_file` is a JSON file in the `tokenizers` library format. `by_word` encodes each
    distinct word only once, which is several times faster and produces the same ids. It requires a
    tokenizer that discards whitespace and raises ValueError otherwise. Returns the manifest.

    Null or empty text produces only the end id, and long text is never truncated. Null doc_ids sort
    last, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces a manifest with no parts.
    """
    spark = docs.sparkSession
    folder = resolve_empty_output_dir(spark, folder)
    vocabulary = read_vocabulary(spark, tokenizer_file)
    tokenizer = _load_tokenizer(vocabulary)
    text_ids, *ids_per_word = (
        _encode(tokenizer, text) for text in [_SPACING_PROBE, *_SPACING_PROBE.split()]
    )
    if by_word and text_ids != list(itertools.chain(*ids_per_word)):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot go word by word"
        )
    if not 0 <= end_id < 2**32:
        raise ValueError(f"The end id must be an unsigned 32-bit integer, not {end_id}")
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"

    # The last two keys let range partitioning split a skewed doc_id, or duplicates of one row.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        docs.select("doc_id", sanitize_utf8("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encoder = broadcast_vocabulary(spark, vocabulary, partial(_load_encoder, by_word))
    write_partition = partial(_write_part, folder, encoder, end_id, id_type)
    part_stats = sorted(
        sorted_docs.mapInArrow(
            write_partition, "name string, documents long, tokens long"
        ).collect()
    )

    document_bases = lengths_to_offsets(
        [part.documents for part in part_stats]
    ).tolist()
    token_bases = lengths_to_offsets([part.tokens for part in part_stats]).tolist()
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "doc_id_type": sorted_docs.dtypes[0][1],
        "documents": document_bases[-1],
        "tokens": token_bases[-1],
        "parts": [
            {**part.asDict(), "document_base": document_base, "token_base": token_base}
            for part, document_base, token_base in zip(
                part_stats, document_bases, token_bases
            )
        ],
    }
    files.write_json(spark, files.join(folder, _MANIFEST), manifest)
    return manifest


def _load_tokenizer(vocabulary: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _load_encoder(by_word: bool, vocabulary: bytes) -> Encoder:
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = _load_tokenizer(vocabulary)
    if not by_word:
        return lambda texts: flatten_token_ids(
            [_encode(tokenizer, text) for text in texts.tolist()]
        )
    encode_words = WordEncoder(partial(_encode_words, tokenizer))
    return lambda texts: encode_words(split_words(texts))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Encoded:
    """Encode words as one delimited string, or individually if the separators are ambiguous."""
    sep_ids = _encode(tokenizer, _SEPARATOR)
    ids = np.array(
        _encode(tokenizer, f" {_SEPARATOR} ".join(["", *words, ""])), np.uint32
    )
    sep_positions = np.flatnonzero(ids == sep_ids[0]) if len(sep_ids) == 1 else []
    if len(sep_positions) != len(words) + 1:
        return flatten_token_ids([_encode(tokenizer, word) for word in words])
    return np.delete(ids, sep_positions), sep_positions - np.arange(len(sep_positions))


def _write_part(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    id_type: str,
    batches: Batches,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = part_name("part")
    n_documents = n_tokens = 0
    with (
        create(f"{folder}/{name}.tokens") as token_file,
        create(f"{folder}/{name}.offsets") as offset_file,
        create(f"{folder}/{name}.doc_ids") as id_file,
        pa.ipc.new_stream(
            id_file, first_batch.select(["doc_id"]).schema
        ) as doc_id_writer,
    ):
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in itertools.chain([first_batch], batches):
            doc_id_writer.write(batch.select(["doc_id"]))
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), WORD_SLICE_BYTES
            ):
                ids, offsets = encoder()(batch["text"][row_slice])
                token_file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                end_offsets = n_tokens + np.cumsum(np.diff(offsets) + 1)
                offset_file.write(end_offsets.astype(_OFFSET_TYPE))
                n_documents, n_tokens = n_documents + len(end_offsets), int(
                    end_offsets[-1]
                )
    yield pa.record_batch(
        {"name": [name], "documents": [n_documents], "tokens": [n_tokens]}
    )


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read the documents in `folder` as (doc_id, start, n_tokens, token_ids), one task per part.

    `start` is the document's global token offset. `token_ids` is an array, or with `as_bytes`
    a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = files.read_json(spark, files.join(folder, _MANIFEST))
    if manifest is None:
        raise FileNotFoundError(
            f"{folder} has no {_MANIFEST}; its writer did not finish"
        )
    schema = (
        f"doc_id {manifest['doc_id_type']}, start long, n_tokens long,"
        f" token_ids {'binary' if as_bytes else 'array<long>'}"
    )
    n_parts = len(manifest["parts"])
    read_partition = partial(
        _read_parts, files.qualify_path(spark, folder), manifest, as_bytes
    )
    return spark.range(0, n_parts, numPartitions=max(n_parts, 1)).mapInArrow(
        read_partition, schema
    )


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, stop: int
) -> np.ndarray:
    """Read elements [start, stop) of a flat file. Zero-copy if the file is memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer((stop - start) * itemsize), dtype)


def _read_parts(
    folder: str, manifest: dict, as_bytes: bool, batches: Batches
) -> Batches:
    for part_index in (index for batch in batches for index in batch["id"].tolist()):
        part = manifest["parts"][part_index]
        stem = f"{folder}/{part['name']}"
        with (
            open_mapped(f"{stem}.tokens") as token_file,
            open_mapped(f"{stem}.offsets") as offset_file,
            open_mapped(f"{stem}.doc_ids") as id_file,
        ):
            docs_read = 0
            for id_batch in pa.ipc.open_stream(id_file):
                offsets = _read_array_slice(
                    offset_file, _OFFSET_TYPE, docs_read, docs_read + len(id_batch) + 1
                )
                offsets = offsets.astype(np.int64)
                docs_read += len(id_batch)
                for row_slice in slice_by_size(np.diff(offsets)):
                    slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
                    ids = _read_array_slice(
                        token_file,
                        manifest["id_type"],
                        slice_offsets[0],
                        slice_offsets[-1],
                    )
                    columns = {
                        "doc_id": id_batch["doc_id"][row_slice],
                        "start": part["token_base"] + slice_offsets[:-1],
                        "n_tokens": np.diff(slice_offsets),
                        "token_ids": _to_token_id_array(
                            ids, slice_offsets - slice_offsets[0], as_bytes
                        ),
                    }
                    yield pa.record_batch(columns)


def _to_token_id_array(
    ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if as_bytes:
        return to_binary_array(ids.astype("<u4"), offsets)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
