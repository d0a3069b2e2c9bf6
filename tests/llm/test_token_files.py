import itertools
import json
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.words import vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import collect_sorted, sample_dir

# Synthetic text designed to expose differences between whole-text and per-word tokenization.
EDGE_CASE_TEXT = "ΟΔΟΣ Σ it 's don't ́e é x\x1cy\x85z <|endoftext|>a <|END 12 ` 3"


def make_encoder(name: str, end_id: int):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "id_type"),
    [
        ("word_bpe_49k.json", True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_edge_case_documents_round_trip_in_order(
    spark, configure, tmp_path, name, by_word, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = [*corpus.edge_case_rows(), (0, EDGE_CASE_TEXT, None, None)]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs, str(tmp_path), vocabulary_path(name), end_id, by_word=by_word
    )

    actual = read_token_files(spark, str(tmp_path)).collect()
    encode = make_encoder(name, end_id)
    expected = Counter((doc_id, encode(text)) for doc_id, text, *_ in rows)
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        -9,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
        None,
        None,
    ]
    starts = [0, *itertools.accumulate(row.n_tokens for row in actual)]
    assert [row.start for row in actual] == starts[:-1]

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert (manifest["id_type"], manifest["tokens"]) == (id_type, starts[-1])
    assert len(manifest["parts"]) > 1
    for part in manifest["parts"]:
        ids = np.memmap(tmp_path / f"{part['name']}.tokens", id_type, "r")
        offsets = np.memmap(tmp_path / f"{part['name']}.offsets", "<u8", "r")
        assert ids[: offsets[1]].tolist() == actual[part["document_base"]].token_ids
        assert (len(offsets), offsets[-1]) == (part["documents"] + 1, len(ids))


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    path = vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(documents(spark, []), str(tmp_path), path, 1, by_word=True)


def test_incomplete_output_raises_and_empty_input_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path("word_bpe_49k.json"), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_tokenised_documents_query_on_sample_data(spark):
    encode = make_encoder(queries.TOKENIZER_FILE, queries.END_ID)
    start = 0
    expected = []
    for doc_id, text, *_ in corpus.sample_rows("documents"):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted(queries.tokenised_documents(spark, sample_dir("sf0.001")))
        == expected
    )
