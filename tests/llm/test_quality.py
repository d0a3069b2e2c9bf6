import base64
import math
import random
from collections import Counter
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from starsift.llm import queries
from starsift.llm.quality import drop_low_quality, apply_quality_rules, measure_quality
from starsift.llm.words import (
    WordEncoder,
    flatten_token_ids,
    split_words,
    vocabulary_path,
)
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, words_of
from tests.support import collect_sorted, sample_dir

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Sample prose written for these tests.
ENGLISH = (
    "The ferry left the harbour shortly after dawn, and most of the passengers stayed on deck to"
    " watch the town shrink behind them. An hour later the wind had risen so much that the crew"
    " asked everyone to go inside, where coffee was served and two children began an endless game"
    " of cards. Nobody noticed the island until its lighthouse stood right beside the window."
)
RUSSIAN = (
    "Паром вышел из гавани вскоре после рассвета, и почти все пассажиры остались на палубе, чтобы"
    " посмотреть, как исчезает город. Через час ветер усилился настолько, что команда попросила"
    " всех зайти внутрь, где подавали кофе, а двое детей начали бесконечную игру в карты. Никто не"
    " заметил остров, пока его маяк не оказался прямо за окном."
)


def base_rules(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(words) < 50 or 2 * len(repeat_positions) > len(words),
    )


def test_base_rules_on_edge_cases_and_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        " ".join(unique_words + ["a"] * 50),
        " ".join(unique_words + ["a"] * 51),
        "a b",
        "c a b c",
        "a b c\n \n \na b c\na b c\r\n<#>",
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, texts + corpus.edge_case_rows()), "kept", *BASE_COLUMNS
    )
    result = apply_quality_rules(measure_quality(docs))
    rows = collect_sorted(result, "text", "kept", *BASE_COLUMNS)
    assert len(rows) == docs.count()
    for text, kept, *base_metrics in rows:
        assert tuple(base_metrics) == base_rules(text)
        assert kept is False or not base_metrics[-1]
    corpus.assert_conflicting_columns_preserved(result)


def test_fertility_metrics_match_reference_tokenizers_on_full_text(spark):
    lines = (
        Path(vocabulary_path("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )

    for row in measure_quality(
        documents(spark, [ENGLISH, RUSSIAN, "it's\n\n𓀀 ok"])
    ).collect():
        words = words_of(row.text)
        tokens, pieces = encoding.encode(" " + " ".join(words)), model.encode(
            " ".join(words)
        )
        windows = [tokens[: start + 64][-64:] for start in range(0, len(tokens), 64)]
        entropies = [
            fmean(-math.log2(w.count(token) / len(w)) for token in w) for w in windows
        ]
        assert row.chars_per_token == pytest.approx(row.word_chars / len(tokens))
        assert row.byte_fallback_share == pytest.approx(
            fmean(map(model.is_byte, pieces))
        )
        assert row.token_entropy == pytest.approx(fmean(entropies))


def test_applies_per_script_thresholds(spark):
    # Synthetic texts that are deliberately corrupted or meaningless.
    rng = random.Random(0)
    mojibake = RUSSIAN.encode().decode("latin-1")
    hieroglyphs = " ".join(f"a{chr(0x13000 + rng.randrange(900))}" for _ in range(80))
    random_cyrillic = " ".join(rng.choices("абвгдежзиклмн", k=300)).replace(" ", "ѣѳѵ ")
    docs = documents(spark, [ENGLISH, RUSSIAN, mojibake, hieroglyphs, random_cyrillic])
    assert collect_sorted(
        apply_quality_rules(measure_quality(docs)), "doc_id", "script", "kept"
    ) == [
        (0, "latin", True),
        (1, "cyrillic", True),
        (2, "latin", False),
        (3, "latin", False),
        (4, "cyrillic", False),
    ]


def test_keeps_clean_text_when_language_is_mostly_junk(spark):
    junk = [generate_text(200, seed).replace(" ", "$$$ ") for seed in range(40)]
    docs = corpus.with_conflicting_columns(
        documents(spark, [generate_text(200, 99), *junk]), "kept", "script"
    )
    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes and (0, "mine") in collect_sorted(
        filtered, "doc_id", "kept"
    )


def make_junk_text(seed: int) -> str:
    """Generate junk text that passes the base rules and its script's fixed thresholds."""
    return generate_text(100, seed).replace(" ", " | ")


@pytest.mark.parametrize(
    "flood",
    [
        [make_junk_text(0)] * 20,
        [make_junk_text(0)] * 400,
        [f"{make_junk_text(0)} {n}" for n in range(20)],
    ],
    ids=["a third are copies", "most are copies", "a third are near copies"],
)
def test_duplicated_junk_does_not_loosen_learned_thresholds(spark, flood):
    texts = [
        *(generate_text(200, seed) for seed in range(40)),
        make_junk_text(1),
        *flood,
    ]
    assert collect_sorted(drop_low_quality(documents(spark, texts)), "doc_id") == [
        (n,) for n in range(40)
    ]


def test_rare_language_falls_back_to_learned_script_thresholds(spark):
    texts = [generate_text(200, seed) for seed in range(40)]
    clean = [
        (40, generate_text(200, 40), "fr", "a"),
        (41, ENGLISH, None, "a"),
        (42, RUSSIAN, "ru", "a"),
    ]
    junk = [
        (43, make_junk_text(1), "fr", "a"),
        (44, make_junk_text(2), None, "a"),
        (45, make_junk_text(3), "es", "a"),
    ]
    filtered = drop_low_quality(documents(spark, texts + clean + junk))
    assert collect_sorted(filtered, "doc_id") == [(n,) for n in range(43)]


def test_word_encoder_returns_same_ids_after_cache_eviction():
    encoder = WordEncoder(
        lambda words: flatten_token_ids([word.encode() for word in words]), capacity=900
    )
    for seed in range(3):
        texts = [generate_text(30, seed), "", generate_text(30, seed + 1)]
        ids, offsets = encoder(split_words(pa.array(texts)))
        decoded = [
            bytes(ids[start:end].tolist()).decode()
            for start, end in zip(offsets, offsets[1:])
        ]
        assert decoded == [text.replace(" ", "") for text in texts]


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_quality_filter_query_agrees_with_held_out_labels(spark):
    rows = collect_sorted(
        queries.quality_filter_results(spark, sample_dir("sf0.01")),
        "doc_id",
        "kept",
        *BASE_COLUMNS,
    )
    texts = [text for _, text, *_ in corpus.sample_rows("documents", "sf0.01")]
    assert [row[2:] for row in rows] == list(map(base_rules, texts))

    labels = {
        doc_id: quality for doc_id, quality, _ in corpus.sample_rows("labels", "sf0.01")
    }
    predictions = [
        (labels.get(doc_id), kept) for doc_id, kept, *_, failed in rows if not failed
    ]
    assert fmean(kept for quality, kept in predictions if quality == 1) > 0.995
    assert fmean(kept for quality, kept in predictions if quality == 0) < 0.2
