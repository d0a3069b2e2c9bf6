"""Filter text by quality using count-based heuristics and metrics from public tokenizers.

Prose encodes to relatively few, diverse tokens. Markup, symbol runs, encoding errors and keyword
lists produce high token counts, frequent byte fallback or low token entropy. Typical values vary by
language and script, so each has its own bounds.
"""

import base64
from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    least,
    lit,
    percentile,
    struct,
    try_element_at,
    when,
)

from starsift.llm.arrays import (
    byte_view,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    concat_ranges,
    to_struct_array,
)
from starsift.llm.tables import (
    Materializer,
    content_key,
    keep,
    pack,
    scratch_tables,
    unpack,
)
from starsift.llm.words import (
    WORD_SLICE_BYTES,
    WordEncoder,
    Words,
    flatten_token_ids,
    broadcast_vocabulary,
    read_vocabulary,
    split_words,
    vocabulary_path,
)
from starsift.operators.keys import lookup_join


class QualityBounds(NamedTuple):
    """Metric thresholds that every text in a given script must satisfy."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float = 3.0


# Permissive, corpus-independent bounds, based on each script's bytes per character and how well
# multilingual vocabularies cover it.
SCRIPT_BOUNDS = {
    "other": QualityBounds(0.2, 8.0, 1.0),
    "latin": QualityBounds(1.2, 8.0, 0.3),
    "greek": QualityBounds(0.8, 7.0, 0.5),
    "cyrillic": QualityBounds(1.0, 7.0, 0.3),
    "hebrew": QualityBounds(0.7, 6.0, 0.6),
    "arabic": QualityBounds(0.7, 6.0, 0.6),
    "indic": QualityBounds(0.25, 5.0, 1.0),
    "thai": QualityBounds(0.25, 5.0, 1.0),
    "cjk": QualityBounds(0.3, 4.0, 0.9),
}
# Inclusive Unicode code point ranges for the letters of each script.
_SCRIPT_CODE_POINT_RANGES = {
    "other": [(0x0530, 0x058F), (0x0F00, 0x10FF), (0x1200, 0x18AF)],
    "latin": [(0x0041, 0x005A), (0x0061, 0x007A), (0x00C0, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "indic": [(0x0900, 0x0DFF)],
    "thai": [(0x0E00, 0x0EFF)],
    "cjk": [(0x1100, 0x11FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
}

SYMBOLS = "#*$%&|<>"
# Entropy is averaged over windows of this many tokens so that it does not grow with text length.
ENTROPY_WINDOW = 64
# The rank files' split pattern, with run lengths capped because BPE merging is quadratic in them.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^\s\p{L}\p{N}]{1,64}|\s{1,64}"
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "script": "string",
    "chars_per_token": "double",
    "byte_fallback_share": "double",
    "token_entropy": "double",
}
_BOUNDED_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")


def measure_quality(
    docs: DataFrame,
    *,
    tokenizer_dir: str | None = None,
    rank_file: str = "byte_bpe_multi_50k.tiktoken",
    piece_model: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Add quality metrics computed over each full text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by trigrams that occur more than once in the text.
    - `script`: the script with the most letters, with ties broken by `SCRIPT_BOUNDS` order.
    - `chars_per_token` and `token_entropy` (bits), using the byte-level vocabulary `rank_file`.
    - `byte_fallback_share`: the fraction of `piece_model` tokens that are single-byte fallbacks.
    - `text_digest`: a content key shared only by exact duplicates.

    Each word is tokenized with a single leading space, so whitespace does not affect token metrics.
    Null, empty and blank texts get 0 for every numeric metric and the script `other`. Existing
    columns with these names are overwritten; all others are preserved.
    """
    spark = docs.sparkSession
    ranks, pieces = (
        broadcast_vocabulary(
            spark, read_vocabulary(spark, vocabulary_path(name, tokenizer_dir)), loader
        )
        for name, loader in (
            (rank_file, _load_bpe_encoder),
            (piece_model, _load_sentencepiece_encoder),
        )
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    kernel = partial(_compute_metrics, ranks, pieces)
    metrics_df = pack(
        docs,
        measures=map_texts(kernel, "text", schema, WORD_SLICE_BYTES),
        digest=content_key(coalesce(col("text").cast("string"), lit(""))),
    )
    metric_cols = {name: col("measures")[name] for name in _METRIC_TYPES}
    return unpack(metrics_df, **metric_cols, text_digest=col("digest"))


def apply_quality_rules(
    metrics_df: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    script_bounds: Mapping[str, QualityBounds] = SCRIPT_BOUNDS,
    min_language_docs: int = 20,
) -> DataFrame:
    """Add `base_failed` and `kept` flags to rows with `lang` and the `measure_quality` columns.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. It
    is kept if it passes those rules and is within both its script's bounds and the bounds that
    `compute_language_bounds` fits for its language and script. A null language forms its own group.
    Languages with fewer than `min_language_docs` distinct texts fall back to bounds fitted on all
    texts in the same script. Duplicates do not affect the flags, and empty input returns an empty
    DataFrame. The input is materialized once, so pass only the columns you need.
    """
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    flagged_df = keep(
        metrics_df.withColumn("base_failed", (n_words < min_words) | too_repetitive)
    )
    group_key = struct(col("lang").alias("lang"), "script")
    language_bounds_df = compute_language_bounds(
        flagged_df.filter(~col("base_failed")), min_language_docs
    )
    language_bounds_df = language_bounds_df.select(group_key.alias("group"), "band")

    script_bounds_map = create_map(
        *(
            map_arg
            for script, bounds in script_bounds.items()
            for map_arg in (
                lit(script),
                _to_bounds_struct(*(lit(float(limit)) for limit in bounds)),
            )
        )
    )
    bounds_cols = [try_element_at(script_bounds_map, col("row.script")), col("band")]
    conditions = [
        ~col("row.base_failed"),
        *(bounds.isNull() | _is_within_bounds(bounds) for bounds in bounds_cols),
    ]
    joined_df = lookup_join(
        pack(flagged_df, group=group_key), language_bounds_df, ["group"], "left"
    )
    return unpack(joined_df, kept=reduce(and_, conditions))


def compute_language_bounds(metrics_df: DataFrame, min_docs: int = 20) -> DataFrame:
    """Return (lang, script, band) with bounds fitted on the metric quartiles of deduplicated texts.

    Each bound is three interquartile ranges (IQRs) from the median on the low-quality side, with a
    minimum margin of 15% for characters per token, 10% for entropy and 0.05 for byte fallback.
    Outliers inflate their half of the IQR, so it is estimated as twice the narrower half. They also
    skew the median, so the bounds are refitted on the texts within the initial bounds. Bounds are
    one-sided so that good prose is retained even when most of a language's texts are low quality.

    A language with fewer than `min_docs` texts in a script uses bounds fitted on the whole script.
    """
    group_key = struct("lang", "script").alias("group")
    # Rounding keeps the exact percentile's histogram small for partial aggregation before shuffling.
    rounded_metrics = (F.round(name, 2).alias(name) for name in _BOUNDED_METRICS)
    with scratch_tables(metrics_df.sparkSession) as materialize:
        deduplicated_df = materialize(
            metrics_df.select(group_key, "text_digest", *rounded_metrics)
            .distinct()
            .drop("text_digest")
        )
        language_bounds_df = _fit_bounds(
            pack(deduplicated_df, group=col("group")), materialize
        )
        language_bounds_df = keep(
            language_bounds_df.select(
                "group.*", "band", (col("docs") < min_docs).alias("small")
            )
        )
        small_groups_df = language_bounds_df.filter("small").drop("band")
        large_groups_df = language_bounds_df.filter(~col("small")).drop("small")
        if small_groups_df.isEmpty():
            return large_groups_df
        fallback_df = _fit_bounds(
            pack(deduplicated_df, group=col("group.script")), materialize
        )
        fallback_df = fallback_df.withColumnRenamed("group", "script")
        return keep(
            large_groups_df.union(
                small_groups_df.join(broadcast(fallback_df), "script").select(
                    large_groups_df.columns
                )
            )
        )


def drop_low_quality(docs: DataFrame, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the rows of `docs`, unchanged, that pass `apply_quality_rules` with its defaults."""
    wrapped_df = docs.select("text", "lang", struct("*").alias("document"))
    metrics_df = measure_quality(wrapped_df, tokenizer_dir=tokenizer_dir).drop("text")
    return apply_quality_rules(metrics_df).filter("kept").select("document.*")


def _fit_bounds(texts: DataFrame, materialize: Materializer) -> DataFrame:
    """Fit bounds per `group` of packed rows in two passes, returning (group, docs, band)."""
    initial_bounds_df = materialize(_compute_iqr_bounds(texts, lit(True)).drop("docs"))
    return _compute_iqr_bounds(
        lookup_join(texts, initial_bounds_df, ["group"]), _is_within_bounds(col("band"))
    )


def _compute_iqr_bounds(texts: DataFrame, is_included: Column) -> DataFrame:
    def compute_quartiles(name: str) -> Column:
        return percentile(when(is_included, col("row")[name]), [0.25, 0.5, 0.75]).alias(
            name
        )

    def compute_margin(name: str, min_margin: Column) -> Column:
        q1, median, q3 = (col(name)[i] for i in range(3))
        return greatest(3 * 2 * least(median - q1, q3 - median), min_margin)

    median_chars, median_fallback, median_entropy = (
        col(name)[1] for name in _BOUNDED_METRICS
    )
    bounds = _to_bounds_struct(
        median_chars - compute_margin("chars_per_token", 0.15 * median_chars),
        lit(float("inf")),
        median_fallback + compute_margin("byte_fallback_share", lit(0.05)),
        median_entropy - compute_margin("token_entropy", 0.10 * median_entropy),
    )
    quartiles_df = texts.groupBy("group").agg(
        count("*").alias("docs"), *map(compute_quartiles, _BOUNDED_METRICS)
    )
    return quartiles_df.select(
        "group", "docs", when(median_chars.isNotNull(), bounds).alias("band")
    )


def _to_bounds_struct(*limits: Column) -> Column:
    return struct(
        *(
            limit.alias(name)
            for name, limit in zip(QualityBounds._fields, limits, strict=True)
        )
    )


def _is_within_bounds(bounds: Column) -> Column:
    row = col("row")
    return (
        row.chars_per_token.between(
            bounds.min_chars_per_token, bounds.max_chars_per_token
        )
        & (row.byte_fallback_share <= bounds.max_byte_fallback_share)
        & (row.token_entropy >= bounds.min_token_entropy)
    )


def _load_bpe_encoder(vocabulary: bytes) -> WordEncoder:
    entries = (line.split() for line in vocabulary.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encode = encoding.encode_ordinary
    return WordEncoder(
        lambda words: flatten_token_ids([encode(f" {word}") for word in words])
    )


def _load_sentencepiece_encoder(vocabulary: bytes) -> tuple[WordEncoder, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    is_byte = np.array(
        [model.is_byte(piece_id) for piece_id in range(model.get_piece_size())]
    )
    return (
        WordEncoder(
            lambda words: flatten_token_ids(model.encode(words, num_threads=1))
        ),
        is_byte,
    )


def _compute_metrics(
    ranks: Callable[[], WordEncoder],
    pieces: Callable[[], tuple[WordEncoder, np.ndarray]],
    texts: pa.Array,
) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = (
        pc.utf8_length(words.coded.dictionary).take(words.coded.indices).to_numpy()
    )
    word_chars = sum_segments(word_lengths, words.offsets)
    data, offsets = byte_view(texts)
    contents = [content.tobytes() for content in np.split(data, offsets[1:-1])]
    token_ids, token_offsets = ranks()(words)
    encode_pieces, is_byte = pieces()
    piece_ids, piece_offsets = encode_pieces(words)
    fallback_counts = sum_segments(is_byte[piece_ids], piece_offsets)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=word_chars,
        n_symbols=[
            len(content) - len(content.translate(None, SYMBOLS.encode()))
            for content in contents
        ],
        n_dup_lines=list(map(_count_duplicate_lines, contents)),
        n_repeat_words=_count_repeated_trigram_words(words),
        script=_detect_dominant_scripts(texts),
        chars_per_token=word_chars / np.maximum(np.diff(token_offsets), 1),
        byte_fallback_share=fallback_counts / np.maximum(np.diff(piece_offsets), 1),
        token_entropy=_mean_entropy(token_ids, token_offsets),
    )


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    word_ids = words.coded.indices.to_numpy()
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts]
    for offset in range(3):
        ngram_keys = pa.array(
            ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        )
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return sum_segments(in_repeated_trigram, words.offsets)


def _detect_dominant_scripts(texts: pa.Array) -> list[str]:
    script_names = list(_SCRIPT_CODE_POINT_RANGES)
    script_lookup = np.full(1 << 16, len(script_names), np.uint8)
    for script_id, ranges in enumerate(_SCRIPT_CODE_POINT_RANGES.values()):
        for first, last in ranges:
            script_lookup[first : last + 1] = script_id

    def detect_script(text: str) -> str:
        script_ids = script_lookup.take(np.frombuffer(text.encode("utf-16-le"), "<u2"))
        return script_names[
            np.bincount(script_ids, minlength=len(script_names))[
                : len(script_names)
            ].argmax()
        ]

    return list(map(detect_script, texts.tolist()))


def _mean_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean window entropy, extending a partial last window back to full size."""
    lengths = np.diff(offsets)
    window_counts = -(-lengths // ENTROPY_WINDOW)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    widths = np.minimum(lengths, ENTROPY_WINDOW)[text_ids]
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(0, window_counts) * ENTROPY_WINDOW, lengths[text_ids] - widths
    )
    keys = (
        offsets_to_segment_ids(lengths_to_offsets(widths)) << 32
        | token_ids[concat_ranges(starts, widths)]
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    window_ids = keys >> 32
    probabilities = frequencies / widths[window_ids]
    entropy_sums = np.bincount(
        text_ids[window_ids], -probabilities * np.log2(probabilities), len(lengths)
    )
    return entropy_sums / np.maximum(window_counts, 1)
