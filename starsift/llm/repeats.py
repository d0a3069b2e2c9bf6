"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would shuffle every byte at each step. Instead, Spark splits the work
into independent merges without losing any matches:

1. The *anchor* of a window is the minimum hash of its fixed-size substrings, so identical windows
   have the same anchor. A run of consecutive windows with the same anchor is a *segment*.
2. Segments whose anchor occurs only once in the corpus cannot contain repeats and are dropped.
   The rest are counted and deduplicated, so each distinct segment is shuffled only once.
3. Segments are grouped by anchor. Each task distributes its groups across shards, computes the BWT
   of each shard, merges the BWTs, and finds repeated windows from the common-prefix intervals.
4. Oversized ("crowded") groups, such as those for a widely quoted passage, are split recursively
   using longer anchors. The last anchor is the full window, so no large groups remain.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
)

from starsift.llm.arrays import (
    Batches,
    to_binary_array,
    byte_view,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    slice_by_size,
)
from starsift.llm.bwt import TERMINATOR, merge, transform
from starsift.llm.tables import (
    KEY_BYTES,
    Materializer,
    document_key,
    keep,
    pack,
    scratch_tables,
    unpack,
)
from starsift.operators.keys import build_skewed_key_filter, salted_join

Join = Callable[..., DataFrame]

_SHARDS_PER_MERGE = 4
_BYTES_PER_MERGE = 1 << 18
_WINDOWS_PER_CHUNK = 1 << 16
_SEGMENTS_PER_BATCH = 20_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT_LOCATION_SCHEMA = (
    "text_key binary, copies long, start long, length long, anchor long, anchor_count long,"
    " segment_key binary"
)
_SEGMENT_SCHEMA = (
    "anchor long, crowded boolean, segment_key binary, copies long, data binary"
)
_RANGE_SCHEMA = "segment_key binary, start long, end long"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 256
) -> DataFrame:
    """Remove all bytes covered by a substring of `min_bytes` bytes that occurs more than once.

    Adds `removed_spans`, the maximal removed ranges as half-open UTF-8 byte offsets, and
    `kept_bytes`, the remaining bytes in order. The latter is binary because a span boundary may
    split a character. `max_group` only sets the threshold for splitting a group of segments.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Duplicate rows count as occurrences. Nothing is removed
    from null, empty or short texts, and very long texts are scanned in chunks that cover every
    window. IDs may be null or duplicated. Other columns pass through unless an output column has
    the same name. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"A repeat needs at least one byte, not {min_bytes}")
    texts = docs.select(
        document_key().alias("text_key"),
        lit(1).cast("long").alias("copies"),
        _to_binary("text").alias("data"),
    )
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 12, min_bytes}
    )
    # Only duplicate rows share a key. A single skew check covers both joins on text_key.
    join_fn = (
        DataFrame.join
        if build_skewed_key_filter(texts, ["text_key"]) is None
        else salted_join
    )
    with scratch_tables(docs.sparkSession) as materialize:
        spans_by_text = keep(
            _find_repeated_spans(
                texts, min_bytes, anchor_sizes, max_group, materialize, join_fn
            )
        )

    joined = join_fn(
        pack(docs, text_key=document_key()), spans_by_text, ["text_key"], "left"
    )
    spans = coalesce("spans", array())
    kept_bytes = arrow_udf(_remove_spans, "binary")(_to_binary("row.text"), spans)
    return unpack(joined, removed_spans=spans, kept_bytes=kept_bytes)


def _to_binary(column: str) -> Column:
    return coalesce(col(column).cast("binary"), lit(b""))


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    max_group: int,
    materialize: Materializer,
    join_fn: Join,
) -> DataFrame:
    """Return (text_key, spans) for each (text_key, copies, data) row with repeated windows."""
    anchor_size, *remaining_sizes = anchor_sizes
    locations = materialize(
        texts.mapInArrow(
            partial(_locate_segments, window, anchor_size), _SEGMENT_LOCATION_SCHEMA
        )
    )
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(
            F.sum(col("copies") * col("anchor_count")).alias("seen"),
            count("*").alias("n"),
        )
        .filter(col("seen") > 1)
        .select(
            "anchor", ((col("n") > max_group) & bool(remaining_sizes)).alias("crowded")
        )
    )
    candidates = materialize(salted_join(locations, shared_anchors, ["anchor"]))
    source_texts = join_fn(
        texts.drop("copies"),
        materialize(_deduplicate_segments(candidates)),
        ["text_key"],
    )
    segments = materialize(source_texts.mapInArrow(_fetch_segments, _SEGMENT_SCHEMA))

    segment_struct = struct("segment_key", "copies", "data")
    groups = (
        segments.filter("NOT crowded")
        .groupBy("anchor")
        .agg(collect_set(segment_struct).alias("all"))
    )
    ranges = groups.select("all").mapInArrow(
        partial(_merge_groups, window), _RANGE_SCHEMA
    )
    skewed_segments = segments.filter("crowded").selectExpr(
        "segment_key AS text_key", "copies", "data"
    )
    if not skewed_segments.isEmpty():
        skewed_spans = _find_repeated_spans(
            skewed_segments, window, remaining_sizes, max_group, materialize, join_fn
        )
        ranges = ranges.unionByName(
            skewed_spans.selectExpr("text_key AS segment_key", "inline(spans)")
        )

    segment_offsets = candidates.selectExpr("segment_key", "text_key", "start AS base")
    joined = salted_join(segment_offsets, materialize(ranges), ["segment_key"])
    return _merge_ranges(
        joined.selectExpr("text_key", "base + start AS start", "base + end AS end")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into `spans`.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """
    return (
        ranges.groupBy("text_key")
        .agg(collect_set(struct("start", "end")).alias("own"))
        .selectExpr(
            "text_key", "sort_array(own.start) AS starts", "sort_array(own.end) AS ends"
        )
        .selectExpr(
            "text_key",
            "filter(starts, (x, i) -> coalesce(x > get(ends, i - 1), true)) AS start",
            "filter(ends, (x, i) -> coalesce(x < get(starts, i + 1), true)) AS end",
        )
        .select("text_key", arrays_zip("start", "end").alias("spans"))
    )


def _deduplicate_segments(locations: DataFrame) -> DataFrame:
    """Deduplicate segments, sum their copy counts, and list each under one source text."""
    distinct = locations.groupBy("anchor", "crowded", "segment_key").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("text_key", "start", "length")).alias("at"),
    )
    segment_ref = struct(
        "anchor", "crowded", "segment_key", "copies", "at.start", "at.length"
    )
    return distinct.groupBy("at.text_key").agg(
        collect_list(segment_ref).alias("wanted")
    )


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each element covers `size` inputs."""
    span = 1
    while span < size:
        step = min(span, size - span)
        yield step
        span += step


def iter_segments(
    data: np.ndarray, window: int, anchor_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield (start, length, anchor, anchor_count) for segments that cover each window once."""
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = data[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
        ].astype(np.uint64)
        for step in _doubling_steps(anchor_size):
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            mixed ^= mixed >> 29
            mixed += hashes[step:]
            hashes = mixed
        min_hashes = hashes = hashes.view(np.int64)
        for step in _doubling_steps(window - anchor_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

        run_bounds = [
            0,
            *(np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1).tolist(),
            len(min_hashes),
        ]
        for anchor, run_start, run_stop in zip(
            min_hashes[run_bounds[:-1]], run_bounds, run_bounds[1:]
        ):
            # Only periodic text has the same anchor for longer than one window.
            for start in range(run_start, run_stop, window):
                stop = min(start + window, run_stop) + window - 1
                anchor_count = np.count_nonzero(
                    hashes[start : stop - anchor_size + 1] == anchor
                )
                yield chunk_start + start, stop - start, int(anchor), int(anchor_count)


def _locate_segments(window: int, anchor_size: int, batches: Batches) -> Batches:
    def iter_locations() -> Iterator[tuple]:
        for batch in batches:
            data, offsets = byte_view(batch["data"])
            texts = np.split(data, offsets[1:-1])
            for *text_fields, text in zip(
                batch["text_key"].tolist(), batch["copies"].tolist(), texts
            ):
                for start, length, *anchor_fields in iter_segments(
                    text, window, anchor_size
                ):
                    digest = hashlib.sha256(text[start : start + length]).digest()
                    yield *text_fields, start, length, *anchor_fields, digest[
                        :KEY_BYTES
                    ]

    rows = iter_locations()
    column_names = [field.split()[0] for field in _SEGMENT_LOCATION_SCHEMA.split(",")]
    while batch_rows := list(itertools.islice(rows, _SEGMENTS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], column_names
        )


def _fetch_segments(batches: Batches) -> Batches:
    for batch in batches:
        key_codes = batch["text_key"].dictionary_encode().indices.to_numpy()
        _, distinct_indices = np.unique(key_codes, return_index=True)
        data, offsets = byte_view(batch["data"])
        for chunk in slice_by_size(np.diff(offsets)[distinct_indices]):
            row_indices = distinct_indices[chunk]
            ref_lists = batch["wanted"].take(row_indices)
            segment_refs = pa.RecordBatch.from_struct_array(ref_lists.flatten())
            starts = (
                offsets[row_indices][offsets_to_segment_ids(list_offsets(ref_lists))]
                + segment_refs["start"].to_numpy()
            )
            stops = starts + segment_refs["length"].to_numpy()
            content = pa.array(
                [data[start:stop].tobytes() for start, stop in zip(starts, stops)]
            )
            yield segment_refs.drop_columns(["start", "length"]).append_column(
                "data", content
            )


def _merge_groups(window: int, batches: Batches) -> Batches:
    for batch in batches:
        groups = batch["all"]
        lengths = pc.binary_length(groups.flatten().field("data")).to_numpy()
        for chunk in slice_by_size(
            sum_segments(lengths, list_offsets(groups)), _BYTES_PER_MERGE
        ):
            yield _find_repeated_ranges(groups[chunk].flatten(), window)


def _find_repeated_ranges(segments: pa.StructArray, window: int) -> pa.RecordBatch:
    """Return the byte ranges covered by windows that occur more than once in `segments`."""
    # Similar segments are adjacent. Round-robin assignment keeps each shard's sort depth low.
    shard_ids = np.arange(len(segments)) % _SHARDS_PER_MERGE
    segments = segments.take(np.argsort(shard_ids, kind="stable"))
    data, offsets = byte_view(segments.field("data"))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], TERMINATOR)
    offsets = offsets + np.arange(len(offsets))
    shard_bounds = offsets[lengths_to_offsets(np.bincount(shard_ids))]

    transforms, suffix_arrays = zip(
        *map(transform, np.split(symbols, shard_bounds[1:-1]))
    )
    merged = merge(transforms, window)
    positions = np.concatenate(
        [suffix_array + base for suffix_array, base in zip(suffix_arrays, shard_bounds)]
    )
    positions = positions[merged.interleave]

    # An interval contains all occurrences of one window, each weighted by its segment's copy count.
    segment_ids = offsets_to_segment_ids(offsets)
    interval_ids = np.cumsum(merged.common_prefix < window)
    occurrences = np.bincount(
        interval_ids, segments.field("copies").to_numpy()[segment_ids[positions]]
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[positions] = occurrences[interval_ids] > 1
    is_repeated &= np.arange(len(symbols)) + window < offsets[1:][segment_ids]

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    base = offsets[segment_ids[starts]]
    keys = segments.field("segment_key").take(segment_ids[starts])
    return pa.record_batch(
        {"segment_key": keys, "start": starts - base, "end": stops - base + window - 1}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the bytes of each text with its spans removed."""
    data, offsets = byte_view(texts)
    span_offsets = list_offsets(spans)
    text_starts = offsets[offsets_to_segment_ids(span_offsets)]
    starts, ends = (
        text_starts + field.to_numpy() for field in spans.flatten().flatten()
    )
    kept_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])]
    )
    return to_binary_array(
        kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
