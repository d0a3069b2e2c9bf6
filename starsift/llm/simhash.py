"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., CVPR 2012).

Fingerprints are split into segments, each indexed in its own table. Two fingerprints within the
distance threshold must be within a much smaller radius in at least one segment. Each key therefore
probes its table with the Hamming ball of that radius, and the resulting candidate pairs are
verified on their full fingerprints. No matches are missed.

Each table is sharded by key bits that its probes never flip, so probes and their false positives
stay local to a task. A few replicas of the table, sharded by different bits, cover the whole ball.

Fingerprints are deduplicated first. A shard that is oversized or has a hot key is split into tiles
that are compared in separate tasks, and each task emits spanning forests instead of all matching
pairs.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from starsift.llm.arrays import Batches, map_texts, concat_ranges, slice_by_size
from starsift.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from starsift.llm.tables import (
    Materializer,
    document_key,
    keep,
    pack,
    scratch_tables,
    unpack,
)
from starsift.operators.keys import first_per_key, lookup_join

BITS = 64
TILE_SIZE = 256
# Upper bound on the average number of fingerprints per shard, used to choose the shard count.
SHARD_SIZE = 4_096
_SHINGLES_AT_ONCE = 1 << 16
# Approximate cost of fetching and verifying a candidate, relative to one probe.
_MATCH_COST = 4


class Segment(NamedTuple):
    """A range of fingerprint bits and the maximum number of them that a probe may flip."""

    bits: range
    radius: int


class ProbeTable(NamedTuple):
    """A replica of a segment's table and its assigned bit flips, which never cross shards."""

    key_mask: int
    shard_mask: int
    flips: list[int]


def fingerprint(column: str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    `shingle_words` words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes. Null texts and texts with no
    words have fingerprint 0.
    """

    def hash_text(content: bytes) -> np.ndarray:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shifted = (itertools.islice(words, shift, None) for shift in range(width))
        hashes = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted)),
            itertools.repeat(seed),
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while len(
            chunk := np.fromiter(itertools.islice(hashes, _SHINGLES_AT_ONCE), np.uint64)
        ):
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS).sum(0, np.int32)
            )
            num_shingles += len(chunk)
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64)

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(list(map(hash_text, texts.cast(pa.binary()).tolist())))
        )

    return map_texts(hash_batch, column, "long")


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, document_key, is_first) for each document.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the minimum doc_id in the document's connected component, and is null only if
    all of the component's IDs are null. `is_first` marks the group's representative: the document
    with the minimum ID, with ties broken by the minimum `document_key`.

    Texts with no words have fingerprint 0 and are matched normally. Long texts are not truncated.
    Rows that share an ID are separate documents, duplicate rows get the same result, and other
    columns are ignored. Empty input produces empty output.
    """
    if not (shingle_words > 0 and 0 <= max_distance < BITS):
        raise ValueError(
            f"Shingles need words, and the distance must lie from 0 to {BITS - 1}"
        )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    documents = keep(
        docs.select("doc_id", document_key().alias("document_key"), fingerprint_col)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "document_key")

    with scratch_tables(docs.sparkSession) as materialize:
        min_sort_key = F.min(sort_key).alias("first")
        distinct = materialize(
            documents.groupBy("fingerprint").agg(
                min_sort_key, count("*").alias("copies")
            )
        )
        edges = find_hamming_edges(
            distinct.select("fingerprint"), max_distance, materialize
        )
        roots = connected_components(edges, materialize).withColumnRenamed(
            "node", "fingerprint"
        )
        members = materialize(
            roots.union(roots.select("root").distinct().select("root", "root"))
        )
        with_roots = lookup_join(distinct, members, ["fingerprint"], "left")
        # A document with no edges or duplicates is its own representative; omit it from `groups`.
        with_roots = with_roots.filter("root IS NOT NULL OR copies > 1").drop("copies")
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        representatives = materialize(
            with_roots.groupBy("root").agg(F.min("first").alias("first"))
        )
        groups = keep(
            lookup_join(with_roots.drop("first"), representatives, ["root"]).drop(
                "root"
            )
        )

    grouped = lookup_join(documents, groups, ["fingerprint"], "left")
    return grouped.withColumn("first", coalesce("first", sort_key)).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "document_key",
        (col("first.document_key") == col("document_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per group found by `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    representatives = groups.filter("is_first").select("document_key").distinct()
    keyed = pack(
        docs, document_key=document_key(), tie=xxhash64(struct("*").cast("string"))
    )
    return unpack(
        first_per_key(keyed, ["document_key"], ["tie"]).join(
            representatives, "document_key"
        )
    )


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation with the lowest estimated cost. All options find the same matches.

    Fewer segments mean longer keys and fewer false positives, but larger Hamming balls. The sum of
    (radius + 1) over all segments exceeds `max_distance`, so a matching pair must be within the
    radius of at least one segment.
    """

    def build_segments(num_segments: int) -> list[Segment]:
        boundaries = [
            math.ceil(BITS * i / num_segments) for i in range(num_segments + 1)
        ]
        radii = [(max_distance - i) // num_segments for i in range(num_segments)]
        return [
            Segment(range(*bounds), r)
            for bounds, r in zip(itertools.pairwise(boundaries), radii)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(len(bits), num_flips)
            * (1 + _MATCH_COST * num_fingerprints / 2 ** len(bits))
            for bits, radius in segments
            for num_flips in range(radius + 1)
        )

    return min(map(build_segments, range(1, max_distance + 2)), key=estimate_cost)


def _to_bitmask(bits: Iterable[int]) -> int:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()


def _hamming_ball_masks(segment: Segment) -> list[int]:
    sizes = range(segment.radius + 1)
    return [
        _to_bitmask(bits)
        for size in sizes
        for bits in itertools.combinations(segment.bits, size)
    ]


def plan_tables(segment: Segment, num_fingerprints: int) -> list[ProbeTable]:
    """Plan the replicas of a segment's table, assigning each flip mask to exactly one.

    The key is split into blocks, and a flip affects at most `radius` of them. For each combination
    of `radius` blocks, one replica is sharded by bits from the other blocks. Using more blocks
    leaves more bits available for sharding.
    """
    bits, radius = segment
    shard_bits = (num_fingerprints // SHARD_SIZE).bit_length()
    num_blocks = radius + 1
    while (
        num_blocks < len(bits)
        and len(bits) - radius * math.ceil(len(bits) / num_blocks) < shard_bits
    ):
        num_blocks += 1

    tables, unassigned_flips = [], _hamming_ball_masks(segment)
    for flipped_blocks in itertools.combinations(range(num_blocks), radius):
        fixed_bits = [bit for bit in bits if bit % num_blocks not in flipped_blocks]
        shard_mask = _to_bitmask(fixed_bits[:shard_bits])
        if flips := [flip for flip in unassigned_flips if not flip & shard_mask]:
            tables.append(ProbeTable(_to_bitmask(bits), shard_mask, flips))
        unassigned_flips = [flip for flip in unassigned_flips if flip & shard_mask]
    return tables


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Materializer,
    segments: list[Segment] | None = None,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance`.

    `fingerprints` must be deduplicated and materialized.
    """
    num_fingerprints = fingerprints.count()
    segments = segments or plan_segments(num_fingerprints, max_distance)
    tables = [
        table
        for segment in segments
        for table in plan_tables(segment, num_fingerprints)
    ]
    fingerprint_col = col("fingerprint")
    key_masks = lit(np.array([table.key_mask for table in tables], np.int64))
    shard_masks = lit(np.array([table.shard_mask for table in tables], np.int64))

    def explode_shards(bits: Column) -> Column:
        return posexplode(transform(shard_masks, bits.bitwiseAND)).alias(
            "table", "shard"
        )

    key_counts = (
        fingerprints.withColumn("key_mask", explode(array_distinct(key_masks)))
        .groupBy("key_mask", fingerprint_col.bitwiseAND(col("key_mask")).alias("key"))
        .count()
    )
    # Bound each tile's size, both per key and in total, regardless of skew in the bits.
    num_tiles = ceil(
        greatest(F.max("count") / TILE_SIZE, F.sum("count") / (2 * SHARD_SIZE))
    )
    skewed_shards = materialize(
        key_counts.select("key_mask", "count", explode_shards(col("key")))
        .filter(get(key_masks, "table") == col("key_mask"))
        .groupBy("table", "shard")
        .agg(num_tiles.alias("tiles"))
        .filter("tiles > 1")
    )
    entries = fingerprints.select(fingerprint_col, explode_shards(fingerprint_col))
    entries = lookup_join(entries, skewed_shards, ["table", "shard"], "left")

    def group_by_tile(df: DataFrame) -> DataFrame:
        tile = pmod(xxhash64(fingerprint_col), coalesce("tiles", lit(1))).alias("tile")
        return df.groupBy("table", "shard", tile).agg(
            collect_list(fingerprint_col).alias("members")
        )

    # Compare each tile with itself and, in skewed shards, with all lower-numbered tiles.
    skewed_tiles = group_by_tile(entries.filter("tiles > 1"))
    other_tiles = skewed_tiles.withColumnsRenamed(
        {"tile": "other_tile", "members": "other_members"}
    )
    tile_pairs = (
        skewed_tiles.filter("tile > 0")
        .withColumn("other_tile", expr("explode(sequence(0, tile - 1))"))
        .join(other_tiles, ["table", "shard", "other_tile"])
        .unionByName(group_by_tile(entries), allowMissingColumns=True)
        .select("table", "members", "other_members")
    )
    return tile_pairs.mapInArrow(
        partial(_verify_candidate_pairs, tables, max_distance), EDGE_SCHEMA
    )


def _find_candidate_pairs(
    table: ProbeTable, members: np.ndarray, other_members: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs whose keys differ by one of the table's flip masks.

    Joins `members` to `other_members`, or to itself if `other_members` is None.
    """

    def sort_by_key(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = fingerprints[np.argsort(fingerprints & table.key_mask)]
        return fingerprints, fingerprints & table.key_mask

    left, left_keys = sort_by_key(members)
    right, right_keys = (
        (left, left_keys) if other_members is None else sort_by_key(other_members)
    )
    for flip in table.flips:
        queries, probe_keys = left, left_keys ^ flip
        if other_members is None:
            # Hamming distance is symmetric, so a self-join only probes smaller or equal keys.
            queries = left[probe_keys <= left_keys]
            probe_keys = probe_keys[probe_keys <= left_keys]
        starts = np.searchsorted(right_keys, probe_keys)
        match_counts = np.searchsorted(right_keys, probe_keys, "right") - starts
        for chunk in slice_by_size(match_counts):
            candidates = right[concat_ranges(starts[chunk], match_counts[chunk])]
            yield np.repeat(queries[chunk], match_counts[chunk]), candidates


def _verify_candidate_pairs(
    tables: list[ProbeTable], max_distance: int, batches: Batches
) -> Batches:
    for batch in batches:
        for table_index, members, other_members in zip(*batch.columns):
            other_values = (
                other_members.values.to_numpy() if other_members.is_valid else None
            )
            for left, right in _find_candidate_pairs(
                tables[table_index.as_py()], members.values.to_numpy(), other_values
            ):
                distance = np.bitwise_count((left ^ right).view(np.uint64))
                is_match = (distance > 0) & (distance <= max_distance)
                if is_match.any():
                    yield build_star_edges(left[is_match], right[is_match])
