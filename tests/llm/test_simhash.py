import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from starsift.llm import queries, simhash
from starsift.llm.components import EDGE_SCHEMA, connected_components
from starsift.llm.tables import scratch_tables
from starsift.operators import keys
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support import create_df, collect_sorted, sample_dir


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in corpus.words_of(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    """Label each fingerprint with the lowest index in its component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def brute_force_clusters(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(row[1]) for row in rows]
    labels = components(fingerprints)
    return Counter(
        (row[0], value, rows[i][0]) for row, value, i in zip(rows, fingerprints, labels)
    )


@pytest.mark.parametrize("count", [0, 10**4, 10**6, 10**11])
@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_segment_plan_covers_all_pairs_within_distance(count, distance):
    segments = simhash.plan_segments(count, distance)
    assert [bit for segment in segments for bit in segment.bits] == list(range(64))
    assert sum(segment.radius + 1 for segment in segments) > distance


@pytest.mark.parametrize(
    ("count", "distance"),
    [*itertools.product([0, 10**4, 10**6, 10**11], [0, 1, 4, 7]), (0, 63), (10**4, 63)],
)
def test_each_probe_maps_to_one_table_and_preserves_shard_key(count, distance):
    for segment in simhash.plan_segments(count, distance):
        tables = simhash.plan_tables(segment, count)
        flips = [flip for table in tables for flip in table.flips]
        hamming_ball_size = sum(
            math.comb(len(segment.bits), k) for k in range(segment.radius + 1)
        )
        assert len(flips) == len(set(flips)) == hamming_ball_size
        assert not any(
            flip & table.shard_mask for table in tables for flip in table.flips
        )
        assert not any(table.shard_mask & ~table.key_mask for table in tables)


@pytest.mark.parametrize("count", [10**4, 10**6, 10**8, 10**9])
def test_shard_size_and_table_count_stay_bounded_at_scale(count):
    segments = simhash.plan_segments(count, 4)
    tables = [
        table for segment in segments for table in simhash.plan_tables(segment, count)
    ]
    assert len(tables) <= 13
    assert all(
        count / 2 ** table.shard_mask.bit_count() <= simhash.SHARD_SIZE
        for table in tables
    )


@pytest.mark.parametrize("shard_size", [8, simhash.SHARD_SIZE])
@pytest.mark.parametrize("planned_for", [100, 10**6, 10**11])
def test_hamming_components_match_brute_force(
    spark, monkeypatch, planned_for, shard_size
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 16)
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    rng = random.Random(0)

    def flip_bits(value: int, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    seeds = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *seeds,
        *(flip_bits(seed, 4 + n % 2) for n, seed in enumerate(seeds)),
    }
    fingerprints |= {flip_bits(seeds[0], rng.randint(1, 7)) for _ in range(500)}
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    roots = signed[components(signed.view(np.uint64).tolist())]

    df = create_df(spark, "fingerprint long", [(value,) for value in signed.tolist()])
    with scratch_tables(spark) as store:
        edges = simhash.find_hamming_edges(
            df, 4, store, simhash.plan_segments(planned_for, 4)
        )
        actual = collect_sorted(connected_components(edges, store))
    assert actual == [
        pair for pair in zip(signed.tolist(), roots.tolist()) if pair[0] != pair[1]
    ]


def test_probes_are_not_shuffled(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with scratch_tables(spark) as store:
        fingerprints = store(spark.range(100).selectExpr("xxhash64(id) AS fingerprint"))
        simhash.find_hamming_edges(fingerprints, 4, store).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and all(
        "tile#" in line or "groupingexpression" in line for line in shuffles
    )


def test_oversized_shard_is_tiled_even_without_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 100)
    same_low_bits_df = spark.range(2_000).selectExpr("shiftleft(id, 32) AS fingerprint")
    stored_dfs = []

    def spy_store(df):
        stored_dfs.append(df)
        return df

    simhash.find_hamming_edges(same_low_bits_df, 0, spy_store)
    assert collect_sorted(stored_dfs[0], "tiles") == [(10,)]


def test_lookup_includes_only_exact_and_near_duplicates(spark, monkeypatch):
    original_keep, captured_dfs = simhash.keep, []

    def spy_keep(df):
        captured_dfs.append(original_keep(df))
        return captured_dfs[-1]

    monkeypatch.setattr(simhash, "keep", spy_keep)
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 0)
    text = generate_text(300, 20)
    assert 0 < (fingerprint(text) ^ fingerprint(f"{text} MORE")).bit_count() <= 4
    singletons = [
        (doc_id, generate_text(40, seed)) for seed, doc_id in enumerate((1, 2, 2, None))
    ]
    duplicates = [
        (21, text),
        (20, f"{text} MORE"),
        (None, None),
        (7, ""),
        (8, "twice"),
        (8, "twice"),
    ]
    rows = [(*row, "en", "a") for row in singletons + duplicates]
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()

    groups = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert groups == brute_force_clusters(rows)
    assert {row.doc_id for row in actual if not row.is_first} == {21, None}
    assert sum(row.is_first for row in actual) == 8
    assert captured_dfs[-1].count() == 4


def test_components_of_chain_and_star_graphs_without_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((9_000, leaf) for leaf in range(1_000, 2_000))]
    with scratch_tables(spark) as store:
        actual = collect_sorted(
            connected_components(
                create_df(spark, EDGE_SCHEMA, edges).repartition(8), store
            )
        )
    star = [(node, 1_000) for node in (*range(1_001, 2_000), 9_000)]
    assert actual == [(node, 0) for node in range(1, 300)] + star


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    text = generate_text(3_000, 20)
    rows = [
        *corpus.edge_case_rows(),
        (21, text, "en", "a"),
        (20, f"{text} MORE", "en", "a"),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "fingerprint", "is_first"
    )
    actual = collect_sorted(
        simhash.find_near_duplicate_groups(docs),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == brute_force_clusters(rows)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated, "doc_id")] == [
        -9,
        1,
        4,
        5,
        6,
        7,
        8,
        8,
        20,
        None,
    ]
    corpus.assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_query_on_sample_data(spark):
    expected = brute_force_clusters(corpus.sample_rows("documents"))
    assert collect_sorted(queries.simhash_groups(spark, sample_dir("sf0.001"))) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
