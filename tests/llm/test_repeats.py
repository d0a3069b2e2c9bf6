import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starsift.llm import bwt, queries
from starsift.llm.repeats import remove_repeats, iter_segments
from starsift.operators import keys
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted, sample_dir


def brute_force_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[tuple, bytes]]:
    contents = [(text or "").encode() for text in texts]

    def get_windows(content: bytes) -> list[memoryview]:
        view = memoryview(content)
        return [
            view[pos : pos + window_size]
            for pos in range(len(content) - window_size + 1)
        ]

    window_counts = Counter(itertools.chain.from_iterable(map(get_windows, contents)))
    results = []
    for content in contents:
        mask = bytearray(b"." * len(content))
        for pos, substring in enumerate(get_windows(content)):
            if window_counts[substring] > 1:
                mask[pos : pos + window_size] = b"x" * window_size
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        kept_bytes = b"".join(
            content[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        )
        results.append((spans, kept_bytes))
    return results


def assert_matches_brute_force(docs, window_size: int, **options):
    result = remove_repeats(docs, window_size, **options)
    rows = result.select("text", "removed_spans", "kept_bytes").collect()
    assert Counter(row.text for row in rows) == Counter(
        row.text for row in docs.collect()
    )
    actual = [
        (tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == brute_force_repeats([row.text for row in rows], window_size)
    return result


_STRINGS = st.lists(
    st.lists(st.sampled_from([1, 2, 256]), max_size=40), min_size=1, max_size=4
)


@given(st.lists(_STRINGS, min_size=1, max_size=4), st.integers(1, 50))
@settings(deadline=None)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = [symbol for string in strings for symbol in [*string, bwt.TERMINATOR]]
        last_column, suffix_array = bwt.transform(np.array(symbols, np.uint16))
        transforms.append(last_column)
        suffixes += [
            symbols[pos : symbols.index(bwt.TERMINATOR, pos)][:depth]
            for pos in suffix_array
        ]

    merged = bwt.merge(transforms, depth)
    merged_suffixes = [suffixes[row] for row in merged.interleave]
    assert merged_suffixes == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(merged_suffixes)
    ]
    assert merged.common_prefix.tolist() == [0, *lcp_lengths]


@given(st.text("ab", max_size=200), st.integers(1, 12), st.integers(0, 12))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    text, anchor_size, extra
):
    window_size = anchor_size + extra
    anchors = {}
    starts = []
    data = np.frombuffer(text.encode(), np.uint8)
    for start, length, anchor, _ in iter_segments(data, window_size, anchor_size):
        for pos in range(start, start + length - window_size + 1):
            starts.append(pos)
            assert anchors.setdefault(text[pos : pos + window_size], anchor) == anchor
    assert starts == list(range(len(text) - window_size + 1))


def test_matches_brute_force_on_injected_repeats_and_edge_cases(spark):
    passage = generate_text(200, 10).encode("ascii", "ignore").decode()
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
        "y" * 400,
        "z" * 401,
        "ab " * 500,
        "é" + generate_text(100, 11) + "é",
        "©" + generate_text(100, 11) + "è",
        generate_text(100, 12) + generate_text(100, 13) + generate_text(100, 12),
        generate_text(100, 14)[:250],
        generate_text(100, 14)[250:500],
        generate_text(100, 14),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, texts + corpus.edge_case_rows()), "kept_bytes"
    )
    corpus.assert_conflicting_columns_preserved(assert_matches_brute_force(docs, 400))


@pytest.mark.parametrize(("window", "max_group"), [(1, 256), (14, 256), (14, 2)])
def test_dense_repeats_with_and_without_oversized_groups(spark, window, max_group):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    docs = documents(spark, [*texts, *texts[:5], "c"])
    assert_matches_brute_force(docs, window, max_group=max_group)


def test_heavily_duplicated_rows_are_spread_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(keys, "SMALL_GROUP_ROWS", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicate_row = (-1, generate_text(20, 0), "en", "a")
    null_row = (None, None, None, None)
    overlapping_row = (
        -2,
        f"{generate_text(9, -7_000)} {duplicate_row[1][:60]}",
        "en",
        "a",
    )
    rows = [
        row
        for n in range(1, 2_000)
        for row in (duplicate_row, null_row, (n, generate_text(12, n), "en", "a"))
    ]
    result = assert_matches_brute_force(
        documents(spark, [*rows, overlapping_row]).repartition(8), 40
    )
    partition_counts = Counter(
        doc_id
        for doc_id, _ in set(
            collect_sorted(result.select("doc_id", spark_partition_id()))
        )
    )
    assert partition_counts[-1] > 1 and partition_counts[None] > 1


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).select("kept_bytes").collect() == []


def test_repeated_bytes_query_matches_brute_force_on_sample(spark):
    rows = corpus.sample_rows("documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_repeats([row[1] for row in rows], 400)
    ):
        size = len(row[1].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((row[0], size, size - len(kept_bytes), len(spans), digest))
    assert (
        collect_sorted(queries.repeated_bytes(spark, sample_dir("sf0.001"))) == expected
    )
