import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from starsift.llm import queries
from starsift.llm.mixing import mix_sources, plan_mix, with_copies
from starsift.operators import keys
from tests.llm import corpus
from tests.llm.corpus import documents, words_of
from tests.support import collect_sorted, sample_dir


def exact_targets(sizes: dict, budget: float = 1.0) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, itertools.cycle((1, 2, 3))))
    remaining, targets = Fraction(budget) * sum(sizes.values()), {}
    while weights:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return targets


def assert_near_targets(rows: list[tuple], budget: float = 1.0) -> None:
    """Assert that each source's sampled size is close to its target.

    Rows are (source, size, source_size, target, copies).
    """
    by_source = defaultdict(list)
    for source, *rest in rows:
        by_source[source].append(rest)
    totals = {
        source: sum(row[0] for row in group) for source, group in by_source.items()
    }
    for source, target in exact_targets(totals, budget).items():
        sizes, source_sizes, targets, copies = zip(*by_source[source])
        assert set(source_sizes) == {totals[source]}
        assert list(set(targets)) == [pytest.approx(float(target))]
        sampled_size = sum(size * count for size, count in zip(sizes, copies))
        assert abs(sampled_size - target) <= (max(sizes) + 1) / 2
        assert max(copies) <= min(3, min(copies) + 1)


def rows_with_word_counts(docs, plan, budget: float = 1.0) -> list[tuple]:
    columns = ("doc_id", "source", "text", "source_size", "target", "copies")
    rows = collect_sorted(with_copies(docs, plan, budget=budget), *columns)
    return [(source, len(words_of(text)), *rest) for _, source, text, *rest in rows]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["a", "B", "é", "😀", "￿", None], [60, 1, 20, 1, 8, 10], k=20_000
    )
    rows = [
        (n, "w " * rng.randint(0, 9), "en", source) for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


def test_mixes_meet_targets_and_are_nested_across_budgets(skewed):
    budgets = (0.1, 1.0, 2.5, 4.0)
    plan = plan_mix(skewed, (1, 2, 3), budgets=budgets)
    mixes = [rows_with_word_counts(skewed, plan, budget) for budget in budgets]
    for budget, rows in zip(budgets, mixes):
        assert_near_targets(rows, budget)
    for smaller, larger in itertools.pairwise(mixes):
        assert all(
            small_row[-1] <= large_row[-1]
            for small_row, large_row in zip(smaller, larger)
        )


def test_many_source_mix_is_independent_of_broadcast_and_partitioning(
    spark, configure, monkeypatch
):
    docs = documents(
        spark, [(n, "w " * (n % 7), "en", f"host{n % 300}") for n in range(2_000)]
    )
    expected = rows_with_word_counts(docs, plan_mix(docs, (1, 2, 3)))
    assert_near_targets(expected)
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        rows_with_word_counts(docs, plan_mix(docs.repartition(5), (1, 2, 3)))
        == expected
    )


def test_meets_targets_when_duplicate_rows_tie_at_threshold(spark):
    rows = [(n, "w " * (n % 7), "en", "abc"[n % 3]) for n in range(300)]
    rows += [(7, "w w w", "en", "a"), (None, "w w", "en", None)] * 2_000
    docs = documents(spark, rows).repartition(5)
    plan = plan_mix(docs, (1, 2, 3), budgets=(0.4, 1.0))
    assert plan.filter("ties > 0").count() == 4
    for budget in (0.4, 1.0):
        result_rows = rows_with_word_counts(docs, plan, budget)
        assert len(result_rows) == len(rows)
        assert_near_targets(result_rows, budget)
    corpus.assert_conflicting_columns_preserved(
        with_copies(corpus.with_conflicting_columns(docs, "split", "ties"), plan),
        "copies",
    )


def test_applies_named_weights_without_python_udfs_or_sorts(skewed):
    mixed = mix_sources(skewed, {"a": 1, None: 3}, budget=0.2)
    word_counts = Counter()
    for source, text in collect_sorted(mixed, "source", "text"):
        word_counts[source] += len(words_of(text))
    assert set(word_counts) == {"a", None} and word_counts[None] == pytest.approx(
        3 * word_counts["a"], abs=20
    )
    physical_plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Sort" not in physical_plan


def test_handles_edge_case_rows(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, corpus.edge_case_rows()), "target"
    )
    assert_near_targets(rows_with_word_counts(docs, plan_mix(docs, (1, 2, 3))))
    mixed = mix_sources(docs, (1, 2, 3))
    assert mixed.dtypes == docs.dtypes
    corpus.assert_conflicting_columns_preserved(mixed)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), (1, 2, 3)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), (1, -1))


def test_source_mix_query_meets_targets_on_sample(spark):
    rows = queries.source_mix(spark, sample_dir("sf0.001")).orderBy("doc_id").collect()
    sizes = [len(words_of(text)) for _, text, *_ in corpus.sample_rows("documents")]
    assert [(r.size, r.taken) for r in rows] == [
        (n, n * r.copies) for n, r in zip(sizes, rows)
    ]
    assert_near_targets(
        [(r.source, r.size, r.source_size, r.target, r.copies) for r in rows]
    )
