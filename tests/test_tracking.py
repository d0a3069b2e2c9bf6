import pytest

from starsift.session import JobPool
from tests.support import collect_sorted

RUNS_SCHEMA = "experiment string, run_id bigint, run_name string, started_at timestamp, f1_score double"


def test_store_records_run_status_and_metrics(store):
    assert store.runs().isEmpty()
    store.start("abandoned", {"C": 1})
    with store.track("good") as run:
        run.metrics.update(rows=3, ratio=None)
    with pytest.raises(ZeroDivisionError), store.track("bad") as run:
        run.metrics["ratio"] = 1 / 0

    assert collect_sorted(store.runs(), "run_name", "run_status") == [
        ("abandoned", "RUNNING"),
        ("bad", "FAILED"),
        ("good", "FINISHED"),
    ]
    assert store.runs().filter("run_name = 'good'").first().metrics == {
        "rows": 3,
        "ratio": None,
    }


def test_store_supports_concurrent_writes(spark, store):
    with JobPool(spark, 8) as pool:
        list(pool.map(lambda i: store.end(store.start(f"run {i}")), range(16)))
    assert collect_sorted(store.runs(), "run_status") == [("FINISHED",)] * 16
