import json
import os
import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc, explode, lit, sequence

from starsift.schemas import FEED_SCHEMA, PREDICTION_LOG_SCHEMA
from starsift.sources.change_log import ChangeLog
from starsift.sources.layers import read_layer
from starsift.streaming import curation, monitors
from starsift.streaming.runtime import Target, read_parquet_stream
from starsift.tracking.store import RunStore
from tests.support import delivery, create_feed_df, create_df, collect_sorted, utc


class StreamingJobHarness:
    """Run a streaming job on an input directory, resuming from its checkpoint after each append."""

    def __init__(self, spark, base_dir, job, schema=FEED_SCHEMA):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.inbox = str(base_dir / "inbox")
        self.target = Target(str(base_dir / "output"), str(base_dir / "checkpoint"))

    def start(self):
        return self.job(
            read_parquet_stream(self.spark, self.inbox, self.schema), self.target
        )

    def land(self, *rows):
        create_df(self.spark, self.schema, rows).write.parquet(self.inbox, "append")
        self.start().awaitTermination()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between its write and its checkpoint commit."""
        commits_dir = Path(self.target.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        self.start().awaitTermination()

    def table(self):
        return ChangeLog.open(self.spark, self.target.path).read()


@pytest.fixture
def rig(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def test_silver_upsert_ignores_stale_out_of_order_delivery(rig):
    silver = rig(curation.start_silver_upsert)
    silver.land(delivery(1, "A", arrived_at=utc(2025, 1, 9)), delivery(2, "B"))
    silver.land(delivery(3, "A"), delivery(4, "B"), delivery(5, "B", star_rating=None))
    silver.repeat_last_batch()
    assert collect_sorted(silver.table(), "review_id", "delivery_id") == [
        ("A", 1),
        ("B", 4),
    ]


def test_batch_read_of_silver_includes_backfilled_file(spark, rig, tmp_path):
    silver = rig(curation.start_silver_upsert)
    silver.land(delivery(1, "fresh"))
    create_feed_df(spark, [delivery(2, "old")]).write.parquet(
        f"{silver.inbox}/backfill"
    )
    for path in tmp_path.glob("inbox/backfill/*"):
        os.utime(path, (0, 0))
    silver.land()
    silver.land()
    assert collect_sorted(read_layer(spark, silver.target.path), "review_id") == [
        ("fresh",),
        ("old",),
    ]


def test_layers_stay_consistent_after_failed_gold_upsert(spark, rig, monkeypatch):
    ingestion = rig(curation.start_ingestion)
    original_upsert = ChangeLog.upsert
    root = ingestion.target.path

    def fail_gold_upsert(table, rows, commit):
        if table.path.endswith("gold"):
            raise ConnectionError
        return original_upsert(table, rows, commit)

    ingestion.land(
        delivery(1, "A"), delivery(2, "B"), delivery(3, "C", review_body="no")
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(ChangeLog, "upsert", fail_gold_upsert)
        ingestion.land(
            delivery(9, "A", review_body="no"), delivery(5, "B", star_rating=1)
        )
    ingestion.land(
        delivery(6, "A"), delivery(7, "C"), delivery(7, "C"), delivery(8, None)
    )

    gold_df = read_layer(spark, f"{root}/gold")
    assert collect_sorted(gold_df, "review_id", "delivery_id") == [("B", 5), ("C", 7)]
    manifest = json.loads(Path(root, "gold.manifest.json").read_text())
    assert manifest["label_distribution"] == {"negative": 1, "positive": 1}
    last_run = (
        RunStore(spark, f"{root}/runs").runs().orderBy(desc("started_at")).first()
    )
    assert last_run.metrics == {"bronze_rows": 9, "silver_rows": 3, "gold_rows": 2}


def test_gold_append_never_updates_existing_rows(spark, rig):
    gold = rig(curation.start_gold_append)
    gold.land(delivery(1, "A"), delivery(2, "B", review_body="no"))
    gold.land(delivery(3, "A", arrived_at=utc(2035, 1, 1)), delivery(4, "B"))
    gold.repeat_last_batch()
    gold_df = read_layer(spark, gold.target.path)
    assert collect_sorted(gold_df, "review_id", "delivery_id") == [("A", 1), ("B", 4)]


def test_gold_append_partially_deduplicates_before_shuffle(spark, rig):
    gold = rig(curation.start_gold_append)
    copy_id = explode(sequence(lit(1), lit(30_000)))
    create_feed_df(spark, [delivery(1)]).withColumn("copy", copy_id).write.parquet(
        gold.inbox
    )
    query = gold.start()
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert state.numRowsTotal == 1
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_daily_sentiment_counts_late_data_after_far_future_date(rig):
    monitor = rig(monitors.start_daily_sentiment)
    future, late = date(2099, 1, 6), date(2025, 1, 1)
    monitor.land(delivery(1, review_date=future), delivery(2, review_date=late))
    monitor.land(delivery(2, review_date=late), delivery(3, review_date=late))
    monitor.repeat_last_batch()
    assert collect_sorted(monitor.table()) == [
        (late, "positive", 2, 5),
        (future, "positive", 1, -27_028),
    ]


def test_quality_monitor_counts_each_row_under_first_failed_check(rig):
    monitor = rig(monitors.start_quality_monitor)
    monitor.land(delivery(1), delivery(2, None, star_rating=9, review_body="no"))
    monitor.land(
        delivery(1),
        delivery(3, star_rating=9, review_body=""),
        delivery(4, review_body=""),
    )
    monitor.repeat_last_batch()
    assert collect_sorted(monitor.table()) == [
        (utc(2025, 1, 6, 12), 5, 1, 1, 1, 2, 0.4)
    ]


def test_product_sentiment_emits_only_changed_products(spark, rig):
    monitor = rig(monitors.start_product_sentiment)
    deliveries = [
        delivery(day, review_date=date(2025, 1, day)) for day in (1, 2, 3, 5, 6, 7, 8)
    ]
    monitor.land(*deliveries, delivery(20, product_id="quiet"))
    monitor.land(*deliveries, delivery(30, review_date=date(2025, 1, 4), star_rating=1))
    monitor.repeat_last_batch()
    assert collect_sorted(monitor.table()) == [
        ("P1", 6, 4 / 6, date(2025, 1, 8)),
        ("quiet", 1, 1.0, date(2024, 3, 1)),
    ]
    commit_df = spark.read.parquet(f"{monitor.target.path}/commit=1")
    assert collect_sorted(commit_df, "product_id") == [("P1",)]


def test_product_sentiment_updates_state_only_for_products_in_batch(spark, rig):
    monitor = rig(monitors.start_product_sentiment)
    monitor.land(*(delivery(n, product_id=f"P{n}") for n in range(50)))
    create_feed_df(spark, [delivery(99, product_id="P7")]).write.parquet(
        monitor.inbox, "append"
    )
    query = monitor.start()
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (50, 1)


def test_product_sentiment_passes_delivery_to_state_as_one_column(spark, rig, capsys):
    monitor = rig(monitors.start_product_sentiment)
    create_feed_df(spark, [delivery(1)]).write.parquet(monitor.inbox)
    query = monitor.start()
    query.awaitTermination()
    query.explain()
    assert re.search(
        r"WithState update\(product_id#\d+, delivery#\d+\)", capsys.readouterr().out
    )


def test_product_sentiment_window_handles_nulls_and_extreme_values(rig):
    monitor = rig(partial(monitors.start_product_sentiment, width=2))
    default_date = date(2024, 3, 1)
    far_past = date(1901, 1, 1)
    far_future = date(9999, 12, 31)
    # These IDs exceed float precision and would collide if cast to float.
    same_day_rows = [
        delivery(2**62 + n, star_rating=stars) for n, stars in enumerate((5, 3, 1))
    ]
    monitor.land(
        *same_day_rows[:2],
        *same_day_rows[:2],
        delivery(1, product_id=None),
        delivery(-2, product_id="", review_date=far_past, review_body=""),
        delivery(None, product_id="unnumbered", star_rating=1),
    )
    monitor.land(delivery(3, review_body=None), delivery(4, review_date=None))
    monitor.land()
    monitor.land(
        *same_day_rows, delivery(5, product_id="unnumbered", review_date=far_future)
    )
    assert collect_sorted(monitor.table()) == [
        ("", 1, 1.0, far_past),
        ("P1", 2, -0.5, default_date),
        ("unnumbered", 2, 0.0, far_future),
    ]


def test_late_prediction_updates_metrics_for_its_event_week(spark, rig):
    labels_df = create_df(
        spark, "review_id string, sentiment_label string", [("A", "pos"), ("B", "neg")]
    )
    monitor = rig(
        partial(monitors.start_model_metrics, truth=labels_df), PREDICTION_LOG_SCHEMA
    )
    sunday = utc(2025, 1, 12, 23, 59)
    monday = utc(2025, 1, 13)
    monitor.land((1, "m", "A", "pos", sunday), (2, "m", "A", "pos", monday))
    monitor.land((1, "m", "A", "pos", sunday), (3, "m", "B", "pos", sunday))
    monitor.repeat_last_batch()
    monitor.land((4, "m", "unlabelled", "pos", sunday))
    assert collect_sorted(monitor.table()) == [
        ("m", date(2025, 1, 6), 2, 0.25, 0.5, 1 / 3),
        ("m", date(2025, 1, 13), 1, 1.0, 1.0, 1.0),
    ]


@pytest.mark.parametrize(
    "job", [curation.start_gold_append, monitors.start_quality_monitor]
)
def test_rejects_new_checkpoint_for_existing_output(rig, tmp_path, job):
    stream = rig(job)
    stream.land(delivery(1))
    stream.target = Target(stream.target.path, str(tmp_path / "another"))
    with pytest.raises(ValueError, match="knows nothing"):
        stream.start()


def test_processing_time_trigger_keeps_running_and_preserves_session_conf(spark, rig):
    original_conf = spark.conf.getAll
    monitor = rig(monitors.start_quality_monitor)
    monitor.target = Target(
        monitor.target.path, monitor.target.checkpoint, "100 milliseconds"
    )
    Path(monitor.inbox).mkdir()
    query = monitor.start()
    try:
        for n in (1, 2):
            create_feed_df(spark, [delivery(n)]).write.parquet(monitor.inbox, "append")
            query.processAllAvailable()
            assert collect_sorted(monitor.table(), "rows_read") == [(n,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
