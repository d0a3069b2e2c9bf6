import json
from datetime import date
from pathlib import Path

import pytest

from starsift.jobs.feed import refresh_gold, upsert_silver
from starsift.jobs.ingestion import build_gold, build_silver
from starsift.operators.silver import to_silver
from starsift.sources import files, layers
from tests.support import (
    create_bronze_df,
    delivery,
    create_feed_df,
    make_review,
    collect_sorted,
    utc,
)

EXISTING_REVIEWS = [
    make_review(
        "kept", review_date=date(2024, 1, 9), ingestion_timestamp=utc(2024, 2, 1)
    ),
    make_review("moved", review_date=date(2024, 2, 9)),
    make_review("shortened"),
    make_review("bystander"),
    make_review("lengthened", review_body="no"),
]
FEED_ROWS = [
    delivery(1, "moved", review_date=date(2024, 5, 9), star_rating=1, total_votes=None),
    delivery(2, "moved", arrived_at=utc(2025, 1, 1), review_body="An older delivery"),
    delivery(3, "shortened", review_body="no"),
    delivery(4, "lengthened"),
    delivery(4, "lengthened"),
    delivery(5, "kept", star_rating=0),
]
EXPECTED_MERGED_ROWS = [
    ("bystander", "landing/2024q1"),
    ("kept", "landing/2024q1"),
    ("lengthened", "feed"),
    ("moved", "feed"),
    ("shortened", "feed"),
]


def list_data_files(path, partition="*=*"):
    return set(Path(path).glob(f"{partition}/part-*"))


@pytest.fixture
def silver_path(spark, tmp_path, store):
    path = str(tmp_path / "silver")
    build_silver(create_bronze_df(spark, EXISTING_REVIEWS), path, store, by_month=True)
    return path


def test_repeated_upsert_rewrites_no_files(spark, silver_path):
    assert upsert_silver(create_feed_df(spark, FEED_ROWS), silver_path) == [
        "2024-04",
        "2025-01",
    ]
    files_before = list_data_files(silver_path)
    assert upsert_silver(create_feed_df(spark, FEED_ROWS), silver_path) == []
    assert list_data_files(silver_path) == files_before
    assert (
        collect_sorted(spark.read.parquet(silver_path), "review_id", "source_file")
        == EXPECTED_MERGED_ROWS
    )


def test_layers_are_independent_of_feed_order(spark, tmp_path, store):
    later = [
        delivery(1, "moved", arrived_at=utc(2025, 1, 20), review_body="The later text"),
        delivery(2, "shortened", arrived_at=utc(2025, 1, 20), review_body="no"),
        delivery(9, "kept", review_body="Same minute, higher id"),
    ]
    earlier = [
        delivery(n, review_id)
        for n, review_id in enumerate(["moved", "shortened", "kept", "new"], 3)
    ]
    results = []
    for name, feeds in {"in order": (earlier, later), "late": (later, earlier)}.items():
        silver, gold = str(tmp_path / name / "silver"), str(tmp_path / name / "gold")
        build_silver(
            create_bronze_df(spark, EXISTING_REVIEWS), silver, store, by_month=True
        )
        build_gold(layers.read_layer(spark, silver), gold, store, by_month=True)
        for feed in feeds:
            upsert_silver(create_feed_df(spark, feed), silver)
            refresh_gold(create_feed_df(spark, feed), gold)
        results.append(
            [collect_sorted(layers.read_layer(spark, path)) for path in (silver, gold)]
        )

    assert results[0] == results[1]
    text_by_id = dict(
        collect_sorted(layers.read_layer(spark, gold), "review_id", "clean_text")
    )
    assert set(text_by_id) == {"bystander", "kept", "moved", "new"}
    assert (text_by_id["moved"], text_by_id["kept"]) == (
        "the later text",
        "same minute, higher id",
    )


def test_upsert_detects_null_swapped_between_columns(spark, silver_path):
    for helpful, total in [(None, 3), (3, None)]:
        feed = create_feed_df(
            spark, [delivery(1, "new", helpful_votes=helpful, total_votes=total)]
        )
        assert upsert_silver(feed, silver_path) == ["2025-01"]
    updated = layers.read_layer(spark, silver_path).filter("review_id = 'new'")
    assert collect_sorted(updated, "helpful_votes", "total_votes") == [(3, None)]


@pytest.mark.parametrize("journal_written", [False, True])
def test_interrupted_upsert_recovers_on_retry_without_data_loss(
    spark, silver_path, monkeypatch, journal_written
):
    rows_before = collect_sorted(
        layers.read_layer(spark, silver_path), "review_id", "source_file"
    )
    original_write_json = files.write_json

    def crash_on_journal_write(session, path, document):
        if not path.endswith("pending.json"):
            return original_write_json(session, path, document)
        if journal_written:
            # Worst case: a partition's old files are deleted before the new ones are in place.
            original_write_json(session, path, document)
            for data_file in list_data_files(silver_path, "load_month=2024-04"):
                data_file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_json", crash_on_journal_write)
        upsert_silver(create_feed_df(spark, FEED_ROWS), silver_path)

    rows_after_crash = collect_sorted(
        layers.read_layer(spark, silver_path), "review_id", "source_file"
    )
    assert rows_after_crash == (
        EXPECTED_MERGED_ROWS if journal_written else rows_before
    )
    upsert_silver(create_feed_df(spark, FEED_ROWS), silver_path)
    assert (
        collect_sorted(spark.read.parquet(silver_path), "review_id", "source_file")
        == EXPECTED_MERGED_ROWS
    )


def test_upsert_rejects_layer_not_partitioned_by_month(spark, tmp_path, store):
    build_silver(
        create_bronze_df(spark, EXISTING_REVIEWS), str(tmp_path / "flat"), store
    )
    with pytest.raises(ValueError, match="not stored by load_month"):
        upsert_silver(create_feed_df(spark, FEED_ROWS), str(tmp_path / "flat"))
