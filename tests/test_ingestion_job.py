import json
from pathlib import Path

import pytest

from starsift.jobs import ingestion
from starsift.jobs.ingestion import STAGES, Folders, run_ingestion
from starsift.operators.columns import MissingColumnsError
from starsift.operators.silver import to_silver
from starsift.sources import layers
from tests.support import HEADER, create_bronze_df, line, make_review, collect_sorted

RAW_LINES = [
    HEADER,
    line("A"),
    line("A"),
    line("B", star_rating=1),
    line("C", review_body="no"),
    HEADER,
]
EXPECTED_LAYER_SIZES = [("bronze", 5, 4, 61), ("gold", 2, 2, 32), ("silver", 3, 3, 34)]


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "first.tsv").write_text("\n".join(RAW_LINES))
    return Folders.under(str(tmp_path))


@pytest.fixture
def stopped(spark, folders, store, monkeypatch):
    """Simulate an ingestion run that fails while writing silver and leaves a truncated file."""
    write_layer = layers.write_layer

    def failing_write(df, path, **options):
        if path != folders.silver:
            return write_layer(df, path, **options)
        Path(path).mkdir()
        Path(path, "part-torn.parquet").write_bytes(b"PAR1")
        raise OSError("storage went away")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="storage went away"
    ):
        patched.setattr(layers, "write_layer", failing_write)
        run_ingestion(spark, folders, store)
    return folders


def test_restart_resumes_after_last_completed_stage(spark, stopped, store):
    assert not Path(stopped.gold).exists()

    run_ingestion(spark, stopped, store)

    assert (
        collect_sorted(ingestion.get_layer_sizes(spark, stopped))
        == EXPECTED_LAYER_SIZES
    )
    assert not Path(stopped.silver, "part-torn.parquet").exists()
    assert collect_sorted(store.runs(), "run_name", "run_status") == sorted(
        [("silver", "FAILED"), *[(stage, "FINISHED") for stage in STAGES]]
    )


def test_restart_reruns_all_stages_when_new_files_arrive(spark, stopped, store):
    Path(stopped.raw, "second.tsv").write_text(HEADER + "\n" + line("D"))
    run_ingestion(spark, stopped, store)
    assert collect_sorted(layers.read_layer(spark, stopped.gold), "review_id") == [
        ("A",),
        ("B",),
        ("D",),
    ]


def test_validation_logs_missing_columns_without_failing(spark, folders, store, caplog):
    drifted_df = create_bronze_df(spark, [make_review()]).drop("vine", "review_date")
    run = ingestion.validate_bronze(drifted_df, folders.bronze, folders.audit, store)
    assert "lacks the columns vine, review_date" in caplog.text
    assert run.metrics["column_count"] == 15


def test_gold_is_unchanged_when_required_column_is_missing(spark, folders, store):
    silver_df = to_silver(create_bronze_df(spark, [make_review()]))
    ingestion.build_gold(silver_df, folders.gold, store)
    with pytest.raises(MissingColumnsError):
        ingestion.build_gold(silver_df.drop("customer_id"), folders.gold, store)
    assert layers.read_layer(spark, folders.gold).count() == 1
