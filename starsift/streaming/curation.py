"""Streaming jobs that load incoming reviews into bronze, silver and gold, or score them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.rules import has_usable_text
from starsift.jobs.ingestion import Folders
from starsift.ml.models import load_model
from starsift.operators.columns import union_by_name
from starsift.operators.gold import to_gold, with_clean_text
from starsift.operators.silver import (
    ARRIVAL_ORDER,
    cast_to_silver_types,
    filter_valid_reviews,
    get_latest_deliveries,
    with_feed_lineage,
)
from starsift.schemas import GOLD_COLUMNS
from starsift.sources import files
from starsift.sources.change_log import IS_REMOVED_COL, ChangeLog
from starsift.sources.manifest import manifest_path, refresh_manifest
from starsift.sources.raw_files import source_file_name, with_lineage
from starsift.sources.workspace import cached
from starsift.streaming.runtime import Target, deduplicate_stream
from starsift.tracking.store import RunStore


def start_bronze_load(raw: DataFrame, target: Target) -> StreamingQuery:
    """Start a stateless query that appends `stream_raw` rows to bronze with lineage columns."""
    return target.append(with_lineage(raw, source_file_name()))


def start_silver_upsert(feed: DataFrame, target: Target) -> StreamingQuery:
    """Upsert the latest valid delivery of each review into a `ChangeLog`.

    Rows are versioned by arrival order, so an older delivery processed out of order never
    overwrites a newer one, and a batch does not need to read the existing table.
    """
    table = ChangeLog.create(
        feed.sparkSession,
        target.path,
        cast_to_silver_types(feed).schema,
        keys=["review_id"],
        version_columns=ARRIVAL_ORDER,
    )
    return target.for_each_batch(
        feed,
        lambda batch_df, batch_id: table.upsert(
            get_latest_deliveries(batch_df), batch_id
        ),
    )


def start_gold_append(feed: DataFrame, target: Target) -> StreamingQuery:
    """Append the first usable delivery of every review to gold, cleaned and labelled."""
    gold_df = to_gold(
        filter_valid_reviews(cast_to_silver_types(feed)), [*GOLD_COLUMNS, "delivery_id"]
    )
    return target.append(deduplicate_stream(gold_df, "review_id"))


def _gold_changes(latest_df: DataFrame) -> DataFrame:
    """Return gold rows for the latest deliveries with usable text, and tombstones for the rest."""
    upserts_df = to_gold(latest_df, [*GOLD_COLUMNS, *ARRIVAL_ORDER])
    deletes_df = latest_df.filter(~has_usable_text()).select(
        "review_id", *ARRIVAL_ORDER
    )
    return union_by_name(upserts_df, deletes_df).withColumn(
        IS_REMOVED_COL, isnull("sentiment_label")
    )


def start_ingestion(feed: DataFrame, target: Target) -> StreamingQuery:
    """Incrementally update bronze, silver, gold and the manifest under `target.path`.

    Bronze stores every row and silver the latest valid delivery of each review. Gold is derived
    from silver, so a correction with too little text deletes the review until a later one restores
    it. Writes are idempotent per batch ID, so a batch that fails between layers is safe to retry.
    Each batch is tracked as a run with the row count of each layer.
    """
    spark = feed.sparkSession
    folders = Folders.under(target.path)
    store = RunStore(spark, files.join(target.path, "runs"), "stream")
    bronze_df = with_feed_lineage(feed)
    upsert_options = {"keys": ["review_id"], "version_columns": ARRIVAL_ORDER}
    bronze = ChangeLog.create(spark, folders.bronze, bronze_df.schema, keys=[])
    silver = ChangeLog.create(
        spark, folders.silver, cast_to_silver_types(bronze_df).schema, **upsert_options
    )
    gold = ChangeLog.create(
        spark,
        folders.gold,
        _gold_changes(cast_to_silver_types(bronze_df)).schema,
        **upsert_options
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.track("ingestion", {"batch": batch_id}) as run:
            bronze.upsert(batch_df, batch_id)
            with cached(get_latest_deliveries(batch_df)) as latest_df:
                silver.upsert(latest_df, batch_id)
                gold.upsert(_gold_changes(latest_df), batch_id)
            run.metrics.update(
                bronze_rows=bronze.read(before=batch_id + 1).count(),
                silver_rows=silver.read(before=batch_id + 1).count(),
                gold_rows=refresh_manifest(
                    gold.read(before=batch_id + 1), manifest_path(gold.path)
                ),
            )

    return replace(target, path=folders.bronze).for_each_batch(bronze_df, process_batch)


def start_scoring(feed: DataFrame, target: Target, model_path: str) -> StreamingQuery:
    """Append a saved model's prediction for each delivery with a non-null review body.

    Scoring runs before deduplication, so the shuffle moves only predictions and not review text.
    """
    model = load_model(feed.sparkSession, model_path)
    cleaned_df = with_clean_text(feed.dropna(subset="review_body"))
    scored_df = model.score(
        cleaned_df.select("delivery_id", "review_id", "clean_text"), "clean_text"
    )
    return target.append(
        deduplicate_stream(scored_df.drop("clean_text"), "delivery_id")
    )
