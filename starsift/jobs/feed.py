"""Upsert a feed of new and corrected reviews into layers partitioned by month.

For each review id, the latest valid delivery by arrival order replaces the entire stored row. Each
layer tracks the applied deliveries in a delivery log, so feeds can be applied in any order. Both
jobs are idempotent, and rerunning an interrupted job completes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starsift.jobs.ingestion import (
    LOAD_MONTH,
    REVIEW_MONTH,
    with_load_month,
    with_review_month,
)
from starsift.operators.gold import to_gold
from starsift.operators.silver import (
    ARRIVAL_ORDER,
    get_latest_deliveries,
    with_feed_lineage,
)
from starsift.schemas import BRONZE_COLUMNS
from starsift.sources import files, layers
from starsift.sources.change_log import ChangeLog
from starsift.sources.manifest import manifest_path, refresh_manifest
from starsift.sources.workspace import materialize

# Stored inside the layer, so a rebuild drops the log along with the deliveries it tracks.
_DELIVERY_LOG_DIR = "_deliveries"


def _get_upsert_records(
    feed_df: DataFrame, layer_path: str, partition_by: str
) -> DataFrame:
    """Log the latest valid delivery per review and return those rows in the silver schema.

    Deliveries superseded by a previously applied feed are skipped.
    """
    spark = feed_df.sparkSession
    layers.require_partition(
        layers.read_layer(spark, layer_path), layer_path, partition_by
    )
    latest_df = get_latest_deliveries(feed_df)
    log_schema = latest_df.select("review_id", *ARRIVAL_ORDER).schema
    log_path = files.join(layer_path, _DELIVERY_LOG_DIR)
    delivery_log = ChangeLog.create(
        spark, log_path, log_schema, ["review_id"], ARRIVAL_ORDER
    )

    arrival_key = struct(*ARRIVAL_ORDER)
    applied_df = delivery_log.read().select(
        col("review_id").alias("known_id"), arrival_key.alias("known")
    )
    is_superseded = (col("review_id") == col("known_id")) & (arrival_key < col("known"))
    # Materializing gives Spark size statistics, which it uses to decide between broadcasting the
    # changed ids and shuffling the layer.
    upserts_df = materialize(latest_df.join(applied_df, is_superseded, "left_anti"))
    delivery_log.upsert(upserts_df)
    return with_feed_lineage(upserts_df).select(*BRONZE_COLUMNS)


def upsert_silver(feed_df: DataFrame, silver_path: str) -> list[str]:
    """Merge `feed_df` into the silver layer; return the load months that were rewritten."""
    upserts_df = _get_upsert_records(feed_df, silver_path, LOAD_MONTH)
    changed_ids_df = upserts_df.select("review_id")
    return layers.merge_layer(
        changed_ids_df, with_load_month(upserts_df), silver_path, LOAD_MONTH
    )


def refresh_gold(feed_df: DataFrame, gold_path: str) -> list[str]:
    """Merge `feed_df` into the gold layer and refresh its manifest; return the rewritten months.

    A correction whose text is too short deletes the review. A correction dated in a different
    month moves the review to that partition.
    """
    upserts_df = _get_upsert_records(feed_df, gold_path, REVIEW_MONTH)
    gold_upserts_df = with_review_month(to_gold(upserts_df))
    months = layers.merge_layer(
        upserts_df.select("review_id"), gold_upserts_df, gold_path, REVIEW_MONTH
    )
    refresh_manifest(
        layers.read_layer(feed_df.sparkSession, gold_path), manifest_path(gold_path)
    )
    return months
