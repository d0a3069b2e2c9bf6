"""Queries that build or update the stored bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import ingestion
from starsift.jobs.feed import refresh_gold, upsert_silver
from starsift.operators import silver
from starsift.operators.columns import (
    describe_schemas,
    lowercase_columns,
    select_existing_columns,
)
from starsift.operators.gold import to_gold
from starsift.plans import inputs
from starsift.plans.inputs import Site
from starsift.schemas import GOLD_COLUMNS, REQUIRED_COLUMNS
from starsift.sources import files, layers
from starsift.sources.manifest import manifest_path, read_manifest, refresh_manifest
from starsift.sources.raw_files import restore_files
from starsift.sources.tables import read_table, table_path

# Trusted optional export columns; the others are never used as deduplication tie-breakers.
_EXPORT_DETAILS = ("helpful_votes", "total_votes", "vine", "verified_purchase")


def _create_site_with_raw_files(spark: SparkSession, data_dir: str) -> Site:
    site = Site.new(spark, "ingestion")
    restore_files(read_table(spark, data_dir, "review_lines"), site.folders.raw)
    return site


def _write_gold(
    spark: SparkSession, bronze: DataFrame, *, by_month: bool = False
) -> str:
    site = Site.new(spark, "ingestion")
    reviews = silver.to_silver(bronze, needed=GOLD_COLUMNS)
    ingestion.build_gold(reviews, site.folders.gold, site.store, by_month=by_month)
    return site.folders.gold


def bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every row of the archived review files into bronze, including malformed rows."""
    site = _create_site_with_raw_files(spark, data_dir)
    ingestion.load_bronze(spark, site.folders.raw, site.folders.bronze, site.store)
    return layers.read_layer(spark, site.folders.bronze)


def bronze_ingestion_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with per-file lineage, disabling quoting to avoid data loss from stray quotes."""
    site = _create_site_with_raw_files(spark, data_dir)
    folders = site.folders
    ingestion.load_bronze(
        spark,
        folders.raw,
        folders.bronze,
        site.store,
        quoted=False,
        per_file_lineage=True,
    )
    return layers.read_layer(spark, folders.bronze)


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze and report column, row, distinct and duplicate id counts and date range."""
    site = Site.new(spark, "ingestion")
    path = table_path(data_dir, "raw_reviews")
    ingestion.validate_bronze(
        inputs.bronze(spark, data_dir), path, site.folders.audit, site.store
    )
    return layers.read_layer(spark, ingestion.profile_path(site.folders.audit)).drop(
        "null_counts"
    )


def silver_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed, complete reviews with valid ratings to silver, deduplicated by review id."""
    site = Site.new(spark, "ingestion")
    ingestion.build_silver(
        inputs.bronze(spark, data_dir), site.folders.silver, site.store
    )
    return layers.read_layer(spark, site.folders.silver)


def gold_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then build the gold layer of cleaned, labelled reviews for training."""
    site = Site.new(spark, "ingestion")
    return ingestion.refine(inputs.bronze(spark, data_dir), site.folders, site.store)


def full_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four ingestion stages on the archived review files and return the gold layer."""
    site = _create_site_with_raw_files(spark, data_dir)
    ingestion.run_ingestion(spark, site.folders, site.store)
    return layers.read_layer(spark, site.folders.gold)


def ingestion_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full ingestion and return the metrics that each stage logged to the run table."""
    site = _create_site_with_raw_files(spark, data_dir)
    run_ids = ingestion.run_ingestion(spark, site.folders, site.store)
    return ingestion.stage_metrics(site.store, run_ids)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows rejected from silver, recording the reason so they can be fixed."""
    quarantine_path = Site.new(spark, "ingestion").path("quarantine")
    layers.write_layer(
        silver.get_rejected_rows(inputs.bronze(spark, data_dir)), quarantine_path
    )
    rejects = layers.read_layer(spark, quarantine_path)
    report = rejects.select(
        *REQUIRED_COLUMNS, "source_file", "reason", "missing_fields"
    )
    return report.drop("review_body")


def layer_schema_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each layer's schema as JSON for auditing and list the columns in the saved schemas."""
    audit_dir = Site.new(spark, "ingestion").folders.audit
    bronze = inputs.bronze(spark, data_dir)
    reviews = silver.to_silver(bronze)
    saved_schemas = {}
    for layer, df in {
        "bronze": bronze,
        "silver": reviews,
        "gold": to_gold(reviews),
    }.items():
        path = files.join(audit_dir, f"{layer}_schema.json")
        layers.save_schema(df, path)
        saved_schemas[layer] = layers.load_schema(spark, path)
    return describe_schemas(spark, saved_schemas)


def gold_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a manifest of gold's row count and label distribution, and read it back."""
    path = manifest_path(Site.new(spark, "ingestion").folders.gold)
    refresh_manifest(inputs.gold(spark, data_dir, ["sentiment_label"]), path)
    return read_manifest(spark, path)


def export_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast an all-string export to silver types, keeping all rows; invalid values become null."""
    return silver.cast_to_silver_types(
        read_table(spark, data_dir, "review_exports")
    ).select(
        "review_id",
        "product_id",
        "customer_id",
        "star_rating",
        "helpful_votes",
        "vine",
        "verified_purchase",
        "review_date",
        "ingestion_timestamp",
    )


def export_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold from an export with fractional ratings, omitting columns the export lacks."""
    export = lowercase_columns(read_table(spark, data_dir, "review_exports"))
    reviews = select_existing_columns(export, [*REQUIRED_COLUMNS, *_EXPORT_DETAILS])
    return layers.read_layer(spark, _write_gold(spark, reviews))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then upsert new and corrected reviews from the feed."""
    site = Site.new(spark, "feed")
    path = site.folders.silver
    ingestion.build_silver(
        inputs.bronze(spark, data_dir), path, site.store, by_month=True
    )
    upsert_silver(inputs.feed(spark, data_dir), path)
    return layers.read_layer(spark, path).drop(ingestion.LOAD_MONTH)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold partitioned by month, then apply the feed, rewriting only affected partitions."""
    path = _write_gold(spark, inputs.bronze(spark, data_dir), by_month=True)
    refresh_gold(inputs.feed(spark, data_dir), path)
    return layers.read_layer(spark, path)
