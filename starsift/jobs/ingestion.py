"""Ingestion job: load raw files into bronze, validate it, then build silver and gold.

Each stage overwrites its layer and records one run. Metrics are observed during the write to
avoid a second pass over the data.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    zeroifnull,
)

from starsift.functions.dates import utc_date, format_year_month
from starsift.functions.labels import LABELS
from starsift.operators import profiling, quality
from starsift.operators.columns import absent_columns, union_by_name
from starsift.operators.gold import to_gold
from starsift.operators.silver import retention_metrics, to_silver
from starsift.sources import files, layers, raw_files
from starsift.sources.manifest import manifest_path, write_manifest
from starsift.tracking.store import Run, RunStore

logger = logging.getLogger(__name__)

STAGES = ("bronze", "validation", "silver", "gold")
LOAD_MONTH = "load_month"
REVIEW_MONTH = "review_month"


@dataclass(frozen=True)
class Folders:
    """Input and output paths for the ingestion job. `audit` holds the validation results."""

    raw: str
    bronze: str
    silver: str
    gold: str
    audit: str

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Build all five paths as subfolders of `root`."""
        names = ("raw", "bronze", "silver", "gold", "audit")
        return cls(*(files.join(root, name) for name in names))


def with_load_month(silver_df: DataFrame) -> DataFrame:
    """Add the silver partition column. New rows land in the latest month regardless of review date."""
    month = format_year_month(utc_date(col("ingestion_timestamp")))
    return silver_df.withColumn(LOAD_MONTH, coalesce(month, lit("unknown")))


def with_review_month(gold_df: DataFrame) -> DataFrame:
    """Add the gold partition column, the month in which the review was written."""
    return gold_df.withColumn(REVIEW_MONTH, format_year_month(col("review_date")))


def profile_path(audit_path: str) -> str:
    """Return the path of the single-row profile written by `validate_bronze`."""
    return files.join(audit_path, "bronze_profile")


def load_bronze(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    store: RunStore,
    *,
    quoted: bool = True,
    per_file_lineage: bool = False,
) -> Run:
    """Load all raw rows into bronze, adding the run timestamp and source folder or file."""
    with store.track("bronze", {"source": raw_path, "output": bronze_path}) as run:
        raw_df = raw_files.read_raw(spark, raw_path, quoted=quoted)
        source = raw_files.source_file_name() if per_file_lineage else lit(raw_path)
        bronze_df = raw_files.with_lineage(raw_df, source, run.started_at)
        metrics = layers.write_layer(
            bronze_df, bronze_path, measures={"rows_read": count("*")}
        )
        run.metrics.update(metrics, columns=len(bronze_df.columns))
    return run


def validate_bronze(
    bronze_df: DataFrame, bronze_path: str, audit_path: str, store: RunStore
) -> Run:
    """Write the bronze profile and schema, and log data quality issues without failing the run."""
    spark = bronze_df.sparkSession
    params = {"bronze_path": bronze_path, "columns": ",".join(bronze_df.columns)}
    with store.track("validation", params) as run:
        if missing_columns := absent_columns(bronze_df):
            logger.warning(
                "%s lacks the columns %s", bronze_path, ", ".join(missing_columns)
            )
            run.tags["absent_columns"] = ",".join(missing_columns)
        layers.save_schema(bronze_df, files.join(audit_path, "bronze_schema.json"))
        layers.write_layer(profiling.profile(bronze_df), profile_path(audit_path))

        profile_df = layers.read_layer(spark, profile_path(audit_path))
        metrics = profile_df.drop("missing_columns").first().asDict()
        logger.info("Nulls in %s: %s", bronze_path, metrics.pop("null_counts"))
        for name in ("min_review_date", "max_review_date"):
            run.params[name] = metrics.pop(name)
        run.metrics.update(metrics)
    return run


def build_silver(
    bronze_df: DataFrame, silver_path: str, store: RunStore, *, by_month: bool = False
) -> Run:
    """Write the silver layer. Partitioning it with `by_month` enables later feed upserts."""
    with store.track("silver") as run:
        silver_df = to_silver(bronze_df)
        metrics = layers.write_layer(
            with_load_month(silver_df) if by_month else silver_df,
            silver_path,
            partition_by=LOAD_MONTH if by_month else None,
            measures=retention_metrics(lit(bronze_df.count()), count("*")),
        )
        for name in ("bronze_rows", "silver_rows"):
            run.params[name] = metrics.pop(name)
        run.params["process_date"] = f"{run.started_at:%Y-%m-%d %H:%M:%S}"
        run.metrics.update(metrics)
    return run


def build_gold(
    silver_df: DataFrame, gold_path: str, store: RunStore, *, by_month: bool = False
) -> Run:
    """Write the gold layer and its manifest. Nothing is written if a required column is missing."""
    spark = silver_df.sparkSession
    with store.track("gold") as run:
        gold_df = to_gold(silver_df)
        totals = layers.write_layer(
            with_review_month(gold_df) if by_month else gold_df,
            gold_path,
            partition_by=REVIEW_MONTH if by_month else None,
            measures=quality.health_totals(gold_df.columns),
        )
        label_counts = {label: totals[label] for label in LABELS}
        write_manifest(spark, manifest_path(gold_path), label_counts, run.started_at)

        totals_df = spark.createDataFrame(pa.Table.from_pylist([totals]))
        run.metrics.update(quality.metric_rows(totals_df, gold_df.columns).collect())
        run.params.update(
            total_rows=totals["rows"],
            n_columns=len(gold_df.columns),
            columns=", ".join(gold_df.columns),
        )
    return run


def refine(
    bronze_df: DataFrame, folders: Folders, store: RunStore, *, by_month: bool = False
) -> DataFrame:
    """Build silver and gold from existing bronze data; return the written gold layer."""
    spark = bronze_df.sparkSession
    build_silver(bronze_df, folders.silver, store, by_month=by_month)
    build_gold(
        layers.read_layer(spark, folders.silver), folders.gold, store, by_month=by_month
    )
    return layers.read_layer(spark, folders.gold)


def run_ingestion(
    spark: SparkSession,
    folders: Folders,
    store: RunStore,
    *,
    quoted: bool = True,
    per_file_lineage: bool = False,
    by_month: bool = False,
) -> dict[str, int]:
    """Run all four stages, each reading its upstream layer from storage; return run ids by stage.

    If the previous execution was interrupted and the raw files and settings are unchanged, resume
    after the last completed stage. Otherwise, start from the first stage.
    """
    read_options = {"quoted": quoted, "per_file_lineage": per_file_lineage}

    def read_layer(path: str) -> DataFrame:
        return layers.read_layer(spark, path)

    stages: dict[str, tuple[str, Callable[[], Run]]] = {
        "bronze": (
            folders.bronze,
            lambda: load_bronze(
                spark, folders.raw, folders.bronze, store, **read_options
            ),
        ),
        "validation": (
            profile_path(folders.audit),
            lambda: validate_bronze(
                read_layer(folders.bronze), folders.bronze, folders.audit, store
            ),
        ),
        "silver": (
            folders.silver,
            lambda: build_silver(
                read_layer(folders.bronze), folders.silver, store, by_month=by_month
            ),
        ),
        "gold": (
            folders.gold,
            lambda: build_gold(
                read_layer(folders.silver), folders.gold, store, by_month=by_month
            ),
        ),
    }

    raw_fingerprint = raw_files.folder_fingerprint(spark, folders.raw)
    job_config = {
        **asdict(folders),
        **read_options,
        "by_month": by_month,
        "raw_files": raw_fingerprint,
    }
    progress_path = files.join(folders.audit, "progress.json")
    progress = files.read_json(spark, progress_path)
    reusable_run_ids = (
        progress["finished"] if progress and progress["setup"] == job_config else {}
    )

    run_ids: dict[str, int] = {}
    for stage, (output_path, run_stage) in stages.items():
        if stage in reusable_run_ids and layers.is_write_complete(spark, output_path):
            logger.info("Keeping the %s stage of the execution that stopped", stage)
            run_ids[stage] = reusable_run_ids[stage]
            continue
        reusable_run_ids = {}
        files.write_json(
            spark, progress_path, {"setup": job_config, "finished": run_ids}
        )
        run_ids[stage] = run_stage().run_id
    files.write_json(spark, progress_path, None)
    return run_ids


def stage_metrics(store: RunStore, run_ids: Mapping[str, int]) -> DataFrame:
    """Return the recorded metrics of each stage, given the `run_ids` from `run_ingestion`."""
    metrics_df = store.records(run_ids.values()).filter(col("kind") == "metric")
    return metrics_df.select(
        col("run_name").alias("stage"),
        col("entry_name").alias("metric"),
        col("num_value").alias("metric_value"),
    )


def get_layer_sizes(spark: SparkSession, folders: Folders) -> DataFrame:
    """Return the row count, distinct review count and total text length of each stored layer."""
    layer_specs = {
        "bronze": (folders.bronze, "review_body"),
        "silver": (folders.silver, "review_body"),
        "gold": (folders.gold, "clean_text"),
    }
    size_dfs = [
        layers.read_layer(spark, path).agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            count_distinct("review_id").alias("distinct_reviews"),
            zeroifnull(F.sum(length(text_col))).alias("text_chars"),
        )
        for layer, (path, text_col) in layer_specs.items()
    ]
    return union_by_name(*size_dfs)
