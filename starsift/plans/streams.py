"""Queries that replay a stored table through a streaming job and return the job's output.

The input is split into several batches, and the job is restarted between batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.ingestion import Folders
from starsift.plans import inputs
from starsift.schemas import FEED_SCHEMA, PREDICTION_LOG_SCHEMA
from starsift.sources.change_log import ChangeLog
from starsift.sources.layers import read_layer
from starsift.sources.tables import read_table
from starsift.streaming import curation, monitors
from starsift.streaming.replay import StreamJob, replay_files, replay_table
from starsift.streaming.runtime import Target


def _create_target(spark: SparkSession) -> Target:
    site = inputs.Site.new(spark, "stream")
    return Target(site.path("output"), site.path("checkpoint"))


def _replay_feed(spark: SparkSession, data_dir: str, job: StreamJob) -> str:
    target = _create_target(spark)
    replay_table(inputs.feed(spark, data_dir), FEED_SCHEMA, job, target)
    return target.path


def stream_bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming review file into bronze exactly once."""
    target = _create_target(spark)
    replay_files(
        read_table(spark, data_dir, "review_lines"), curation.start_bronze_load, target
    )
    return read_layer(spark, target.path)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new, updated and duplicate reviews into a silver table."""
    path = _replay_feed(spark, data_dir, curation.start_silver_upsert)
    return ChangeLog.open(spark, path).read()


def stream_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label incoming reviews, deduplicate by review ID, and append them to gold."""
    return read_layer(spark, _replay_feed(spark, data_dir, curation.start_gold_append))


def stream_full_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update bronze, silver, gold and the manifest from the feed, and return gold."""
    root = _replay_feed(spark, data_dir, curation.start_ingestion)
    return read_layer(spark, Folders.under(root).gold).drop("arrived_at")


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain label counts per review date, with no cutoff for late-arriving reviews."""
    path = _replay_feed(spark, data_dir, monitors.start_daily_sentiment)
    return ChangeLog.open(spark, path).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with missing fields, invalid ratings or too-short text per arrival hour."""
    path = _replay_feed(spark, data_dir, monitors.start_quality_monitor)
    return ChangeLog.open(spark, path).read()


def stream_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's rolling average sentiment over its six latest reviews."""
    path = _replay_feed(spark, data_dir, monitors.start_product_sentiment)
    return ChangeLog.open(spark, path).read()


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming reviews with a saved naive Bayes model."""
    model_path = inputs.fit_and_save_model(spark, data_dir, "NB_alpha02")
    path = _replay_feed(
        spark, data_dir, partial(curation.start_scoring, model_path=model_path)
    )
    return read_layer(spark, path).withColumnRenamed("decision_score", "log_score")


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly macro-averaged metrics for each served model from the prediction stream."""
    target = _create_target(spark)
    job = partial(monitors.start_model_metrics, truth=inputs.labelled(spark, data_dir))
    replay_table(
        read_table(spark, data_dir, "prediction_log"),
        PREDICTION_LOG_SCHEMA,
        job,
        target,
    )
    return ChangeLog.open(spark, target.path).read()
