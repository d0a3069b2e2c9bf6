"""Queries that evaluate served models from prediction logs, and runs from tracking records."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.ingestion import STAGES
from starsift.ml import evaluation
from starsift.plans import inputs
from starsift.sources.tables import read_table
from starsift.sources.workspace import create_output_folder
from starsift.tracking import history
from starsift.tracking.registry import ModelRegistry

_MODEL = ["model_name"]


def _served_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = (
        read_table(spark, data_dir, "prediction_log").drop("scored_at").distinct()
    )
    return evaluation.compute_serving_confusion(
        predictions, inputs.labelled(spark, data_dir), _MODEL
    )


def _read_runs_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracked_runs"), read_table(
        spark, data_dir, "run_records"
    )


def _load_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_scored_runs(*_read_runs_and_records(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each served model."""
    confusion_df = evaluation.with_label_share(
        _served_confusion_counts(spark, data_dir), _MODEL
    )
    return confusion_df.withColumnRenamed("predicted_label", "served_label")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each served model's precision, recall and F1 per label, including rare labels."""
    return evaluation.compute_class_scores(
        _served_confusion_counts(spark, data_dir), _MODEL
    )


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-averaged precision, recall and F1 for each served model."""
    return evaluation.compute_macro_scores(
        _served_confusion_counts(spark, data_dir), _MODEL
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished model runs of each experiment by macro F1."""
    return history.build_leaderboard(
        _load_scored_runs(spark, data_dir).drop("started_at")
    )


def best_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model version for each run that outperforms all earlier runs in its experiment."""
    registry = ModelRegistry(spark, create_output_folder(spark, "registry"))
    registry.register_improvements(_load_scored_runs(spark, data_dir))
    return registry.versions().drop("model_path", "description", "tags")


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model variants by their F1 summary statistics across all tracked runs."""
    return history.compare_variants(_load_scored_runs(spark, data_dir))


def hyperparameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model family's F1 across logged C or alpha values to guide the next sweep."""
    runs, records = _read_runs_and_records(spark, data_dir)
    return history.compare_parameters(history.get_scored_runs(runs, records), records)


def stage_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor data quality by comparing each ingestion run's metrics with the previous run's."""
    return history.compute_metric_changes(
        *_read_runs_and_records(spark, data_dir), STAGES
    )
