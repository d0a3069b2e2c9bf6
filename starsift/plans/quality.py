"""Queries that report on the data quality of the raw files and of each layer."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import profiling, quality, sketches
from starsift.operators.columns import build_column_report
from starsift.operators.sampling import compare_sample_distribution
from starsift.operators.silver import compute_retention
from starsift.plans import inputs
from starsift.schemas import GOLD_COLUMNS
from starsift.sources import layers
from starsift.sources.tables import read_table

_CATEGORY = "product_category"
_REVIEW_TABLES = ("raw_reviews", "review_exports", "review_feed", "labelled_reviews")


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw file for header, field count and parse errors that a permissive load hides."""
    return profiling.audit_files(read_table(spark, data_dir, "review_lines"))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bronze columns each review table has and whether gold can be built from it."""
    tables = {name: read_table(spark, data_dir, name) for name in _REVIEW_TABLES}
    return build_column_report(spark, tables)


def bronze_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column to identify fields missing from the sources."""
    return profiling.null_counts(inputs.bronze(spark, data_dir))


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate review ids. One version means a harmless reload; several mean a conflict."""
    return profiling.find_duplicate_ids(inputs.bronze(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze load and count the reviews first seen in it."""
    return profiling.profile_loads(inputs.bronze(spark, data_dir))


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids per load and overall from stored, incrementally mergeable sketches."""
    path = inputs.Site.new(spark, "profile").path("load_summaries")
    layers.write_layer(sketches.summarize_loads(inputs.bronze(spark, data_dir)), path)
    return sketches.estimate_distinct_ids(layers.read_layer(spark, path))


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bronze-to-silver row retention without building silver."""
    return compute_retention(inputs.bronze(spark, data_dir))


def layer_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining at each stage from bronze to gold, per product category."""
    return profiling.compute_layer_funnel(inputs.bronze(spark, data_dir), _CATEGORY)


def gold_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold's label ratios, text length, null ratios, completeness and class balance."""
    return quality.health_metrics(inputs.gold(spark, data_dir))


def category_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold data quality scores per product category."""
    return quality.health_by(
        inputs.gold(spark, data_dir, [*GOLD_COLUMNS, _CATEGORY]), _CATEGORY
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review length percentiles per label, since a few very long reviews skew the mean."""
    gold = inputs.gold(spark, data_dir, ["sentiment_label", "clean_text"])
    return quality.length_percentiles(gold)


def sample_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category and label distribution of the 40% training sample with all of gold."""
    group_cols = [_CATEGORY, "sentiment_label"]
    return compare_sample_distribution(
        inputs.gold(spark, data_dir, ["review_id", *group_cols]), group_cols
    )
