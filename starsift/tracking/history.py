"""Reports on run history.

The inputs are DataFrames of runs and their records, such as `RunStore.runs()` and
`RunStore.records()`. Each metric uses the last finite value logged by the run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    sqrt,
    stddev,
    struct,
    substring_index,
    when,
)

from starsift.ml.evaluation import SCORES
from starsift.operators.windows import Previous, RowNumber, with_window_columns
from starsift.sources.workspace import materialize
from starsift.tracking.store import FINISHED


def _finite_metrics(records_df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the comparison excludes both.
    return records_df.filter(
        (col("kind") == "metric") & (F.abs("num_value") < float("inf"))
    )


def _logging_order() -> Column:
    return struct("logged_at", "record_id")


def _finished_runs(runs_df: DataFrame) -> DataFrame:
    finished_df = runs_df.filter(col("run_status") == FINISHED)
    return finished_df.select("run_id", "experiment", "run_name", "started_at")


def get_scored_runs(runs_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the finished runs that have an F1 score, with their precision, recall and F1."""
    latest_scores = [
        max_by("num_value", when(col("entry_name") == name, _logging_order())).alias(
            name
        )
        for name in SCORES
    ]
    metrics_df = (
        _finite_metrics(records_df)
        .filter(col("entry_name").isin(*SCORES))
        .groupBy("run_id")
        .agg(*latest_scores)
        .filter(isnotnull("f1_score"))
    )
    return _finished_runs(runs_df).join(metrics_df, "run_id")


def build_leaderboard(scored_df: DataFrame) -> DataFrame:
    """Add `model_rank` within each experiment, ordered by F1 descending, then run name and ID."""
    sort_cols = [0.0 - col("f1_score"), isnull("run_name"), "run_name", "run_id"]
    ranked_df = with_window_columns(
        materialize(scored_df), ["experiment"], sort_cols, {"model_rank": RowNumber()}
    )
    return ranked_df.withColumn("model_rank", col("model_rank").cast("int"))


def compare_variants(scored_df: DataFrame) -> DataFrame:
    """Return the mean, median, minimum and maximum F1 and the best run for each run name.

    The exact median uses row numbers because `median()` buffers an entire group in one task.
    """
    scored_df = materialize(
        scored_df.select("run_id", "experiment", "run_name", "f1_score")
    )
    summary_df = scored_df.groupBy("run_name").agg(
        count("*").alias("runs"),
        count_distinct("experiment").alias("experiments"),
        avg("f1_score").alias("mean_f1"),
        F.min("f1_score").alias("min_f1"),
        F.max("f1_score").alias("max_f1"),
        min_by("run_id", struct(-col("f1_score"), "run_id")).alias("best_run_id"),
    )
    ranked_df = with_window_columns(
        scored_df, ["run_name"], ["f1_score", "run_id"], {"position": RowNumber()}
    ).select(col("run_name").alias("variant"), "position", "f1_score")
    # Include the position in the join key to spread runs with the same name across tasks.
    median_position = expr("explode(array((runs + 1) DIV 2, runs DIV 2 + 1))")
    join_condition = expr("variant <=> run_name AND position = middle")
    return (
        ranked_df.join(summary_df.withColumn("middle", median_position), join_condition)
        .groupBy(summary_df.columns)
        .agg(avg("f1_score").alias("median_f1"))
        .select(*summary_df.columns[:4], "median_f1", *summary_df.columns[4:])
    )


def compare_parameters(scored_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return F1 statistics, including standard error, by model family and numeric parameter value.

    The model family is the run name up to the first underscore. Values are compared numerically,
    so '1' and '1.0' are grouped together, and each run uses its last logged value.
    """
    last_value = max_by("str_value", _logging_order()).try_cast("double")
    params_df = (
        records_df.filter(col("kind") == "param")
        .groupBy("run_id", col("entry_name").alias("param_name"))
        .agg(last_value.alias("param_value"))
        .dropna()
    )
    model_family = substring_index("run_name", "_", 1).alias("model_family")
    return (
        scored_df.join(params_df, "run_id")
        .groupBy(model_family, "param_name", "param_value")
        .agg(
            count("*").alias("runs"),
            avg("f1_score").alias("mean_f1"),
            (stddev("f1_score") / sqrt(count("*"))).alias("standard_error"),
            F.max("f1_score").alias("max_f1"),
        )
    )


def compute_metric_changes(
    runs_df: DataFrame, records_df: DataFrame, run_names: Sequence[str]
) -> DataFrame:
    """Compute run-over-run metric changes for finished runs with the given names."""
    metrics_df = (
        _finite_metrics(records_df)
        .groupBy("run_id", col("entry_name").alias("metric"))
        .agg(max_by("num_value", _logging_order()).alias("metric_value"))
    )
    history_df = (
        _finished_runs(runs_df)
        .filter(col("run_name").isin(*run_names))
        .join(metrics_df, "run_id")
        .select(
            "run_id", "metric", "experiment", "run_name", "started_at", "metric_value"
        )
    )
    return with_window_columns(
        materialize(history_df),
        ["experiment", "run_name", "metric"],
        ["started_at", "run_id"],
        {"previous_value": Previous("metric_value")},
    ).withColumn("value_change", col("metric_value") - col("previous_value"))
