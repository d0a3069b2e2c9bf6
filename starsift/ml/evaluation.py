"""Precision, recall and F1, derived from a confusion matrix with counts in the `pairs` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from starsift.ml.models import LinearModel, SentimentModel
from starsift.operators.columns import union_by_name

SCORES = ("precision", "recall", "f1_score")


def compute_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows as `pairs` for each true `sentiment_label` and `predicted_label` combination."""
    grouped = predictions.groupBy(*group_cols, "sentiment_label", "predicted_label")
    return grouped.agg(count("*").alias("pairs"))


def compute_holdout_confusion(
    models: Mapping[str, SentimentModel], test_df: DataFrame
) -> DataFrame:
    """Compute a confusion matrix per `model_name`. Linear models share one pass over `test_df`."""
    linear_models = {
        name: model for name, model in models.items() if isinstance(model, LinearModel)
    }
    predictions = [
        model.predict(test_df).withColumn("model_name", lit(name))
        for name, model in models.items()
        if name not in linear_models
    ]
    if linear_models:
        prediction_cols = [
            model.prediction(test_df.sparkSession).predicted_label
            for model in linear_models.values()
        ]
        predictions_by_model = map_from_arrays(
            lit(list(linear_models)), array(*prediction_cols)
        )
        exploded_predictions = explode(predictions_by_model).alias(
            "model_name", "predicted_label"
        )
        predictions.append(test_df.select("sentiment_label", exploded_predictions))
    return union_by_name(
        *(compute_confusion_matrix(df, ["model_name"]) for df in predictions)
    )


def compute_serving_confusion(
    prediction_log: DataFrame, truth: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix of logged predictions against the labelled reviews in `truth`.

    Every row of `prediction_log` counts, unless it has a null label or no matching review. Rows are
    pre-aggregated per review, so a frequently scored review does not become a hot key in the join.
    """
    predicted_label = col("served_label").alias("predicted_label")
    review_counts = (
        prediction_log.dropna(subset="served_label")
        .groupBy(*group_cols, "review_id", predicted_label)
        .count()
    )
    return (
        review_counts.join(truth.select("review_id", "sentiment_label"), "review_id")
        .groupBy(*group_cols, "sentiment_label", "predicted_label")
        .agg(F.sum("count").alias("pairs"))
    )


def with_label_share(
    confusion_matrix: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `label_share`, each cell's count normalized by the total for its true label."""
    label_window = Window.partitionBy(*group_cols, "sentiment_label")
    return confusion_matrix.withColumn(
        "label_share", col("pairs") / F.sum("pairs").over(label_window)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_class_scores(
    confusion_matrix: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and scores for each `class_label` that appears as a true or predicted label.

    Scores with a zero denominator default to 0.
    """
    is_actual = col("class_label") == col("sentiment_label")
    is_predicted = col("class_label") == col("predicted_label")
    support, predicted, correct = (
        F.sum(when(condition, col("pairs")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    class_labels = array_distinct(
        array_compact(array("sentiment_label", "predicted_label"))
    )
    return (
        confusion_matrix.withColumn("class_label", explode(class_labels))
        .groupBy(*group_cols, "class_label")
        .agg(
            support.alias("support"),
            predicted.alias("predicted"),
            correct.alias("correct"),
            _safe_divide(correct, predicted).alias("precision"),
            _safe_divide(correct, support).alias("recall"),
            _safe_divide(2 * correct, support + predicted).alias("f1_score"),
        )
    )


def compute_macro_scores(
    confusion_matrix: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Macro-average the scores from `compute_class_scores`, with total `pairs` and label counts.

    MLlib's evaluator weights classes by support, which hides poor performance on minority classes.
    """
    return (
        compute_class_scores(confusion_matrix, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("pairs"),
            count("*").cast("int").alias("n_labels"),
            *[avg(name).alias(name) for name in SCORES],
        )
    )
