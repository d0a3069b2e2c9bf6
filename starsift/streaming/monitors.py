"""Streaming jobs that maintain running aggregates in a `ChangeLog`.

No watermarks are used: reviews can be years late or future-dated, and all must be counted.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from starsift.functions import rules
from starsift.functions.dates import utc_date, utc_hour, week_start
from starsift.functions.labels import sentiment_label, sentiment_score
from starsift.ml.evaluation import compute_macro_scores, compute_serving_confusion
from starsift.operators.columns import union_by_name
from starsift.operators.gold import with_sentiment_label
from starsift.operators.silver import filter_valid_reviews
from starsift.operators.trends import ROLLING_WINDOW_SIZE
from starsift.sources import files
from starsift.sources.change_log import ChangeLog
from starsift.sources.tables import get_or_create_bucketed_copy
from starsift.streaming.runtime import Target, deduplicate_stream

_PRODUCT_OUTPUT_SCHEMA = "product_id string, n_recent int, avg_sentiment_product double, last_review_date int"
_PRODUCT_STATE_SCHEMA = (
    "review_days array<int>, delivery_ids array<bigint>, scores array<int>"
)
_WEEK_KEYS = ("model_name", "week_start")
_CONFUSION_KEYS = (*_WEEK_KEYS, "sentiment_label", "predicted_label")
_WEEKLY_METRICS_SCHEMA = (
    "model_name string, week_start date, pairs bigint, precision double, recall double,"
    " f1_score double"
)
_CONFUSION_SCHEMA = (
    "model_name string, week_start date, sentiment_label string, predicted_label string,"
    " pairs bigint, batch bigint"
)


def start_daily_sentiment(feed: DataFrame, target: Target) -> StreamingQuery:
    """Count valid deliveries and track the maximum arrival delay per review date and label."""
    delay = datediff(utc_date(col("arrived_at")), "review_date").alias("delay")
    keys = ["review_date", "sentiment_label"]
    deliveries_df = with_sentiment_label(filter_valid_reviews(feed)).select(
        "delivery_id", *keys, delay
    )
    daily_df = (
        deduplicate_stream(deliveries_df, "delivery_id")
        .groupBy(keys)
        .agg(count("*").alias("deliveries"), F.max("delay").alias("max_delay_days"))
    )
    return target.upsert(daily_df, keys)


def start_quality_monitor(feed: DataFrame, target: Target) -> StreamingQuery:
    """Count the rows that fail each data quality rule or pass them all, per arrival hour."""
    quality_status = coalesce(
        rules.rejection_reason(),
        when(rules.has_usable_text(), "usable").otherwise("short_text"),
    )
    status_by_metric = {
        "incomplete_rows": "missing_field",
        "bad_rating_rows": "bad_rating",
        "short_text_rows": "short_text",
        "usable_rows": "usable",
    }
    hourly_df = (
        feed.select(
            utc_hour(col("arrived_at")).alias("hour_start"),
            quality_status.alias("verdict"),
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("rows_read"),
            *[
                count_if(col("verdict") == status).alias(name)
                for name, status in status_by_metric.items()
            ],
        )
        .withColumn("usable_ratio", col("usable_rows") / col("rows_read"))
    )
    return target.upsert(hourly_df, ["hour_start"])


def start_product_sentiment(
    feed: DataFrame, target: Target, width: int = ROLLING_WINDOW_SIZE
) -> StreamingQuery:
    """Maintain each product's rolling mean sentiment over its latest `width` valid deliveries.

    Only those deliveries are kept in state: a duplicate is either already there or too old to
    re-enter the window. Each batch updates state only for its own products, and is first reduced
    to `width` deliveries per product per Arrow batch so popular products do not become hot keys.
    """
    sort_cols = ["review_day", "delivery_id"]
    output_cols = pd.Index(StructType.fromDDL(_PRODUCT_OUTPUT_SCHEMA).names)

    def keep_latest_per_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sorted_batch = batch.drop_duplicates().sort_values(
                sort_cols, ascending=False
            )
            yield sorted_batch.groupby("product_id").head(width)

    def update_product_state(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        recent_deliveries = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            records = (delivery.tolist() for _, delivery in batch.to_numpy())
            # A null delivery ID coerces all three values to floats.
            new_deliveries = (
                (int(day), delivery_id, int(score))
                for day, delivery_id, score in records
            )
            recent_deliveries = sorted(
                {*recent_deliveries, *new_deliveries}, reverse=True
            )[:width]
        days, delivery_ids, scores = map(list, zip(*recent_deliveries))
        state.update((days, delivery_ids, scores))
        output_row = (*key, len(scores), sum(scores) / len(scores), days[0])
        yield pd.DataFrame([output_row], columns=output_cols, dtype=object)

    day = unix_date("review_date").alias("review_day")
    score = sentiment_score(sentiment_label(col("star_rating"))).alias("score")
    scored_df = filter_valid_reviews(feed).select(
        "product_id", day, "delivery_id", score
    )
    # Building typed pandas columns for every product costs far more than the state update itself,
    # so pack each delivery into one array column and let Spark convert the output types in batches.
    products_df = (
        scored_df.mapInPandas(keep_latest_per_product, scored_df.schema)
        .select("product_id", array(*sort_cols, "score").alias("delivery"))
        .groupBy("product_id")
        .applyInPandasWithState(
            update_product_state,
            _PRODUCT_OUTPUT_SCHEMA,
            _PRODUCT_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("last_review_date", date_from_unix_date("last_review_date"))
    )
    return target.upsert(products_df, ["product_id"])


def start_model_metrics(
    served: DataFrame, target: Target, truth: DataFrame
) -> StreamingQuery:
    """Maintain weekly macro-averaged scores per served model against the labels in `truth`.

    Scores are not additive but confusion matrix counts are, so the counts are stored in a second
    table from which each batch recomputes the affected weeks. Labels are written once to a
    bucketed table, so the join shuffles only the batch.
    """
    spark = served.sparkSession
    labels_df = truth.select("review_id", "sentiment_label")
    labels_df = get_or_create_bucketed_copy(
        labels_df, "review_id", files.join(target.path, "_labels")
    )
    metrics_table = ChangeLog.create(
        spark, target.path, StructType.fromDDL(_WEEKLY_METRICS_SCHEMA), _WEEK_KEYS
    )
    confusion_path = files.join(target.path, "_confusion")
    confusion_table = ChangeLog.create(
        spark, confusion_path, StructType.fromDDL(_CONFUSION_SCHEMA), _CONFUSION_KEYS
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        # Use the batch in only one query plan, since each reuse would rerun its stateful operator.
        new_counts_df = compute_serving_confusion(
            batch_df, labels_df, _WEEK_KEYS
        ).withColumn("batch", lit(batch_id))
        totals_df = (
            union_by_name(confusion_table.read(before=batch_id), new_counts_df)
            .groupBy(*_CONFUSION_KEYS)
            .agg(F.sum("pairs").alias("pairs"), F.max("batch").alias("batch"))
            .withColumn("batch", F.max("batch").over(Window.partitionBy(*_WEEK_KEYS)))
        )
        is_updated = col("batch") == batch_id
        confusion_table.upsert(totals_df.where(is_updated), batch_id)
        metrics_table.upsert(
            compute_macro_scores(confusion_table.read().where(is_updated), _WEEK_KEYS),
            batch_id,
        )

    week = week_start(utc_date(col("scored_at"))).alias("week_start")
    predictions_df = served.dropna(subset=["review_id", "served_label"]).select(
        "prediction_id", "model_name", week, "review_id", "served_label"
    )
    return target.for_each_batch(
        deduplicate_stream(predictions_df, "prediction_id"), upsert_metrics
    )
