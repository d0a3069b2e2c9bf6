"""Sentiment trends by product, customer and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, trunc, zeroifnull

from starsift.functions.dates import date_desc_sort_key
from starsift.functions.labels import label_counts, sentiment_score
from starsift.operators.gold import with_text_lengths
from starsift.operators.keys import top_n_per_key
from starsift.operators.windows import (
    Measure,
    MovingMean,
    Rank,
    RowNumber,
    with_window_columns,
)

# Number of reviews in a product's rolling sentiment window.
ROLLING_WINDOW_SIZE = 6


def _recency_order() -> list[Column | str]:
    return [date_desc_sort_key(col("review_date")), "review_id"]


def _score() -> Column:
    return sentiment_score(col("sentiment_label"))


def _label_count_columns() -> list[Column]:
    return [count.alias(f"n_{label}") for label, count in label_counts().items()]


def _with_product_window_columns(gold: DataFrame, **measures: Measure) -> DataFrame:
    return with_window_columns(gold, ["product_id"], _recency_order(), measures)


def _cast_to_int(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, col(name).cast("int"))


def with_review_rank(gold: DataFrame) -> DataFrame:
    """Add `review_rank`: 1 plus the number of the product's reviews with a later date."""
    return _cast_to_int(
        _with_product_window_columns(gold, review_rank=Rank()), "review_rank"
    )


def with_rolling_sentiment(
    gold: DataFrame, width: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Add `sentiment_score` and its per-product rolling averages over `width` reviews.

    `avg_sentiment_product` covers the next newer reviews and `avg_sentiment_to_date` the next older
    ones. Both include the review's own label, so using either as a feature causes target leakage.
    """
    return _with_product_window_columns(
        gold.withColumn("sentiment_score", _score()),
        avg_sentiment_product=MovingMean("sentiment_score", before=width - 1),
        avg_sentiment_to_date=MovingMean("sentiment_score", after=width - 1),
    )


def with_analyst_features(gold: DataFrame) -> DataFrame:
    """Add text lengths, recency rank and rolling sentiment, shuffling the text only once."""
    features_df = _with_product_window_columns(
        gold.withColumn("sentiment_score", _score()),
        review_rank=Rank(),
        avg_sentiment_product=MovingMean(
            "sentiment_score", before=ROLLING_WINDOW_SIZE - 1
        ),
    )
    return with_text_lengths(_cast_to_int(features_df, "review_rank")).select(
        *gold.columns, "n_chars", "n_words", "review_rank", "avg_sentiment_product"
    )


def with_review_number(gold: DataFrame) -> DataFrame:
    """Add `review_number`, which numbers each customer's reviews from oldest to newest."""
    numbered_df = with_window_columns(
        gold,
        ["customer_id"],
        ["review_date", "review_id"],
        {"review_number": RowNumber()},
    )
    return _cast_to_int(numbered_df, "review_number")


def get_latest_reviews(gold: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest `n` reviews for each product, numbered by `recency`."""
    return top_n_per_key(gold, ["product_id"], _recency_order(), n, "recency")


def summarize_products(gold: DataFrame) -> DataFrame:
    """Aggregate label counts, ratings, reviewers, votes and date range for each product."""
    return gold.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        count_distinct("customer_id").alias("reviewers"),
        *_label_count_columns(),
        avg("star_rating").alias("avg_rating"),
        avg(col("verified_purchase").cast("int")).alias("verified_ratio"),
        F.sum(zeroifnull("helpful_votes")).alias("helpful_votes"),
        F.sum(zeroifnull("total_votes")).alias("total_votes"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )


def sentiment_shift(
    gold: DataFrame, num_recent: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Compare the mean sentiment of a product's latest `num_recent` reviews with its earlier ones.

    Products with no earlier reviews are excluded. The earlier mean is derived from the product's
    total, so only the latest reviews need to be ranked.
    """
    totals = (
        gold.groupBy("product_id")
        .agg(F.count("*").alias("reviews"), F.sum(_score()).alias("total_score"))
        .filter(col("reviews") > num_recent)
    )
    recent_by_product = get_latest_reviews(gold, num_recent).groupBy("product_id")
    recent_mean = col("recent_score") / num_recent
    earlier_mean = (col("total_score") - col("recent_score")) / (
        col("reviews") - num_recent
    )
    return totals.join(
        recent_by_product.agg(F.sum(_score()).alias("recent_score")), "product_id"
    ).select(
        "product_id",
        "reviews",
        recent_mean.alias("recent_sentiment"),
        earlier_mean.alias("earlier_sentiment"),
        (recent_mean - earlier_mean).alias("sentiment_shift"),
    )


def label_distribution(gold: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the review count, label counts and mean sentiment score for each group."""
    return gold.groupBy(*group_cols).agg(
        F.count("*").alias("reviews"),
        *_label_count_columns(),
        avg(_score()).alias("avg_sentiment"),
    )


def monthly_sentiment(gold: DataFrame, group_col: str) -> DataFrame:
    """Compute `label_distribution` for each value of `group_col` and each month with reviews."""
    return label_distribution(
        gold, group_col, trunc("review_date", "month").alias("review_month")
    )
