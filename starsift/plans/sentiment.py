"""Queries on review texts and their sentiment, overall and by product, customer and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from starsift.functions.labels import label_index
from starsift.operators import gold, trends
from starsift.operators.quality import label_summary
from starsift.operators.silver import to_silver
from starsift.plans import inputs
from starsift.schemas import GOLD_COLUMNS
from starsift.sources import layers
from starsift.sources.tables import repartition_small_scan
from starsift.sources.workspace import materialize

_DATED = ("review_id", "product_id", "review_date")
_DATED_AND_LABELLED = (*_DATED, "sentiment_label")


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and text length of usable reviews per sentiment label."""
    return label_summary(
        inputs.gold(spark, data_dir, ["sentiment_label", "clean_text"])
    )


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten gold rows before training. Text cleaning runs only on those rows."""
    columns = (
        "review_id",
        "product_id",
        "clean_text",
        "sentiment_label",
        "star_rating",
        "review_date",
    )
    return gold.preview_gold(inputs.bronze(spark, data_dir), columns)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the body of every bronze review, valid or not, and count its characters and words."""
    bodies = repartition_small_scan(
        inputs.bronze(spark, data_dir).select("review_id", "review_body")
    )
    return gold.with_clean_text(bodies).drop("review_body")


def strip_special_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip special characters from gold texts and drop reviews with no alphanumeric content."""
    texts = inputs.gold(spark, data_dir, ["review_id", "clean_text", "sentiment_label"])
    return gold.with_plain_text(texts).select(
        "review_id", "plain_text", "sentiment_label"
    )


def numeric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every bronze rating to its sentiment label and the label index used by classifiers."""
    ratings = inputs.bronze(spark, data_dir).select("review_id", "star_rating")
    labelled = gold.with_sentiment_label(ratings)
    return labelled.withColumn("label_index", label_index(col("sentiment_label")))


def product_review_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's reviews by recency. Reviews with the same date share a rank."""
    return trends.with_review_rank(materialize(inputs.gold(spark, data_dir, _DATED)))


def product_rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling mean sentiment over a six-review window spanning newer and older reviews."""
    reviews = materialize(inputs.gold(spark, data_dir, _DATED_AND_LABELLED))
    return trends.with_rolling_sentiment(reviews).drop("sentiment_label")


def reviewer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's reviews from oldest to newest."""
    columns = [
        "review_id",
        "customer_id",
        "product_id",
        "review_date",
        "sentiment_label",
    ]
    return trends.with_review_number(materialize(inputs.gold(spark, data_dir, columns)))


def gold_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write year-partitioned gold for analysts with text lengths, rank and rolling sentiment."""
    enriched = trends.with_analyst_features(materialize(inputs.gold(spark, data_dir)))
    path = inputs.Site.new(spark, "analysis").path("gold_with_features")
    with_year = enriched.withColumn("review_year", year("review_date"))
    layers.write_layer(with_year, path, partition_by="review_year", rebalance=False)
    return layers.read_layer(spark, path)


def latest_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest usable reviews per product. Text cleaning runs only on those rows."""
    columns = (
        "product_id",
        "recency",
        "review_id",
        "review_date",
        "sentiment_label",
        "clean_text",
    )
    usable_reviews = gold.filter_usable_reviews(
        to_silver(inputs.bronze(spark, data_dir), needed=columns)
    )
    return gold.to_gold(trends.get_latest_reviews(usable_reviews), columns)


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each product's sentiment, ratings, customers and votes."""
    columns = [name for name in GOLD_COLUMNS if name != "clean_text"]
    return trends.summarize_products(inputs.gold(spark, data_dir, columns))


def product_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each product's six latest reviews with its historical sentiment."""
    return trends.sentiment_shift(inputs.gold(spark, data_dir, _DATED_AND_LABELLED))


def category_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly label distribution of each product category."""
    reviews = inputs.gold(
        spark, data_dir, ["product_category", "review_date", "sentiment_label"]
    )
    return trends.monthly_sentiment(reviews, "product_category")


def purchase_flag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution by Vine and verified purchase flags to check for bias."""
    flag_cols = ["vine", "verified_purchase"]
    return trends.label_distribution(
        inputs.gold(spark, data_dir, [*flag_cols, "sentiment_label"]), *flag_cols
    )
