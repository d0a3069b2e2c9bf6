"""Schemas for the review tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# Columns of a raw review file, in file order.
RAW_SCHEMA = StructType(
    _fields(
        marketplace=StringType(),
        customer_id=StringType(),
        review_id=StringType(),
        product_id=StringType(),
        product_parent=StringType(),
        product_title=StringType(),
        product_category=StringType(),
        star_rating=IntegerType(),
        helpful_votes=IntegerType(),
        total_votes=IntegerType(),
        vine=StringType(),
        verified_purchase=StringType(),
        review_headline=StringType(),
        review_body=StringType(),
        review_date=DateType(),
    )
)
BRONZE_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + _fields(ingestion_timestamp=TimestampType(), source_file=StringType())
)
FEED_SCHEMA = StructType(
    _fields(delivery_id=LongType(), arrived_at=TimestampType()) + RAW_SCHEMA.fields
)
PREDICTION_LOG_SCHEMA = StructType(
    _fields(
        prediction_id=LongType(),
        model_name=StringType(),
        review_id=StringType(),
        served_label=StringType(),
        scored_at=TimestampType(),
    )
)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)

# Reviews with a missing value in any of these columns are excluded from silver.
REQUIRED_COLUMNS = (
    "review_id",
    "product_id",
    "customer_id",
    "star_rating",
    "review_date",
    "review_body",
)

# Columns of the gold layer, in storage order.
GOLD_COLUMNS = (
    "review_id",
    "product_id",
    "customer_id",
    "clean_text",
    "sentiment_label",
    "star_rating",
    "review_date",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
)
