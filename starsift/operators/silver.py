"""Bronze-to-silver transformations: cast types, validate reviews and deduplicate by review id."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from starsift.functions import parsing, rules
from starsift.operators.columns import lowercase_columns, require_columns
from starsift.operators.keys import BROADCAST_ROWS, all_but_first_per_key, first_per_key
from starsift.schemas import REQUIRED_COLUMNS
from starsift.sources.workspace import materialize

# Sorting by these columns orders deliveries from earliest to latest.
ARRIVAL_ORDER = ("arrived_at", "delivery_id")

# Maps each column to its silver type and the parser used for string input.
_CONVERSIONS = {
    "star_rating": ("float", parsing.parse_decimal),
    "helpful_votes": ("int", parsing.parse_whole_part),
    "total_votes": ("int", parsing.parse_whole_part),
    "vine": ("boolean", parsing.parse_flag),
    "verified_purchase": ("boolean", parsing.parse_flag),
    "review_date": ("date", parsing.parse_iso_date),
    "ingestion_timestamp": ("timestamp", parsing.parse_timestamp),
}
_FIRST_TIE_BREAKERS = ("customer_id", "product_id", "star_rating", "review_body")


def _silver_cast_expressions(df: DataFrame) -> dict[str, Column]:
    dtypes = dict(df.dtypes)
    return {
        name: (
            parse(col(name))
            if dtypes[name] == "string"
            else col(name).try_cast(silver_type)
        )
        for name, (silver_type, parse) in _CONVERSIONS.items()
        if dtypes.get(name, silver_type) != silver_type
    }


def _tie_breakers(columns: Sequence[str]) -> list[str]:
    return [
        *_FIRST_TIE_BREAKERS,
        *(name for name in columns if name not in REQUIRED_COLUMNS),
    ]


def cast_to_silver_types(df: DataFrame) -> DataFrame:
    """Lowercase the column names and cast existing columns to their silver types.

    Accepts both typed and all-string input. Unparseable values become null.
    """
    df = lowercase_columns(df)
    return df.withColumns(_silver_cast_expressions(df))


def filter_valid_reviews(df: DataFrame) -> DataFrame:
    """Keep rows that have all required fields and a rating from 1 to 5."""
    return require_columns(df).filter(rules.is_valid())


def deduplicate(reviews: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """Deterministically keep one row per review id.

    Keeps the row with the latest review date. Ties are broken by ascending customer, product,
    rating and body, then by the remaining columns in schema order.

    Callers that use only some optional columns can list them in `needed`. Tie-breakers after the
    last of those cannot affect the result, so they are pruned from the scan and the shuffle.
    """
    tie_breakers = _tie_breakers(reviews.columns)
    unused_cols = []
    while needed is not None and tie_breakers[-1] not in (*REQUIRED_COLUMNS, *needed):
        unused_cols.append(tie_breakers.pop())
    order = [desc("review_date"), *tie_breakers]
    return first_per_key(reviews.drop(*unused_cols), ["review_id"], order)


def to_silver(bronze: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """Cast and validate before deduplicating, so an invalid row never replaces a valid one."""
    return deduplicate(filter_valid_reviews(cast_to_silver_types(bronze)), needed)


def to_narrow_silver(bronze: DataFrame, needed: Collection[str]) -> DataFrame:
    """Return `to_silver`'s required and `needed` columns, with `is_usable` instead of the body.

    The review body matters only when duplicates tie on all preceding sort columns and differ in
    the output columns. Bodies are shuffled only for those reviews.
    """
    valid_df = filter_valid_reviews(cast_to_silver_types(bronze))
    *tie_breakers, _ = _FIRST_TIE_BREAKERS
    key_cols = ["review_id", "review_date", *tie_breakers]
    optional_cols = [
        name
        for name in valid_df.columns
        if name in needed and name not in REQUIRED_COLUMNS
    ]
    payload = struct(rules.has_usable_text().alias("is_usable"), *optional_cols).alias(
        "shown"
    )
    versions = (
        valid_df.select(*key_cols, payload)
        .groupBy(key_cols)
        .agg(
            F.min("shown").alias("shown"),
            (F.min("shown") != F.max("shown")).alias("is_tied"),
        )
    )
    latest_df = materialize(
        first_per_key(versions, ["review_id"], [desc("review_date"), *tie_breakers])
    )

    deduped_df = latest_df.filter("NOT is_tied").drop("is_tied")
    tied_ids = latest_df.filter("is_tied").select("review_id")
    if tie_count := tied_ids.count():
        tied_ids = broadcast(tied_ids) if tie_count <= BROADCAST_ROWS else tied_ids
        tied_reviews = valid_df.join(tied_ids, "review_id", "left_semi")
        deduped_df = deduped_df.union(
            deduplicate(tied_reviews, needed).select(*key_cols, payload)
        )
    return deduped_df.select(*key_cols, "shown.*")


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the full bronze rows that `to_silver` drops, with `reason` and `missing_fields`.

    Validation runs after casting, so unparseable values count as missing. Raw values are returned.
    """
    bronze = lowercase_columns(bronze)
    cast_exprs = _silver_cast_expressions(bronze)
    typed_df = bronze.withColumns({**cast_exprs, "_raw": struct(*cast_exprs)})
    # Raw values are the final tie-breaker, for rows that become identical after casting.
    order = [desc("review_date"), *_tie_breakers(bronze.columns), "_raw"]
    duplicates = all_but_first_per_key(
        filter_valid_reviews(typed_df), "review_id", order
    )
    return (
        typed_df.filter(~rules.is_valid())
        .union(duplicates)
        .withColumn("reason", coalesce(rules.rejection_reason(), lit("duplicate")))
        .withColumn("missing_fields", rules.missing_fields())
        .withColumns({name: col("_raw")[name] for name in cast_exprs})
        .drop("_raw")
    )


def retention_metrics(bronze_count: Column, silver_count: Column) -> dict[str, Column]:
    """Build bronze-to-silver row retention metrics. Removed duplicates count as invalid rows."""
    return {
        "bronze_rows": bronze_count,
        "silver_rows": silver_count,
        "invalid_rows": bronze_count - silver_count,
        "retention_ratio": bround(try_divide(silver_count, bronze_count), 4),
    }


def compute_retention(bronze: DataFrame) -> DataFrame:
    """Compute one row of `retention_metrics`, shuffling review ids instead of full rows."""
    valid_id = when(rules.is_valid(), col("review_id"))
    metrics = retention_metrics(count("*"), count_distinct(valid_id))
    return cast_to_silver_types(bronze).agg(
        *[value.alias(name) for name, value in metrics.items()]
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each review id, cast to silver types."""
    order = [desc(name) for name in ARRIVAL_ORDER]
    return first_per_key(
        filter_valid_reviews(cast_to_silver_types(feed)), ["review_id"], order
    )


def with_feed_lineage(deliveries: DataFrame, source: str = "feed") -> DataFrame:
    """Add lineage columns to deliveries, using the arrival time as the ingestion timestamp."""
    lineage = {"ingestion_timestamp": col("arrived_at"), "source_file": lit(source)}
    return deliveries.withColumns(lineage)
