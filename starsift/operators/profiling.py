"""Data profiling reports for raw files and the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    sha2,
    size,
    split,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.types import IntegerType

from starsift.functions import parsing, rules
from starsift.functions.text import is_blank
from starsift.operators.columns import absent_columns, union_by_name
from starsift.operators.silver import cast_to_silver_types, to_narrow_silver
from starsift.schemas import RAW_COLUMNS, RAW_SCHEMA


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _null_counts_by_column(df: DataFrame) -> Column:
    counts = [count_if(df[f"`{name}`"].isNull()) for name in df.columns]
    return map_from_arrays(lit(df.columns), array(*counts))


def _date_range() -> list[Column]:
    return [
        F.min("review_date").alias("min_review_date"),
        F.max("review_date").alias("max_review_date"),
    ]


def _count_keys(bronze: DataFrame, *group_cols: str) -> DataFrame:
    """Union review and product id counts. Null counts toward duplicates but not distinct ids."""
    id_counts = bronze.groupBy(*group_cols, "review_id").count()
    review_counts = id_counts.groupBy(*group_cols).agg(
        count("review_id").alias("distinct_reviews"),
        count_if(col("count") > 1).alias("duplicate_reviews"),
    )
    product_counts = bronze.groupBy(*group_cols).agg(
        count_distinct("product_id").alias("distinct_products")
    )
    return union_by_name(review_counts, product_counts)


def _combine_aggregates(df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge unioned aggregates, each populating different columns, into one row per group."""
    agg_exprs = [
        first(name, True).alias(name) for name in df.columns if name not in group_cols
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs)


def profile(bronze: DataFrame) -> DataFrame:
    """Return a one-row profile: size, missing columns, key counts, date range and `null_counts`.

    Tolerates schema drift: a metric is null if its source column is missing.
    """
    placeholders = {
        name: lit(None).cast(RAW_SCHEMA[name].dataType)
        for name in absent_columns(bronze, ["review_id", "product_id", "review_date"])
    }
    padded_df = bronze.withColumns(placeholders)
    null_count_map = _null_counts_by_column(bronze).alias("null_counts")
    table_stats = padded_df.agg(
        count("*").alias("row_count"), null_count_map, *_date_range()
    )

    def metric_if_present(column: str, metric: str) -> Column:
        return when(lit(column not in placeholders), col(metric)).alias(metric)

    return _combine_aggregates(
        union_by_name(table_stats, _count_keys(padded_df))
    ).select(
        "row_count",
        lit(len(bronze.columns)).alias("column_count"),
        lit(len(absent_columns(bronze))).alias("missing_columns"),
        metric_if_present("review_id", "distinct_reviews"),
        metric_if_present("product_id", "distinct_products"),
        metric_if_present("review_id", "duplicate_reviews"),
        "min_review_date",
        "max_review_date",
        "null_counts",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Compute the null count and null ratio of every column in a single scan."""
    totals = df.agg(
        count("*").alias("row_count"), _null_counts_by_column(df).alias("nulls")
    )
    per_column = totals.select(
        explode("nulls").alias("column_name", "null_count"), "row_count"
    )
    return per_column.withColumn("null_ratio", try_divide("null_count", "row_count"))


def find_duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Return each duplicated review id with its number of rows, distinct versions and loads.

    Versions are compared by the SHA-256 hash of their raw columns to avoid shuffling text.
    """
    row_hash = unhex(sha2(to_json(struct(*RAW_COLUMNS)), 256))
    attributes = posexplode(array(row_hash, col("source_file").cast("binary")))
    is_row_hash = col("trait") == 0
    return (
        bronze.select("review_id", attributes.alias("trait", "value"))
        .groupBy("review_id", "trait", "value")
        .count()
        .groupBy("review_id")
        .agg(
            F.sum(when(is_row_hash, col("count"))).alias("copies"),
            count_if(is_row_hash).alias("versions"),
            count_if(~is_row_hash & isnotnull("value")).alias("loads"),
        )
        .filter(col("copies") > 1)
    )


def profile_loads(bronze: DataFrame) -> DataFrame:
    """Profile each load, including the number of reviews first seen in it."""
    load_stats = bronze.groupBy("source_file").agg(
        count("*").alias("row_count"), *_date_range()
    )
    new_review_counts = (
        bronze.filter(isnotnull("review_id"))
        .groupBy("review_id")
        .agg(F.min(struct("ingestion_timestamp", "source_file")).alias("earliest"))
        .groupBy("earliest.source_file")
        .agg(count("*").alias("new_reviews"))
    )
    aggregates = union_by_name(
        load_stats, _count_keys(bronze, "source_file"), new_review_counts
    )
    return _combine_aggregates(aggregates, "source_file").select(
        "source_file",
        "row_count",
        "distinct_reviews",
        "distinct_products",
        "duplicate_reviews",
        coalesce("new_reviews", lit(0)).alias("new_reviews"),
        "min_review_date",
        "max_review_date",
    )


def compute_layer_funnel(bronze: DataFrame, group_col: str) -> DataFrame:
    """Count bronze, valid, silver and gold rows for each value of `group_col`."""
    bronze_counts = (
        cast_to_silver_types(bronze)
        .groupBy(group_col)
        .agg(
            count("*").alias("bronze_rows"),
            count_if(rules.is_valid()).alias("valid_rows"),
        )
    )
    silver = to_narrow_silver(bronze, [group_col])
    silver_counts = silver.groupBy(group_col).agg(
        count("*").alias("silver_rows"), count_if("is_usable").alias("gold_rows")
    )
    return (
        union_by_name(bronze_counts, silver_counts)
        .groupBy(group_col)
        .agg(
            *map(
                _sum_or_zero, ["bronze_rows", "valid_rows", "silver_rows", "gold_rows"]
            )
        )
        .withColumn("gold_ratio", col("gold_rows") / col("bronze_rows"))
    )


def _malformed_line_checks(cells: Column) -> dict[str, Column]:
    def is_unparseable(name: str, parse) -> Column:
        cell = get(cells, RAW_COLUMNS.index(name))
        return cell.isNotNull() & (cell != "") & parse(cell).isNull()

    int_cols = [field.name for field in RAW_SCHEMA if field.dataType == IntegerType()]
    return {
        "short_lines": size(cells) < len(RAW_COLUMNS),
        "long_lines": size(cells) > len(RAW_COLUMNS),
        "bad_number_lines": greatest(
            *[is_unparseable(c, parsing.parse_integer) for c in int_cols]
        ),
        "bad_date_lines": is_unparseable("review_date", parsing.parse_date),
    }


def audit_files(lines: DataFrame) -> DataFrame:
    """Report per-file errors that a permissive load hides: bad headers, field counts and values.

    A single aggregation counts errors on all lines, identifies the header and subtracts the
    header's own errors. This avoids sorting a file or moving it into a single task.
    """
    text = col("line_text")
    checks = _malformed_line_checks(col("cells"))
    check_results = struct(
        "line_no",
        "line_id",
        text.rlike(r"(?i)\A" + "\t".join(RAW_COLUMNS) + r"\z").alias("is_header"),
        *[check.cast("int").alias(name) for name, check in checks.items()],
    )
    header = F.min("line")
    return (
        lines.withColumn("cells", split(text, "\t"))
        .select("file_name", when(~is_blank(text), check_results).alias("line"))
        .groupBy("file_name")
        .agg(
            coalesce(header["is_header"], lit(False)).alias("header_ok"),
            greatest(count("line") - 1, lit(0)).alias("data_lines"),
            count_if(isnull("line")).alias("blank_lines"),
            *[
                coalesce(F.sum(f"line.{name}") - header[name], lit(0)).alias(name)
                for name in checks
            ],
        )
    )
