"""Approximate aggregations using small, mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starsift.operators.terms import occurrences

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Sketches are merged in two stages, so no single task receives one from every input partition.
_MERGE_TASKS = 256
_COUNTED_IDS = {
    "reviews": "review_id",
    "products": "product_id",
    "customers": "customer_id",
}


def _merge_task_id() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_TASKS))


def _distinct_sketch(name: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _HLL_LG_CONFIG_K)


def _summary_merge_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in _COUNTED_IDS],
    ]


def summarize_loads(bronze: DataFrame) -> DataFrame:
    """Compute each load's row count and HLL sketches of its review, product and customer ids."""
    return (
        bronze.withColumn("merge_task", _merge_task_id())
        .groupBy("source_file", "merge_task")
        .agg(
            count("*").alias("row_count"),
            *[
                _distinct_sketch(column).alias(name)
                for name, column in _COUNTED_IDS.items()
            ],
        )
        .groupBy("source_file")
        .agg(*_summary_merge_aggregates())
    )


def estimate_distinct_ids(summaries: DataFrame) -> DataFrame:
    """Estimate distinct id counts per load, plus a grand total row with a null `source_file`.

    `summaries` may combine the output of any number of `summarize_loads` calls.
    """
    per_load = summaries.groupBy("source_file").agg(*_summary_merge_aggregates())
    overall = summaries.agg(*_summary_merge_aggregates())
    return per_load.unionByName(overall, allowMissingColumns=True).select(
        "source_file",
        "row_count",
        *[hll_sketch_estimate(name).alias(f"approx_{name}") for name in _COUNTED_IDS],
    )


def _explode_terms(reviews: DataFrame, text_col: str) -> DataFrame:
    terms = occurrences(reviews.select(text_col), text_col).dropna()
    return terms.withColumn("merge_task", _merge_task_id())


def estimate_term_cardinality(reviews: DataFrame, text_col: str) -> DataFrame:
    """Compute exact occurrence counts and approximate distinct counts for unigrams and bigrams."""
    term_kind = when(col("term").contains(" "), "bigram").otherwise("unigram")
    return (
        _explode_terms(reviews, text_col)
        .groupBy(term_kind.alias("term_kind"), "merge_task")
        .agg(count("*").alias("occurrences"), _distinct_sketch("term").alias("sketch"))
        .groupBy("term_kind")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms"),
        )
    )


def estimate_frequent_terms(
    reviews: DataFrame, text_col: str, k: int = 1_000
) -> DataFrame:
    """Find terms with a relative frequency of at least 1 / `k`, using a frequent-items sketch.

    Returns every such term, and none below half that threshold. A sketch with m counters has an
    error of at most 3.5 / m of all occurrences. With 14 * `k` counters that is a quarter of the
    threshold, so filtering at three quarters of the threshold satisfies both guarantees.
    """
    num_counters = 14 * k
    top_terms_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * k})"
    )
    return (
        _explode_terms(reviews, text_col)
        .groupBy("merge_task")
        .agg(
            count("*").alias("occurrences"),
            expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
        )
        # Combining zero sketches fails. Group by a constant so that empty input yields no groups.
        .groupBy(lit("all"))
        .agg(
            F.sum("occurrences").alias("total_occurrences"),
            expr(top_terms_sql).alias("top"),
        )
        .select(inline("top").alias("term", "approx_count"), "total_occurrences")
        .filter(col("approx_count") >= 0.75 * col("total_occurrences") / k)
    )
