"""Extract and count terms (unigrams and space-separated bigrams) in review text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from starsift.functions import text
from starsift.functions.term_batches import FIGURES, count_batches


def with_tokens(reviews: DataFrame, text_col: str) -> DataFrame:
    """Add `tokens` and `bigrams` arrays, preserving order and duplicates."""
    tokenized = reviews.withColumn("tokens", text.tokens(col(text_col)))
    return tokenized.withColumn("bigrams", text.bigrams(col("tokens")))


def _element_at_offset(array_col: str, offset: int) -> Column:
    return get(array_col, col("place") + offset)


def occurrences(reviews: DataFrame, text_col: str) -> DataFrame:
    """Explode `text_col` into one row per `term` occurrence, keeping the other columns.

    Every review also gets exactly one row with a null term, so no review is dropped.
    """
    other_cols = reviews.drop(text_col).columns
    terms = array("word", text.bigram(col("word"), _element_at_offset("tokens", 1)))
    return (
        reviews.select(*other_cols, text.tokens(col(text_col)).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "word"))
        .select(
            *other_cols, explode_outer(when(isnotnull("word"), terms)).alias("term")
        )
    )


def count_terms(reviews: DataFrame, text_col: str) -> DataFrame:
    """Compute each term's total occurrences (`term_count`) and document frequency (`doc_count`).

    A review never spans Arrow batches, so both metrics are sums of per-batch counts, which are
    partially aggregated before a single shuffle.
    """
    return (
        reviews.select(text.normalize_for_tokenization(col(text_col)).alias("text"))
        .mapInArrow(count_batches, "term string, term_count bigint, doc_count bigint")
        .groupBy("term")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in FIGURES])
    )
