"""TF-IDF features over unigrams and bigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    unwrap_udt,
)

from starsift.functions import text
from starsift.ml.kernels import tfidf_vectors
from starsift.operators.terms import count_terms, occurrences
from starsift.sources import files
from starsift.sources.workspace import cached

MAX_TERMS = 50_000
# The vocabulary is broadcast to every executor, so cap both its term count and its size in bytes.
_TERM_LIMIT = 2_000_000
_BYTE_LIMIT = 256 * 2**20
_VOCABULARY_FILE = "vocabulary.parquet"


def _select_top_terms(term_counts: DataFrame, max_terms: int) -> pa.Table:
    """Return the `max_terms` most frequent terms, breaking ties by term.

    A plain top-k would fetch k terms from every partition. To avoid that, find the minimum
    qualifying count from a histogram of the counts and filter on it first.
    """
    with cached(term_counts):
        histogram = (
            term_counts.groupBy("term_count").count().orderBy(desc("term_count"))
        )
        min_count, cumulative_terms = 0, 0
        for min_count, num_terms in histogram.take(max_terms):
            cumulative_terms += num_terms
            if cumulative_terms >= max_terms:
                break
        candidates = term_counts.filter(col("term_count") >= min_count)
        return candidates.orderBy(desc("term_count"), "term").limit(max_terms).toArrow()


def explode_sparse_vector(vector: Column | str) -> Column:
    """Explode a sparse vector into one (term_index, weight) row per stored entry."""
    vector_struct = unwrap_udt(vector)
    return inline(arrays_zip(vector_struct["indices"], vector_struct["values"])).alias(
        "term_index", "weight"
    )


@dataclass(frozen=True)
class Vectorizer:
    """A fitted TF-IDF vectorizer.

    `vocabulary` has the columns term, term_rank, term_count, doc_count and idf, sorted by rank.
    """

    vocabulary: pa.Table

    def __post_init__(self):
        if self.vocabulary.nbytes > _BYTE_LIMIT:
            raise ValueError(
                "The vocabulary is too large to copy to executors; lower max_terms"
            )

    def __len__(self) -> int:
        return len(self.vocabulary)

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        text_col: str,
        max_terms: int = MAX_TERMS,
        review_count: int | None = None,
    ) -> "Vectorizer":
        """Keep the `max_terms` most frequent terms, with idf = ln((1 + N) / (1 + doc_count)) + 1.

        N counts all reviews, even those without terms; pass it as `review_count` if it is known.
        """
        if not 0 < max_terms <= _TERM_LIMIT:
            raise ValueError(
                f"max_terms must lie from 1 to {_TERM_LIMIT:,}, not at {max_terms:,}"
            )
        if review_count is None:
            review_count = reviews.count()
        top_terms = _select_top_terms(count_terms(reviews, text_col), max_terms)
        ranks = np.arange(1, len(top_terms) + 1, dtype=np.int32)
        idf = np.log((1 + review_count) / (1 + top_terms["doc_count"].to_numpy())) + 1
        return cls(
            top_terms.add_column(1, "term_rank", [ranks]).append_column("idf", [idf])
        )

    @property
    def idf(self) -> np.ndarray:
        return self.vocabulary["idf"].to_numpy()

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the terms and their IDF weights to the executors."""
        return spark.sparkContext.broadcast(
            (self.vocabulary["term"].combine_chunks(), self.idf)
        )

    def transform(
        self, reviews: DataFrame, text_col: str, out_col: str = "features"
    ) -> DataFrame:
        """Add an L2-normalized TF-IDF vector column. Requires no shuffle and supports streaming."""
        broadcast_vocabulary = self.share(reviews.sparkSession)

        @arrow_udf(VectorUDT())
        def tfidf(texts: pa.Array) -> pa.Array:
            return tfidf_vectors(texts, *broadcast_vocabulary.value)

        return reviews.withColumn(
            out_col, tfidf(text.normalize_for_tokenization(col(text_col)))
        )

    def term_weights(self, reviews: DataFrame, text_col: str) -> DataFrame:
        """Return one row per TF-IDF vector entry, replacing `text_col` with `term` and `weight`."""
        passthrough_cols = reviews.drop(text_col).columns
        entries = self.transform(reviews, text_col).select(
            *passthrough_cols, explode_sparse_vector("features")
        )
        ranked_terms = self._ranked_terms(reviews.sparkSession)
        entries_with_terms = entries.join(
            ranked_terms, col("term_index") + 1 == col("term_rank")
        )
        return entries_with_terms.select(*passthrough_cols, "term", "weight")

    def coverage(
        self, reviews: DataFrame, text_col: str, group_col: str, sizes: list[int]
    ) -> DataFrame:
        """Compute the in-vocabulary fraction of term occurrences by vocabulary size and group."""
        terms = occurrences(reviews.select("review_id", group_col, text_col), text_col)
        in_vocabulary_counts = [
            struct(
                lit(size).alias("size"), count_if(col("term_rank") <= size).alias("n")
            )
            for size in sizes
        ]
        return (
            terms.join(self._ranked_terms(reviews.sparkSession), "term", "left")
            .groupBy("review_id", group_col)
            .agg(
                count("term").alias("terms"),
                array(*in_vocabulary_counts).alias("per_size"),
            )
            .select(group_col, "terms", inline("per_size").alias("max_terms", "known"))
            .groupBy("max_terms", group_col)
            .agg(
                count("*").alias("reviews"),
                F.sum("terms").alias("term_occurrences"),
                F.sum("known").alias("known_occurrences"),
                try_divide(F.sum("known"), F.sum("terms")).alias("coverage"),
                count_if(col("known") == 0).alias("blank_vectors"),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary to the directory `path`."""
        files.write_small_table(
            spark, files.join(path, _VOCABULARY_FILE), self.vocabulary
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        """Load a vectorizer from the directory `path`."""
        return cls(files.read_small_table(spark, files.join(path, _VOCABULARY_FILE)))

    def _ranked_terms(self, spark: SparkSession) -> DataFrame:
        return broadcast(
            spark.createDataFrame(self.vocabulary.select(["term", "term_rank"]))
        )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read the vocabulary of a saved vectorizer or model as a DataFrame."""
    return spark.read.parquet(files.join(path, _VOCABULARY_FILE))
