"""A prepared train/test split that can be reused across classifiers."""

from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from starsift.functions.labels import label_index
from starsift.functions.text import normalize_for_tokenization
from starsift.ml.features import MAX_TERMS, Vectorizer
from starsift.operators.keys import collect_at_most
from starsift.sources.tables import repartition_small_scan

_MAX_LABELS = 100


def _select_split(texts: DataFrame, split: str) -> DataFrame:
    return repartition_small_scan(texts.filter(col("split") == split))


@dataclass(frozen=True)
class Dataset:
    """Train and test splits as TF-IDF vectors, with a vocabulary fitted on the training split only.

    `texts` holds each review's `text`, `sentiment_label` and `split`; vectors are computed from it
    lazily. `label_rows` is the training row count per label. `fingerprint` is a digest of all model
    inputs: texts, labels, split and `max_terms`. `settings` holds the parameters used to build the
    dataset, for runs to log. `saved_models` lists the directories of models with this fingerprint;
    their artifacts are loaded instead of being recomputed.
    """

    texts: DataFrame
    max_terms: int
    label_rows: dict[str, int]
    n_test: int
    fingerprint: str
    settings: dict[str, Any] = field(default_factory=dict)
    saved_models: tuple[str, ...] = ()

    @classmethod
    def prepare(
        cls, reviews: DataFrame, text_col: str, max_terms: int = MAX_TERMS
    ) -> "Dataset":
        """Count and fingerprint reviews with text, `sentiment_label` and `split` columns.

        `reviews` is scanned several times, so it should be read directly from a materialized table.
        """
        texts = reviews.select(col(text_col).alias("text"), "sentiment_label", "split")
        split_counts = [count_if(col("split") == split) for split in ("train", "test")]
        digest = F.sum(xxhash64(*texts.columns).cast("decimal(38, 0)"))
        label_stats = texts.groupBy("sentiment_label").agg(*split_counts, digest)
        counts = collect_at_most(label_stats, _MAX_LABELS, "labels")
        if any(label is None for label, *_ in counts):
            raise ValueError("Every review needs a sentiment_label")
        label_rows = {
            label: n_train for label, n_train, *_ in sorted(counts) if n_train
        }

        n_test = sum(n_test for _, _, n_test, _ in counts)
        fingerprint = f"{sum(int(digest) for *_, digest in counts)}:{max_terms}"
        return cls(
            texts, max_terms, label_rows, n_test, fingerprint, {"max_terms": max_terms}
        )

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """The vectorizer from a saved model, or else fitted lazily on the training split."""
        if self.saved_models:
            return Vectorizer.load(self.spark, self.saved_models[0])
        return Vectorizer.fit(
            _select_split(self.texts, "train"), "text", self.max_terms, self.n_train
        )

    @cached_property
    def train(self) -> DataFrame:
        """The training split, with `label` (an index into `labels`) and `features` columns."""
        vectors = self.vectorizer.transform(_select_split(self.texts, "train"), "text")
        return vectors.select(self._label, "features")

    @property
    def train_texts(self) -> DataFrame:
        """The training split before vectorization: `label` and `text` normalized for tokenizing."""
        text = normalize_for_tokenization(col("text")).alias("text")
        return _select_split(self.texts, "train").select(self._label, text)

    @cached_property
    def test(self) -> DataFrame:
        """The test split, with `sentiment_label` and `features` columns."""
        vectors = self.vectorizer.transform(_select_split(self.texts, "test"), "text")
        return vectors.select("sentiment_label", "features")

    @property
    def _label(self) -> Column:
        return label_index(col("sentiment_label"), self.labels).alias("label")

    @property
    def spark(self) -> SparkSession:
        return self.texts.sparkSession

    @property
    def labels(self) -> list[str]:
        """The labels in the training split, in alphabetical order."""
        return list(self.label_rows)

    @property
    def n_train(self) -> int:
        return sum(self.label_rows.values())
