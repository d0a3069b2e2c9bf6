"""Fitted classifiers. Each includes its vocabulary, so a saved model can score plain text."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, arrow_udf, col, get, lit, posexplode

from starsift.ml.dataset import Dataset
from starsift.ml.features import Vectorizer, read_vocabulary
from starsift.ml.kernels import predict_labels
from starsift.sources import files
from starsift.sources.workspace import cached

_PREDICTION_TYPE = "struct<predicted_label: string, decision_score: double>"
_DESCRIPTION_FILE = "model.json"
_WEIGHTS_FILE = "weights.parquet"
_MLLIB_FOLDER = "classifier"


@dataclass(frozen=True, eq=False)
class SentimentModel(ABC):
    """A fitted classifier with its vectorizer, label names and training diagnostics."""

    vectorizer: Vectorizer
    labels: list[str]
    diagnostics: dict[str, Any] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add `predicted_label` and `decision_score` to a DataFrame with a `features` column."""

    @abstractmethod
    def _save_classifier(self, spark: SparkSession, path: str) -> None:
        """Save the classifier's parameters to the directory `path`."""

    def score(self, reviews: DataFrame, text_col: str) -> DataFrame:
        """Vectorize `text_col` and add predictions to a batch or streaming DataFrame."""
        return self.predict(self.vectorizer.transform(reviews, text_col)).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for `load_model`. Metadata is written last as a completion marker."""
        self.vectorizer.save(spark, path)
        self._save_classifier(spark, path)
        metadata = {
            "kind": type(self).__name__,
            "labels": self.labels,
            "diagnostics": self.diagnostics,
        }
        files.write_json(spark, files.join(path, _DESCRIPTION_FILE), metadata)


@dataclass(frozen=True, eq=False)
class LinearModel(SentimentModel):
    """A linear model with one coefficient vector and one intercept per label.

    Predicts the highest-scoring label, with ties resolving to the first. Texts with no
    in-vocabulary terms are scored by the intercepts alone. Naive Bayes also saves its
    `term_totals`, from which a model with any other smoothing value can be derived.
    """

    coefficients: np.ndarray
    intercepts: np.ndarray
    term_totals: np.ndarray | None = None

    def prediction(self, spark: SparkSession, features_col: str = "features") -> Column:
        """Return a (predicted_label, decision_score) struct column computed from `features_col`."""
        if not self.labels:
            return lit(None).cast(_PREDICTION_TYPE)
        broadcast_weights = spark.sparkContext.broadcast(
            (self.coefficients, self.intercepts)
        )
        label_names = pa.array(self.labels)

        @arrow_udf(_PREDICTION_TYPE)
        def classify(vectors: pa.Array) -> pa.Array:
            label_indices, scores = predict_labels(vectors, *broadcast_weights.value)
            return pa.StructArray.from_arrays(
                [label_names.take(label_indices), scores],
                ["predicted_label", "decision_score"],
            )

        return classify(features_col)

    def predict(self, features_df: DataFrame) -> DataFrame:
        predictions = features_df.withColumn(
            "_prediction", self.prediction(features_df.sparkSession)
        )
        return predictions.select(*features_df.columns, "_prediction.*")

    def _save_classifier(self, spark: SparkSession, path: str) -> None:
        weights = {
            "sentiment_label": pa.array(self.labels, pa.string()),
            "intercept": pa.array(self.intercepts, pa.float64()),
            "coefficients": pa.array(list(self.coefficients), pa.list_(pa.float64())),
        }
        if self.term_totals is not None:
            weights["term_totals"] = pa.array(
                list(self.term_totals), pa.list_(pa.float64())
            )
        files.write_small_table(
            spark, files.join(path, _WEIGHTS_FILE), pa.table(weights)
        )


@dataclass(frozen=True, eq=False)
class MllibModel(SentimentModel):
    """A wrapper for any fitted `pyspark.ml` classifier that uses the default column names."""

    classifier: PipelineModel

    @classmethod
    def fit(cls, estimator: Estimator, data: Dataset) -> "MllibModel":
        """Fit `estimator` on the training split of `data`."""
        with cached(data.train) as train_df:
            return cls(
                data.vectorizer, data.labels, Pipeline(stages=[estimator]).fit(train_df)
            )

    def predict(self, features_df: DataFrame) -> DataFrame:
        predictions = self.classifier.transform(features_df)
        has_scores = "rawPrediction" in predictions.columns
        score = (
            array_max(vector_to_array(col("rawPrediction")))
            if has_scores
            else lit(None)
        )
        return predictions.select(
            *features_df.columns,
            get(lit(self.labels), col("prediction").cast("int")).alias(
                "predicted_label"
            ),
            score.cast("double").alias("decision_score"),
        )

    def _save_classifier(self, spark: SparkSession, path: str) -> None:
        self.classifier.write().overwrite().save(files.join(path, _MLLIB_FOLDER))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Check if the directory `path` contains a fully saved model."""
    return files.exists(spark, files.join(path, _DESCRIPTION_FILE))


def load_model(spark: SparkSession, path: str) -> SentimentModel:
    """Load a model from the directory `path`."""
    metadata = files.read_json(spark, files.join(path, _DESCRIPTION_FILE))
    if metadata is None:
        raise FileNotFoundError(f"No complete model at {path}")
    vectorizer = Vectorizer.load(spark, path)
    if metadata.pop("kind") == MllibModel.__name__:
        classifier = PipelineModel.load(files.join(path, _MLLIB_FOLDER))
        return MllibModel(vectorizer, classifier=classifier, **metadata)
    weights = files.read_small_table(spark, files.join(path, _WEIGHTS_FILE))
    return LinearModel(
        vectorizer,
        coefficients=np.array(list(weights["coefficients"].to_numpy())),
        intercepts=weights["intercept"].to_numpy(),
        **metadata,
    )


def load_term_totals(spark: SparkSession, path: str) -> np.ndarray | None:
    """Load `term_totals` from the model directory `path`, or return None if none were saved."""
    weights_path = files.join(path, _WEIGHTS_FILE)
    if files.exists(spark, weights_path):
        weights = files.read_small_table(spark, weights_path)
        if "term_totals" in weights.column_names:
            return np.array(list(weights["term_totals"].to_numpy()))
    return None


def read_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved `LinearModel`'s coefficients and intercepts as one row per label and term."""
    weights = spark.read.parquet(files.join(path, _WEIGHTS_FILE)).select(
        "sentiment_label",
        "intercept",
        posexplode("coefficients").alias("index", "coefficient"),
    )
    weights_with_terms = weights.join(
        read_vocabulary(spark, path), col("index") + 1 == col("term_rank")
    )
    return weights_with_terms.select(
        "sentiment_label", "term", "coefficient", "intercept"
    )
