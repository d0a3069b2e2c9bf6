"""Queries that sample and split the labelled reviews and extract text features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.ml.features import Vectorizer, read_vocabulary
from starsift.operators import sampling, sketches
from starsift.operators.gold import with_clean_text
from starsift.operators.terms import with_tokens
from starsift.plans import inputs
from starsift.plans.inputs import TEXT_COL
from starsift.sources.tables import repartition_small_scan
from starsift.sources.workspace import create_output_folder

_VOCABULARY_SIZES = [1_000, 10_000, 50_000]


def _fit_vectorizer(reviews: DataFrame) -> Vectorizer:
    return Vectorizer.fit(reviews.filter(col("split") == "train"), TEXT_COL)


def _fit_and_save_vectorizer(spark: SparkSession, data_dir: str) -> str:
    path = create_output_folder(spark, "vectorizer")
    _fit_vectorizer(inputs.load_split_reviews(spark, data_dir)).save(spark, path)
    return path


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 40% random sample of the labelled reviews."""
    return sampling.sample(inputs.labelled(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 20% of the labelled reviews as the test set."""
    return sampling.exact_split(inputs.labelled(spark, data_dir).drop(TEXT_COL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each label so that rare labels are represented in the test set."""
    reviews = inputs.labelled(spark, data_dir).drop(TEXT_COL)
    return sampling.exact_split(reviews, stratify_by="sentiment_label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights to offset class imbalance in training."""
    return sampling.compute_class_weights(inputs.labelled(spark, data_dir))


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and bigrams used as model input for each labelled review."""
    reviews = repartition_small_scan(inputs.labelled(spark, data_dir))
    return with_tokens(reviews, TEXT_COL).select("review_id", "tokens", "bigrams")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 50,000-term vocabulary and its inverse document frequencies on the training set."""
    return read_vocabulary(spark, _fit_and_save_vectorizer(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for both splits with a vectorizer fitted on the training set."""
    reviews = inputs.load_split_reviews(spark, data_dir).drop("sentiment_label")
    weights = _fit_vectorizer(reviews).term_weights(reviews, TEXT_COL)
    return weights.select("review_id", "term", "split", "weight")


def saved_vectorizer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the fitted vectorizer, then compute TF-IDF weights per feed delivery."""
    vectorizer = Vectorizer.load(spark, _fit_and_save_vectorizer(spark, data_dir))
    bodies = (
        inputs.feed(spark, data_dir)
        .select("delivery_id", "review_body")
        .dropna()
        .distinct()
    )
    texts = with_clean_text(bodies).select("delivery_id", "clean_text")
    return vectorizer.term_weights(texts, "clean_text")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure term coverage at three vocabulary sizes to evaluate the 50,000-term limit."""
    reviews = inputs.load_split_reviews(spark, data_dir)
    return _fit_vectorizer(reviews).coverage(
        reviews, TEXT_COL, "split", _VOCABULARY_SIZES
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the vocabulary by finding terms with a frequency of roughly 0.1% or more."""
    return sketches.estimate_frequent_terms(
        repartition_small_scan(inputs.labelled(spark, data_dir)), TEXT_COL
    )


def approx_term_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens and bigrams to help size the vocabulary."""
    return sketches.estimate_term_cardinality(
        repartition_small_scan(inputs.labelled(spark, data_dir)), TEXT_COL
    )
