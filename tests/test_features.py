from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from starsift.functions import term_batches
from starsift.ml.dataset import Dataset
from starsift.ml.features import Vectorizer
from starsift.operators.terms import count_terms, occurrences
from tests import dense
from tests.support import create_df, collect_sorted


def texts(spark, *values):
    return create_df(spark, "id int, text string", enumerate(values))


def test_tfidf_weights_match_known_values(spark):
    reviews = texts(spark, "good good buy", "not good", "bad buy")
    weights = (
        Vectorizer.fit(reviews, "text").term_weights(reviews, "text").filter("id = 0")
    )
    assert dict(collect_sorted(weights, "term", "weight")) == pytest.approx(
        {
            "good": 0.687703,
            "buy": 0.343851,
            "good good": 0.452123,
            "good buy": 0.452123,
        },
        abs=1e-6,
    )


def test_term_counts_match_brute_force(spark):
    edge_cases = [
        "go go go",
        "go on, a go ON",
        "on",
        "",
        "?",
        "été go été",
        "go go go",
        "zz go",
    ]
    doc_terms = [dense.extract_terms(text) for text in edge_cases]
    term_freq = Counter(term for terms in doc_terms for term in terms)
    doc_freq = Counter(term for terms in doc_terms for term in set(terms))
    reviews = texts(spark, *edge_cases, None)

    expected = sorted(
        (term, count, doc_freq[term]) for term, count in term_freq.items()
    )
    assert collect_sorted(count_terms(reviews, "text")) == expected
    actual = Counter(row.term for row in occurrences(reviews, "text").collect())
    assert actual == {**term_freq, None: len(edge_cases) + 1}


@pytest.mark.parametrize("held_bytes", [1, 2**14, 2**30])
def test_batch_tokenization_matches_token_regex(
    spark, configure, monkeypatch, held_bytes
):
    monkeypatch.setattr(term_batches, "_HELD_BYTES", held_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    code_points = [*range(0x400), 0x2003, 0x212A, 0x4E2D, 0xFFFD, 0x1D41A, 0x1F600]
    valid_df = texts(
        spark, *[f"Ab{c}cD {c} {c}{c} x{c} ab" for c in map(chr, code_points)]
    )
    # Synthetic row containing invalid UTF-8.
    invalid_df = spark.sql("SELECT -1 AS id, CAST(X'6162806364' AS string) AS text")
    reviews = valid_df.union(invalid_df).coalesce(1)
    regex_terms = occurrences(reviews, "text").dropna().groupBy("term")
    expected = regex_terms.agg(F.count("*"), count_distinct("id"))
    assert collect_sorted(count_terms(reviews, "text")) == collect_sorted(expected)


def test_bigrams_do_not_span_reviews(spark):
    vectorizer = Vectorizer.fit(texts(spark, "not good"), "text")
    weights = vectorizer.term_weights(
        texts(spark, "not", "", "good").coalesce(1), "text"
    )
    assert collect_sorted(weights) == [(0, "not", 1.0), (2, "good", 1.0)]


def test_ties_at_max_terms_are_broken_by_code_point(spark):
    reviews = texts(
        spark, "top", "top", "zz", "éé", "𝐚𝐚", "ｗｗ", "aa", "", None
    ).repartition(4)
    vocabulary = Vectorizer.fit(reviews, "text", max_terms=5).vocabulary
    assert vocabulary["term"].to_pylist() == ["top", "aa", "zz", "éé", "ｗｗ"]
    assert vocabulary["idf"][0].as_py() == pytest.approx(np.log(10 / 3) + 1)


def test_out_of_vocabulary_terms_do_not_affect_vector_norm(spark):
    vectorizer = Vectorizer.fit(texts(spark, "good", "good", "bad"), "text")
    vectors = vectorizer.transform(
        texts(spark, "GOOD and new", "all new", "", None), "text"
    )
    assert [row.features.toArray().tolist() for row in vectors.collect()] == [
        [1, 0]
    ] + [[0, 0]] * 3


def test_vectors_match_dense_reference_across_arrow_batches(
    labelled, dataset, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    train_df = labelled.filter("split = 'train'")
    rows = dataset.vectorizer.transform(train_df, "review_text").collect()
    terms = dataset.vectorizer.vocabulary["term"].to_pylist()
    assert set(terms) == {
        term for row in rows for term in dense.extract_terms(row.review_text)
    }
    expected = dense.tfidf([row.review_text for row in rows], terms)
    np.testing.assert_allclose([row.features.toArray() for row in rows], expected)


def test_long_text_is_not_truncated(spark):
    reviews = texts(spark, "filler " * 50_000 + "finale")
    weights = Vectorizer.fit(reviews, "text").term_weights(reviews, "text")
    assert ("filler finale",) in collect_sorted(weights, "term")


def test_vectorizer_save_load_round_trip(spark, dataset, tmp_path):
    dataset.vectorizer.save(spark, str(tmp_path))
    assert Vectorizer.load(spark, str(tmp_path)) == dataset.vectorizer


def test_rejects_max_terms_above_limit(spark):
    with pytest.raises(ValueError, match="max_terms"):
        Vectorizer.fit(texts(spark, "good"), "text", max_terms=10**9)


def test_dataset_fingerprint_depends_on_content_not_row_order(labelled, dataset):
    shuffled = labelled.repartition(3)
    assert Dataset.prepare(shuffled, "review_text").fingerprint == dataset.fingerprint
    subset = labelled.filter("review_id != 'empty'")
    assert Dataset.prepare(subset, "review_text").fingerprint != dataset.fingerprint
