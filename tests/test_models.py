import pytest
from pyspark.ml import classification

from starsift.ml import evaluation
from starsift.ml.dataset import Dataset
from starsift.ml.linear import LinearSvm, LogisticRegression
from starsift.ml.models import load_model
from starsift.ml.naive_bayes import NaiveBayes
from starsift.ml.variants import Variant, fit_variants
from tests.support import create_df, collect_sorted


def prepare_dataset(spark, *examples):
    rows = [(*example, "train") for example in examples]
    reviews_df = create_df(
        spark, "text string, sentiment_label string, split string", rows
    )
    return Dataset.prepare(reviews_df, "text")


def predict_labels(spark, model, *texts):
    scored_df = model.score(create_df(spark, "text string", zip(texts)), "text")
    return [row.predicted_label for row in scored_df.collect()]


def test_ties_resolve_to_first_label_and_unknown_text_uses_priors(spark):
    data = prepare_dataset(
        spark, ("good", "pos"), ("bad", "neg"), ("", "zero"), ("", "zero")
    )
    model = NaiveBayes(0.01).fit(data)
    assert predict_labels(spark, model, "GOOD", "unknown", None) == ["zero"] * 3
    equal_priors_model = NaiveBayes().fit(
        prepare_dataset(spark, ("good", "pos"), ("bad", "neg"))
    )
    assert predict_labels(spark, equal_priors_model, "good", "good bad", "") == [
        "pos",
        "neg",
        "neg",
    ]


@pytest.mark.parametrize(
    "classifier", [NaiveBayes(), LogisticRegression(), LinearSvm()], ids=repr
)
def test_fit_handles_single_label_or_empty_vocabulary(spark, tmp_path, classifier):
    one_label = prepare_dataset(spark, ("good", "pos"))
    no_terms = prepare_dataset(spark, ("!", "pos"), ("", "pos"), ("a", "neg"))
    for data in (one_label, no_terms):
        classifier.fit(data).save(spark, str(tmp_path))
        assert predict_labels(spark, load_model(spark, str(tmp_path)), "good", "") == [
            "pos",
            "pos",
        ]


def test_rejects_unlabelled_reviews(spark):
    with pytest.raises(ValueError, match="sentiment_label"):
        prepare_dataset(spark, ("good", "pos"), ("bad", None))


@pytest.mark.parametrize("kind", ["bayes", "svm", "mllib"])
def test_save_load_round_trip_preserves_predictions(
    spark, labelled, dataset, tmp_path, kind
):
    classifier_cls = {
        "bayes": NaiveBayes,
        "svm": LinearSvm,
        "mllib": classification.NaiveBayes,
    }[kind]
    [(_, model)] = fit_variants([Variant(kind, classifier_cls())], dataset)
    model.save(spark, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    scored_df = loaded_model.score(labelled, "review_text")
    assert collect_sorted(scored_df) == collect_sorted(
        model.score(labelled, "review_text")
    )
    assert (
        scored_df.filter("predicted_label = sentiment_label").count()
        > 0.7 * labelled.count()
    )
    assert loaded_model.diagnostics == model.diagnostics


def test_load_rejects_partially_saved_model(spark, dataset, tmp_path):
    dataset.vectorizer.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_macro_f1_includes_labels_that_are_never_predicted(spark):
    predictions_df = create_df(
        spark, "sentiment_label string, predicted_label string", zip("222001", "222022")
    )
    [scores] = collect_sorted(
        evaluation.compute_macro_scores(
            evaluation.compute_confusion_matrix(predictions_df)
        )
    )
    assert scores == pytest.approx((6, 3, 0.533333, 0.5, 0.472222), abs=1e-6)
