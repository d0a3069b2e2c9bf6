"""Brute-force, dense-matrix reference implementations for testing the ML code."""

import random
import re
from collections import Counter
from statistics import fmean

import numpy as np

LABELLED_SCHEMA = "review_id string, review_text string, sentiment_label string"


def generate_reviews(count: int, seed: int = 0) -> list[tuple[str, str, str]]:
    """Generate synthetic labelled reviews whose words are a noisy predictor of the label."""
    rng = random.Random(seed)
    keywords = {
        "negative": ["not good", "broken", "refund"],
        "neutral": ["just okay", "average"],
        "positive": ["very good", "LOVELY", "été"],
    }
    filler = [
        "the",
        "box",
        "it",
        "a",
        "lid",
        "was",
        "!",
        "<br />",
        *map("w{}".format, range(8)),
    ]
    rows = [("empty", "", "positive"), ("no words", "? ! a", "negative")]
    for i in range(count - len(rows)):
        label = rng.choices(list(keywords), [3, 1, 6])[0]
        text_label = label if rng.random() < 0.85 else rng.choice(list(keywords))
        words = rng.choices(keywords[text_label], k=2) + rng.choices(
            filler, k=rng.randrange(6)
        )
        rows.append((f"R{i}", " ".join(rng.sample(words, len(words))), label))
    return rows


def extract_terms(text: str) -> list[str]:
    words = re.findall(r"\w{2,}", text.lower())
    return words + [" ".join(bigram) for bigram in zip(words, words[1:])]


def tfidf(texts: list[str], terms: list[str]) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors over `terms`, fitted on `texts`."""
    term_counters = [Counter(extract_terms(text)) for text in texts]
    counts = np.array(
        [[counter[term] for term in terms] for counter in term_counters], float
    )
    weights = counts * (np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1)
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return weights / np.where(norms > 0, norms, 1)


def _loss(loss: str, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if loss == "logistic":
        error_prob = 1 / (1 + np.exp(margins))
        return np.log1p(np.exp(-margins)), -error_prob, error_prob * (1 - error_prob)
    slack = np.clip(1 - margins, 0, None)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def objective(
    loss: str, signed_rows: np.ndarray, costs: np.ndarray, coef: np.ndarray
) -> float:
    return coef @ coef / 2 + costs @ _loss(loss, signed_rows @ coef)[0]


def minimize_objective(loss: str, signed_rows: np.ndarray, costs: np.ndarray) -> float:
    """Return the minimum value of `objective`, using the damped Newton method."""
    coef = np.zeros(signed_rows.shape[1])
    for _ in range(200):
        _, slopes, curvatures = _loss(loss, signed_rows @ coef)
        gradient = coef + signed_rows.T @ (costs * slopes)
        value = objective(loss, signed_rows, costs, coef)
        if gradient @ gradient < 1e-9 * value:
            return value
        hessian = np.eye(len(coef)) + signed_rows.T @ (
            signed_rows * (costs * curvatures)[:, None]
        )
        step = np.linalg.solve(hessian, gradient)
        while objective(loss, signed_rows, costs, coef - step) > value:
            step /= 2
        coef = coef - step
    raise AssertionError("Newton's method did not converge")


def macro_scores(pairs: list[tuple[str, str]]) -> list[float]:
    """Return macro-averaged precision, recall and F1 for (label, prediction) pairs."""
    label_counts, prediction_counts = (Counter(values) for values in zip(*pairs))
    true_positives = Counter(
        actual for actual, predicted in pairs if actual == predicted
    )
    per_label = [
        (
            true_positives[label] / (prediction_counts[label] or 1),
            true_positives[label] / (label_counts[label] or 1),
            2
            * true_positives[label]
            / (label_counts[label] + prediction_counts[label]),
        )
        for label in label_counts | prediction_counts
    ]
    return [fmean(scores) for scores in zip(*per_label)]
