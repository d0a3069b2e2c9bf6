"""Sentiment labels and their numeric encodings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

# Star ratings for each sentiment label, ordered from negative to positive.
LABEL_RATINGS = {"negative": (1, 2), "neutral": (3,), "positive": (4, 5)}
LABELS = tuple(LABEL_RATINGS)


def sentiment_label(
    rating: Column,
    label_ratings: Mapping[str, Sequence[int]] = LABEL_RATINGS,
    otherwise: str = "neutral",
) -> Column:
    """Map a rating to its sentiment label. Null and unmapped ratings default to `otherwise`."""
    cases = [
        when(rating.isin(*ratings), label) for label, ratings in label_ratings.items()
    ]
    return coalesce(*cases, lit(otherwise))


def label_index(label: Column, labels: Sequence[str] = LABELS) -> Column:
    """Return the zero-based index of a label in `labels`, or null if it is not found."""
    cases = [when(label == name, index) for index, name in enumerate(labels)]
    return coalesce(*cases, lit(None).cast("int"))


def sentiment_score(label: Column) -> Column:
    """Encode negative as -1, neutral as 0 and positive as 1, so that labels can be averaged."""
    return label_index(label) - 1


def label_counts() -> dict[str, Column]:
    """Return a row count aggregate for each `sentiment_label`, keyed by label."""
    return {label: count_if(col("sentiment_label") == label) for label in LABELS}
