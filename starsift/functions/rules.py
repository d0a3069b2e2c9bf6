"""Validation rules for the silver and gold layers, shared by batch and streaming jobs."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, length, trim, when

from starsift.schemas import REQUIRED_COLUMNS

MIN_RATING = 1
MAX_RATING = 5
# Review bodies with this many characters or fewer are too short to train on.
SHORT_TEXT_LENGTH = 5


def is_complete(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check that no required column is null. Empty strings are allowed."""
    return reduce(operator.and_, map(isnotnull, required_columns))


def has_valid_rating() -> Column:
    """Check that the star rating is within the valid range."""
    return col("star_rating").between(MIN_RATING, MAX_RATING)


def is_valid() -> Column:
    """Check that the row passes the silver validation rules."""
    return is_complete() & has_valid_rating()


def has_usable_text() -> Column:
    """Check that the raw review body is long enough for gold after trimming spaces."""
    return length(trim("review_body")) > SHORT_TEXT_LENGTH


def rejection_reason() -> Column:
    """Return the reason the row fails silver validation, or null if it is valid."""
    return when(~is_complete(), "missing_field").when(~has_valid_rating(), "bad_rating")


def missing_fields() -> Column:
    """Return the comma-separated names of the required columns that are null in the row."""
    return concat_ws(",", *[when(isnull(name), name) for name in REQUIRED_COLUMNS])
