"""Silver-to-gold transformations: keep reviews with usable text, then clean and label them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, explode, length

from starsift.functions import labels, rules, text
from starsift.operators.columns import require_columns, select_existing_columns
from starsift.operators.silver import to_narrow_silver, to_silver
from starsift.schemas import GOLD_COLUMNS

_TEXT_COLUMNS = {"review_body", "clean_text", "n_chars", "n_words"}
_PREVIEW_CANDIDATES = (100, 1_000, 10_000)


def filter_usable_reviews(silver: DataFrame) -> DataFrame:
    """Truncate ratings to integers and keep rows with a valid rating and enough text."""
    truncated_df = silver.withColumn("star_rating", col("star_rating").try_cast("int"))
    return truncated_df.filter(rules.has_usable_text() & rules.has_valid_rating())


def with_text_lengths(df: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """Add the character count (`n_chars`) and word count (`n_words`) of `text_col`."""
    return df.withColumns(
        {"n_chars": length(text_col), "n_words": text.word_count(col(text_col))}
    )


def with_clean_text(
    df: DataFrame, text_col: str = "review_body", out_col: str = "clean_text"
) -> DataFrame:
    """Add the cleaned text, with its `n_chars` and `n_words`."""
    return with_text_lengths(
        df.withColumn(out_col, text.clean_text(col(text_col))), out_col
    )


def with_sentiment_label(
    df: DataFrame, rating_col: str = "star_rating", out_col: str = "sentiment_label"
) -> DataFrame:
    """Add the sentiment label derived from the rating."""
    return df.withColumn(out_col, labels.sentiment_label(col(rating_col)))


def to_gold(silver: DataFrame, columns: Sequence[str] = GOLD_COLUMNS) -> DataFrame:
    """Build gold rows and select the `columns` that exist, which may include silver columns.

    Raises `MissingColumnsError` before any work is done if a required column is missing.
    """
    usable_df = filter_usable_reviews(require_columns(silver))
    return select_existing_columns(
        with_sentiment_label(with_clean_text(usable_df)), columns
    )


def bronze_to_gold(
    bronze: DataFrame, columns: Sequence[str] = GOLD_COLUMNS
) -> DataFrame:
    """Transform bronze to gold, shuffling only what `columns` requires (much less without text)."""
    if _TEXT_COLUMNS.isdisjoint(columns):
        usable_df = to_narrow_silver(bronze, columns).filter("is_usable")
        truncated_df = usable_df.withColumn(
            "star_rating", col("star_rating").cast("int")
        )
        return select_existing_columns(with_sentiment_label(truncated_df), columns)
    return to_gold(to_silver(bronze, needed=columns), columns)


def with_plain_text(gold: DataFrame) -> DataFrame:
    """Add `plain_text`, the alphanumeric content of `clean_text`; drop rows where it is empty."""
    # Drop rows by exploding an empty array; a filter would be pushed down and repeat the cleaning.
    non_empty_text = array_remove(array(text.plain_text(col("clean_text"))), "")
    return gold.withColumn("plain_text", explode(non_empty_text))


def preview_gold(
    bronze: DataFrame, columns: Sequence[str] = GOLD_COLUMNS, n: int = 10
) -> DataFrame:
    """Return the `n` gold rows with the lowest review ids as a preview.

    Deduplicates only the lowest ids, widening the range until enough rows qualify for gold.
    """

    def get_first_usable(candidates: DataFrame) -> DataFrame:
        return (
            filter_usable_reviews(to_silver(candidates, needed=columns))
            .orderBy("review_id")
            .limit(n)
        )

    sorted_ids = bronze.select("review_id").dropna().orderBy("review_id")
    for num_candidates in _PREVIEW_CANDIDATES:
        max_id = sorted_ids.limit(num_candidates).agg(F.max("review_id")).first()[0]
        preview_df = get_first_usable(bronze.filter(col("review_id") <= max_id))
        if preview_df.count() == n:
            return to_gold(preview_df, columns)
    return to_gold(get_first_usable(bronze), columns)
