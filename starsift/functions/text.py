"""Column expressions for cleaning, measuring and tokenizing review text."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    trim,
    when,
    zip_with,
)

# Typographic double quotes to normalize to the ASCII double quote.
DOUBLE_QUOTES = "“”«»„‟"
# A token is a sequence of two or more letters, numbers or underscores, in any script. Listing the
# ASCII class first avoids the Unicode lookup for most characters.
TOKEN_PATTERN = r"[\w\p{L}\p{N}]{2,}"
# Matches any whitespace sequence except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s++|(?<! ))"
# Every match contains one of these substrings, which are much faster to check than the regex.
_IRREGULAR_WHITESPACE_MARKERS = ("  ", *"\n\t\r\f\v")
# Matches an HTML tag, or the rest of the text from an unclosed '<'. Consuming the rest in one
# match keeps the search linear on texts with many unclosed '<'.
_HTML_TAG_PATTERN = r"<[^>]++>|(<[^>]++)"


def clean_text(text: Column) -> Column:
    """Collapse ASCII whitespace, lowercase, strip HTML tags and normalize quotes, in that order.

    The text is not trimmed and HTML entities are kept. Stripping a tag can join adjacent words or
    leave a double space.
    """
    has_irregular_whitespace = reduce(
        operator.or_, map(text.contains, _IRREGULAR_WHITESPACE_MARKERS)
    )
    normalized = lower(
        when(
            has_irregular_whitespace,
            regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "),
        ).otherwise(text)
    )
    cleaned = when(
        text.contains("<"), regexp_replace(normalized, _HTML_TAG_PATTERN, "$1")
    ).otherwise(normalized)
    # Six byte-level `replace` calls are several times faster than one `translate`.
    for quote in DOUBLE_QUOTES:
        cleaned = replace(cleaned, lit(quote), lit('"'))
    return cleaned


def plain_text(text: Column) -> Column:
    """Replace each non-alphanumeric sequence in `text` with a single space, then trim."""
    return trim(regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def word_count(text: Column) -> Column:
    """Count words as the number of spaces plus one, so an empty string counts as one word."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def tokens(text: Column) -> Column:
    """Extract lowercase tokens in order, keeping duplicates. Null text gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def normalize_for_tokenization(text: Column) -> Column:
    """Return lowercase text with the same `tokens` and only ASCII separators.

    Tasks can then tokenize at the byte level, which avoids the expensive regex for ASCII text.
    """
    lowercased = lower(coalesce(text, lit("")))
    is_ascii = octet_length(lowercased) == length(lowercased)
    extracted_tokens = regexp_extract_all(lowercased, lit(TOKEN_PATTERN), 0)
    return when(is_ascii, lowercased).otherwise(array_join(extracted_tokens, " "))


def bigram(word: Column, following: Column) -> Column:
    """Join two tokens with a space, or return null if either is null."""
    return concat(word, lit(" "), following)


def bigrams(words: Column) -> Column:
    """Return the space-joined pairs of adjacent elements in the array `words`."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_bigrams), F.slice(words, 2, num_bigrams), bigram
    )
