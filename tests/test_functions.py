import re
import time
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat

from starsift.functions import dates, draws, labels, parsing, text
from starsift.schemas import REQUIRED_COLUMNS
from tests.dense import extract_terms
from tests.support import create_df, utc


def apply_to_values(spark, function, values, value_type="string"):
    df = create_df(spark, f"value {value_type}", [(value,) for value in values])
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, function, cases, value_type="string"):
    assert (
        dict(zip(cases, apply_to_values(spark, function, cases, value_type))) == cases
    )


def terms(value):
    return concat(text.tokens(value), text.bigrams(text.tokens(value)))


def test_required_columns_and_label_ratings():
    assert ", ".join(REQUIRED_COLUMNS) == (
        "review_id, product_id, customer_id, star_rating, review_date, review_body"
    )
    assert labels.LABEL_RATINGS == {
        "negative": (1, 2),
        "neutral": (3,),
        "positive": (4, 5),
    }


def test_cleaning_steps_apply_in_order(spark):
    cases = {
        "Great\t\n  BUY": "great buy",
        "a <br /> b": "a  b",
        "one<br />two": "onetwo",
        "<a\nb>": "",
        " Padded ": " padded ",
        "“A” «b» „c‟ ‘d’": '"a" "b" "c" ‘d’',
        "3 < 5 and 9 > 2": "3  2",
        "Tom &amp; Co <>": "tom &amp; co <>",
        "<b>I <3 $1 \\": "i <3 $1 \\",
        "a\xa0b": "a\xa0b",
        None: None,
    }
    assert_maps(spark, text.clean_text, cases)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("<>aB_1 \t\n\x0b\xa0“»É²梅👍'", max_size=20), min_size=40, max_size=80
    )
)
def test_text_functions_match_python_reference(spark, texts):
    def reference_clean_text(value):
        normalized = re.sub(r"\s+", " ", value, flags=re.ASCII).lower()
        return re.sub("[“»]", '"', re.sub("<[^>]+>", "", normalized))

    assert apply_to_values(spark, text.clean_text, texts) == [
        reference_clean_text(value) for value in texts
    ]
    assert apply_to_values(spark, terms, texts) == [
        extract_terms(value) for value in texts
    ]
    assert apply_to_values(spark, text.word_count, texts) == [
        len(value.split(" ")) for value in texts
    ]


def test_clean_text_preserves_many_unmatched_brackets_within_time_limit(spark):
    body = "<3 " * 300_000
    start_time = time.monotonic()
    assert apply_to_values(spark, text.clean_text, [body]) == [body]
    assert time.monotonic() - start_time < 20


def test_plain_text_keeps_only_letters_and_numbers(spark):
    cases = {"  été, m² & x_y!! 👍 ": "été m² x y", "é\xa0梅": "e 梅", "?!": ""}
    assert_maps(spark, text.plain_text, cases)


def test_bigrams_span_dropped_tokens(spark):
    cases = {
        "Don't a été": ["don", "été", "don été"],
        "m²": ["m²"],
        "a !": [],
        None: [],
    }
    assert_maps(spark, terms, cases)


def test_unmapped_ratings_default_to_neutral(spark):
    expected = ["negative"] * 2 + ["neutral"] + ["positive"] * 2 + ["neutral"] * 3
    assert (
        apply_to_values(
            spark, labels.sentiment_label, [1, 2, 3, 4, 5, 0, 6, None], "int"
        )
        == expected
    )
    assert_maps(
        spark,
        labels.label_index,
        {"negative": 0, "neutral": 1, "positive": 2, "x": None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_numbers_parse_to_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    malformed = dict.fromkeys(["", "five", "4,5", "1f", "-", ".", "٣", "1\n", None])
    integers = {
        "05": 5,
        "+4": 4,
        "-2147483648": -(2**31),
        "2147483648": None,
        "4.0": None,
    }
    decimals = {" 5 ": 5.0, "4.5": 4.5, "-.5": -0.5, "3.": 3.0}
    integer_parts = {
        "2.99999999999999999999": 2,
        "-2.7": -2,
        "-.5": 0,
        " 12": 12,
        "99999999999": None,
    }
    assert_maps(spark, parsing.parse_integer, integers | malformed)
    assert_maps(spark, parsing.parse_decimal, decimals | malformed)
    assert_maps(spark, parsing.parse_whole_part, integer_parts | malformed)


def test_parses_only_valid_complete_dates(spark):
    common_cases = dict.fromkeys(
        ["2023-02-29", "2024", "2024-03", "2024-03-01 x", "0000-01-01"]
    )
    common_cases["2024-02-29"] = date(2024, 2, 29)
    assert_maps(
        spark, parsing.parse_date, common_cases | {"2024-3-1": date(2024, 3, 1)}
    )
    assert_maps(spark, parsing.parse_iso_date, common_cases | {"2024-3-1": None})


def test_timestamps_use_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    cases = {
        "2024-04-02 01:02:03": utc(2024, 4, 2, 1, 2, 3),
        "2024-04-02T01:02:03.25Z": utc(2024, 4, 2, 1, 2, 3, 250_000),
        "2024-04-02T01:02:03-03:00": utc(2024, 4, 2, 4, 2, 3),
        "2024-04-02T01:02:03+0100": utc(2024, 4, 2, 0, 2, 3),
        "2024-04-02 24:02:03": None,
        "now": None,
    }
    assert_maps(spark, parsing.parse_timestamp, cases)
    pre_epoch = [utc(1969, 12, 31, 23, 59)]
    assert apply_to_values(spark, dates.utc_date, pre_epoch, "timestamp") == [
        date(1969, 12, 31)
    ]
    assert apply_to_values(spark, dates.utc_hour, pre_epoch, "timestamp") == [
        utc(1969, 12, 31, 23)
    ]


def test_parse_flag_is_true_only_for_uppercase_y(spark):
    assert (
        apply_to_values(spark, parsing.parse_flag, ["Y", "y", "Y ", "N", None])
        == [True] + [False] * 4
    )


def test_draws_are_stable_across_releases(spark):
    assert apply_to_values(spark, lambda key: draws.draw(key, "split", 42), ["R1"]) == [
        1708043845
    ]
    with pytest.raises(ValueError, match="chance"):
        draws.is_sampled(col("value"), 40, "sample", 42)
