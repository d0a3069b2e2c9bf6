"""String parsers that return null for malformed input.

A plain cast is too permissive ('2020' as a date, '1f' as a number), so each parser validates the
format first. None depends on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, trim, when

_INTEGER = r"[+-]?\d+"
_DECIMAL = r" *[+-]?(\d+(\.\d*)?|\.\d+) *"
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME = _ISO_DATE + r"[ T]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; '4.0' is rejected."""
    return _null_unless_matches(text, _INTEGER).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number as a float, allowing leading and trailing spaces."""
    return _null_unless_matches(text, _DECIMAL).try_cast("float")


def parse_whole_part(text: Column) -> Column:
    """Parse the integer part of a plain decimal number, or return null on 32-bit overflow."""
    integer_part = substring_index(trim(_null_unless_matches(text, _DECIMAL)), ".", 1)
    return when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Zero-padding of the month and day is optional."""
    return _null_unless_matches(text, _DATE).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return _null_unless_matches(text, _ISO_DATE).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset, defaulting to UTC."""
    assumed_utc = concat(_null_unless_matches(text, _LOCAL_TIME), lit("Z"))
    return coalesce(
        assumed_utc, _null_unless_matches(text, _LOCAL_TIME + _ZONE)
    ).try_cast("timestamp")


def parse_flag(text: Column) -> Column:
    """Return true for exactly 'Y' and false for anything else, including null."""
    return text.eqNullSafe("Y")
