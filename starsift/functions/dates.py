"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def format_year_month(date: Column) -> Column:
    """Format a date as 'yyyy-MM', as used for monthly partitions."""
    return date_format(date, "yyyy-MM")


def date_desc_sort_key(date: Column) -> Column:
    """Return a numeric key that puts the latest date first when sorted ascending."""
    return -unix_date(date)
