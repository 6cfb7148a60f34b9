"""Helpers for edit timestamps, which are stored as UTC strings. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    substring,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

from streetmill.functions.text import matches

MICROS_PER_SECOND = 1_000_000

_UTC_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
)


def is_valid_timestamp(text: Column) -> Column:
    """Return whether the string is a valid date and time in the exact format ``YYYY-MM-DDTHH:MM:SSZ``."""
    return (
        matches(text, _UTC_TIMESTAMP_PATTERN)
        & substring(text, 1, 10).try_cast("date").isNotNull()
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp string, returning null if it is invalid."""
    return when(matches(text, _UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def extract_year_month(text: Column) -> Column:
    """Extract ``YYYY-MM`` from a UTC timestamp string, returning null if it is invalid."""
    return when(is_valid_timestamp(text), substring(text, 1, 7))


def utc_text(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    utc_time = timestamp_add(
        "SECOND", unix_seconds(time), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(translate(utc_time.cast("string"), " ", "T"), lit("Z"))


def time_bucket(time: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)
