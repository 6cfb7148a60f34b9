"""String and numeric column helpers. Casts are strict: input is not trimmed, and invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    format_string,
    lit,
    lower,
    reflect,
    regexp_extract_all,
    regexp_replace,
    when,
)

INTEGER = "-?[0-9]{1,18}"
SHORT_INTEGER_PATTERN = "-?[0-9]{1,9}"
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def as_integer(text: Column) -> Column:
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def as_short_integer(text: Column) -> Column:
    return when(matches(text, SHORT_INTEGER_PATTERN), text.try_cast("int"))


def as_decimal(text: Column) -> Column:
    return when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def version_rank(text: Column) -> Column:
    """Convert a version to a numeric sort key for ordering duplicates. Missing or malformed versions sort first."""
    return when(matches(text, "[0-9]{1,9}"), text.try_cast("int")).otherwise(-1)


def plain_decimal(number: Column) -> Column:
    """Format a double as a string that round-trips exactly, avoiding scientific notation where possible."""
    text = number.cast("string")
    fixed_point = regexp_replace(format_string("%.30f", number), "(?<=[0-9])0+$", "")
    return when(
        text.contains("E") & (fixed_point.try_cast("double") == number), fixed_point
    ).otherwise(text)


def lower_case(text: Column) -> Column:
    """Lowercase a string using the Unicode root locale, regardless of the cluster's locale settings."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_nfc(text: Column) -> Column:
    """Normalize a non-null string to Unicode NFC using the ICU library that Spark bundles for collations."""
    return reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False))


def tokenize_words(text: Column) -> Column:
    """Split a string into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower_case(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
