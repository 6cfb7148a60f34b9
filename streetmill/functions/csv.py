"""Parse individual RFC 4180 CSV records from string columns.

``from_csv`` requires a schema up front and tolerates malformed quoting. Staged records follow their own file's
header and need strict validation, so they are parsed with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from streetmill.functions.text import matches

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def csv_fields(record: Column) -> Column:
    """Return a record's fields, unquoted and untrimmed, or null if it is not valid CSV."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.rlike(r'["\r\n]'), split(record, ",")).when(
        matches(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
