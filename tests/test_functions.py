"""Example-based and property-based tests for the column functions."""

from datetime import datetime, timezone

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from streetmill.functions.cleaning import (
    LEGACY_RULES,
    STANDARD_RULES,
    CleaningRules,
    build_raw_key,
    tag_key,
    tag_type,
)
from streetmill.functions.csv import csv_fields
from streetmill.functions.text import plain_decimal
from streetmill.functions.times import utc_text
from streetmill.operators.shaping import clean_tag_rows
from streetmill.sources.tables import default_name_fixes
from tests import by_hand

DROPPED = object()

# Synthetic tags: (raw key, raw value, expected with standard rules, expected with legacy rules).
TAGS = [
    ("addr:postcode", "01067", "01067", "01067"),
    ("odd.key", "x", "x", "x"),
    ("addr:street", "Hauptstr.", DROPPED, DROPPED),
    ("name", "H&M", DROPPED, DROPPED),
    ("name", "Grimminger", "Grimminger Bäckerei", None),
    ("name", "Görtz", "Bäckerei Görtz", "Görtz"),
    ("operator", "Penny Markt", "Penny", "Penny"),
    ("name", "penny markt", "penny markt", "penny markt"),
    ("phone", "0621 123456", "(+49) 621 123456", "(+49) 621 3456"),
    ("fax", "49 621 123456", "(+49) 621 123456", "(+49) 621 123456"),
    ("phone", "+49 (0) 621 123456", "(+49) 621 123456", DROPPED),
    ("phone", "0049 621 123456", "(+49) 621 123456", "(+49) 049 1123456"),
    ("phone", "123456", "123456", "(+49) 345 6"),
    ("phone", "keine", "keine", None),
    ("phone", "0621 111111;0621 222222", "0621 111111;0621 222222", DROPPED),
    ("phone", "0033 1 23456789", "0033 1 23456789", "(+49) 033 3456789"),
    ("contact:phone", "0621 123456", "0621 123456", "0621 123456"),
    ("opening_hours", "0:00-24:00", "24/7", "24/7"),
    ("opening_hours", "24/7", "24/7", DROPPED),
    ("opening_hours", "Mo-Fr 08:00-18:00", "Mo-Fr 08:00-18:00", None),
]

batch_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def texts(*pieces):
    return st.lists(
        st.lists(st.sampled_from(pieces), max_size=9).map("".join),
        min_size=80,
        max_size=120,
    )


def apply(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_standard_and_legacy_rules_with_default_name_fixes(spark):
    tags_df = spark.createDataFrame(
        [(i, *tag[:2]) for i, tag in enumerate(TAGS)], "at int, k string, v string"
    )
    for expected_index, rules in enumerate((STANDARD_RULES, LEGACY_RULES), start=2):
        cleaned_rows = clean_tag_rows(
            tags_df, default_name_fixes(spark, rules), rules
        ).collect()
        values = {row.at: row.tag_value for row in cleaned_rows}
        assert [values.get(i, DROPPED) for i in range(len(TAGS))] == [
            tag[expected_index] for tag in TAGS
        ]


def test_cleaning_rules_support_other_countries(spark):
    rules = CleaningRules(country_code="41", area_code_digits=2, problem_chars="]^\\")
    assert (
        apply(spark, rules.phone, ["044 668 18 00", "+41 44 6681800"])
        == ["(+41) 44 6681800"] * 2
    )
    assert apply(spark, rules.has_problem, ["a.b", "a^b", "a\\b"]) == [
        False,
        True,
        True,
    ]


@batch_test_settings
@given(texts("0", "00", "49", "621", "7", " ", "+", "(", ";", "x", "٣"))
def test_phone_rules_match_reference_and_standard_rule_is_idempotent(spark, values):
    def normalize_phone(col):
        return array(
            STANDARD_RULES.phone(col),
            STANDARD_RULES.phone(STANDARD_RULES.phone(col)),
            LEGACY_RULES.phone(col),
        )

    expected = [
        [by_hand.phone(value), by_hand.phone(value), by_hand.legacy_phone(value)]
        for value in values
    ]
    assert apply(spark, normalize_phone, values) == expected


@batch_test_settings
@given(texts(":", "a", "😀", "\n", " "))
def test_tag_key_split_round_trips(spark, keys):
    assert (
        apply(spark, lambda key: build_raw_key(tag_type(key), tag_key(key)), keys)
        == keys
    )


@batch_test_settings
@given(texts('"', '""', ",", "a", " ", "\\", "\n", '",', ',"'))
def test_csv_fields_matches_strict_parser(spark, records):
    assert apply(spark, csv_fields, records) == list(map(by_hand.csv_fields, records))


def test_coordinates_are_formatted_without_scientific_notation(spark):
    assert apply(spark, plain_decimal, [1e-7, -0.00012, 44.5, 0.0]) == [
        "0.0000001",
        "-0.00012",
        "44.5",
        "0.0",
    ]


def test_timestamps_are_formatted_in_utc_and_truncated_to_seconds(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert apply(spark, utc_text, [*timestamps, None]) == [
        "1969-12-31T23:59:59Z",
        "2024-12-31T23:59:59Z",
        None,
    ]
