"""Queries over a long-format tag table with ``id``, ``tag_key``, ``tag_value`` and ``tag_type`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count, desc, when

from streetmill.model import DEFAULT_TAG_TYPE
from streetmill.operators.skew import pairing_join, salted_join


def has_key(key: str, namespace: str = DEFAULT_TAG_TYPE) -> Column:
    """Return a predicate for rows with the given key and namespace, and a non-empty value."""
    return (
        (col("tag_type") == namespace)
        & (col("tag_key") == key)
        & (col("tag_value") != "")
    )


def has_tag(key: str, *values: str) -> Column:
    """Return a predicate for rows with the given key, no namespace, and one of the given values."""
    return has_key(key) & col("tag_value").isin(*values)


def get_tag_values(
    tags: DataFrame,
    key: str,
    namespace: str = DEFAULT_TAG_TYPE,
    by: Sequence[str] = ("id",),
) -> DataFrame:
    """Return each element's distinct non-empty values for a key, in a column named after the key."""
    return (
        tags.filter(has_key(key, namespace))
        .select(*by, col("tag_value").alias(key))
        .dropna()
        .distinct()
    )


def pivot_tags(
    tags: DataFrame, by: Sequence[str] = ("id",), **conditions: Column
) -> DataFrame:
    """Pivot to one row per element matching any condition, with a column per condition holding its minimum value."""
    matching_tags = tags.filter(reduce(or_, conditions.values())).dropna(
        subset=list(by)
    )
    min_values = (
        F.min(when(condition, col("tag_value"))).alias(name)
        for name, condition in conditions.items()
    )
    return matching_tags.groupBy(*by).agg(*min_values)


def filter_matching_element_tags(
    tags: DataFrame, conditions: Sequence[Column], by: Sequence[str] = ("id",)
) -> DataFrame:
    """Return all tag rows of the elements for which every condition matches at least one row."""
    matches_all = reduce(and_, (bool_or(condition) for condition in conditions))
    match_flags = (
        tags.filter(reduce(or_, conditions))
        .groupBy(*by)
        .agg(matches_all.alias("matches"))
    )
    return salted_join(tags, match_flags.filter("matches").select(*by), by, "left_semi")


def most_frequent(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Count the rows per value of a column as ``num``, most frequent first, breaking ties by the smaller value.

    For pre-aggregated input, the ``copies`` column gives the number of rows that each row represents.
    """
    row_count = F.sum("copies") if "copies" in df.columns else count("*")
    ranked = (
        df.groupBy(column)
        .agg(row_count.alias("num"))
        .orderBy(desc("num"), asc_nulls_last(column))
    )
    return ranked if limit is None else ranked.limit(limit)


def value_counts(tags: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Count the non-null values of a key across all namespaces, most frequent first."""
    return most_frequent(_filter_by_tag_key(tags, key), "tag_value", limit)


def count_values_for_marker(
    tag_tables: Sequence[DataFrame], marker: str, key: str
) -> DataFrame:
    """Count the values of ``key`` on elements that have the value ``marker`` under any key.

    ``tag_tables`` must have disjoint ids. ``num`` counts (marker row, value row) pairs. Markers are
    pre-aggregated per element, so the join never produces the individual pairs.
    """

    def join_marker_counts(tags: DataFrame) -> DataFrame:
        marker_counts = (
            tags.filter(col("tag_value") == marker)
            .groupBy("id")
            .agg(count("*").alias("markers"))
        )
        return salted_join(
            _filter_by_tag_key(tags, key).select("id", "tag_value"),
            marker_counts,
            ["id"],
        )

    grouped_by_value = reduce(
        DataFrame.union, map(join_marker_counts, tag_tables)
    ).groupBy("tag_value")
    return grouped_by_value.agg(F.sum("markers").alias("num")).select(
        "num", "tag_value"
    )


def get_value_pairs(
    tag_tables: Sequence[DataFrame], marker: str, first_key: str, second_key: str
) -> DataFrame:
    """Return the distinct value pairs of two keys on elements that have the value ``marker`` under any key."""

    def build_pairs(tags: DataFrame) -> DataFrame:
        marked_ids = tags.filter(col("tag_value") == marker).select("id").distinct()
        first_values, second_values = (
            _filter_by_tag_key(tags, key)
            .select("id", col("tag_value").alias(key))
            .distinct()
            for key in (first_key, second_key)
        )
        return pairing_join(
            salted_join(first_values, marked_ids, ["id"], "left_semi"),
            second_values,
            ["id"],
            sized_by=first_values,
        )

    return (
        reduce(DataFrame.union, map(build_pairs, tag_tables))
        .select(first_key, second_key)
        .distinct()
    )


def _filter_by_tag_key(tags: DataFrame, key: str) -> DataFrame:
    return tags.filter(col("tag_key") == key).filter("tag_value IS NOT NULL")
