"""Shared utilities for corpus operators: key deduplication and transformations that preserve extra columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from streetmill.operators.columns import hashable_columns, unique_column_name
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.sources.scratch import materialize, materialize_with_count

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, preserving all columns.

    Keeps the row with the greatest ``content_col`` value. The other columns break ties from left to right, so the
    result is independent of row order. Rows with a null key are dropped because no result could reference them.
    Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys, count = materialize_with_count(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not count:
        return df
    duplicate_keys = broadcast_if_few_rows(
        duplicate_keys.toDF(unique_column_name("repeated", df)), count
    )
    is_duplicate = col(key) == col(duplicate_keys.columns[0])
    # Maps and variants are not orderable, so compare their JSON representation.
    sort_key = struct(
        content_col,
        *hashable_columns(df.drop(content_col)),
        to_json(struct("*").dropFields(content_col)),
    )
    max_row = max_by(struct("*"), sort_key).alias("row")
    deduplicated = (
        df.join(duplicate_keys, is_duplicate, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return df.join(duplicate_keys, is_duplicate, "left_anti").union(deduplicated)


def exclude_documents(
    docs: DataFrame, doc_ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Anti-join ``docs`` with the single-column ``doc_ids``, broadcast if small to avoid shuffling the text."""
    excluded_ids, count = materialize_with_count(
        doc_ids.toDF(unique_column_name("listed", docs))
    )
    return docs.join(
        broadcast_if_few_rows(excluded_ids, count),
        col(key) == col(excluded_ids.columns[0]),
        "left_anti",
    )


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and delete its shuffle files from the executors."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this context as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
