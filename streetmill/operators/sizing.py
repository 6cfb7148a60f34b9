"""Helpers for choosing an execution strategy based on input size and per-row cost."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode

from streetmill.sources.scratch import materialize

SMALL_TABLE_BYTES = 8 << 20
BROADCAST_ROWS = 1_000_000

# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_ROWS = 200_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Triggers no job, and tends to overestimate joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the tables that a plan reads."""
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(tables.apply(index).stats().sizeInBytes()) for index in range(tables.size())
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether a plan's input is so small that running a job to tune it would cost more than it saves."""
    return input_bytes(rows) <= SMALL_TABLE_BYTES


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be reused, unless its input is small enough that recomputing is cheaper."""
    return rows if has_small_input(rows) else materialize(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small; otherwise return the DataFrame unchanged."""
    return broadcast(rows) if estimate_size_bytes(rows) <= SMALL_TABLE_BYTES else rows


def broadcast_if_few_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is low enough. Assumes narrow rows."""
    return broadcast(rows) if max_rows <= BROADCAST_ROWS else rows


def filter_by_keys(table: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join a large table to ``keys``. Small key sets are broadcast, so the table is scanned but not shuffled."""
    return table.join(broadcast_if_few_rows(keys, max_keys), keys.columns, "left_semi")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the scan alone would leave some cores idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if input_bytes(rows) < parallelism * _ROW_GROUP_BYTES
        else rows
    )


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer inlines a regular column's expression into each filter on it, and lambdas re-evaluate it for
    each element. Wrapping the expression in a generator prevents both.
    """
    return rows.withColumn(name, explode(array(expr)))


def task_count(spark: SparkSession, rows: int, max_task_rows: int) -> int:
    """Return a task count that stays within ``max_task_rows`` per task and uses all cores unless there are few rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / max_task_rows))
