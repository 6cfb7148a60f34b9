"""Row numbers, running totals and lead values without sorting a whole table or large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from streetmill.operators.skew import heavy_keys
from streetmill.sources.scratch import materialize

# A monotonically increasing id stores the row offset in this many low bits and the partition id in the high bits.
ROW_OFFSET_BITS = 33

_MONOTONIC_ID_COLUMN = "_place"
_RANGE_ID_COLUMN = "_slice"


def with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique id that increases with ``order_by``. Ids are consecutive within a partition, with gaps between partitions.

    Range boundaries are resampled on every action, so the result must be materialized before it is used.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], values: dict[str, Column]
) -> DataFrame:
    """Range-partition by ``order_by`` and add ``_before``, the totals of ``values`` over all preceding partitions.

    There is one row of totals per shuffle partition, which keeps the unpartitioned window and the broadcast small.
    """
    partitioned = materialize(
        with_monotonic_id(df, order_by, _MONOTONIC_ID_COLUMN)
    ).withColumn(_RANGE_ID_COLUMN, shiftright(_MONOTONIC_ID_COLUMN, ROW_OFFSET_BITS))
    window = Window.orderBy(_RANGE_ID_COLUMN)
    offsets = (
        (F.sum(F.sum(value)).over(window) - F.sum(value)).alias(name)
        for name, value in values.items()
    )
    return partitioned.join(
        broadcast(
            partitioned.groupBy(_RANGE_ID_COLUMN).agg(struct(*offsets).alias("_before"))
        ),
        _RANGE_ID_COLUMN,
    )


def with_ordinal(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "ordinal"
) -> DataFrame:
    """Add a zero-based global row number in the given order."""
    ordinal = f"_before.row_count + {_MONOTONIC_ID_COLUMN} % {1 << ROW_OFFSET_BITS}"
    return _range_partition_with_offsets(df, order_by, {"row_count": lit(1)}).select(
        *df.columns, expr(ordinal).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a running total column for each keyword argument, summing the current and all preceding rows."""
    window = Window.partitionBy(_RANGE_ID_COLUMN).orderBy(_MONOTONIC_ID_COLUMN)
    totals = (
        (col("_before")[name] + F.sum(value).over(window)).alias(name)
        for name, value in values.items()
    )
    return _range_partition_with_offsets(df, order_by, values).select(
        *df.columns, *totals
    )


def with_group_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group. Skewed groups are split across tasks, as in ``with_next``."""
    keys = list(keys)
    row_index = (
        row_number().over(Window.partitionBy(keys).orderBy(*order_by)) - 1
    ).cast("bigint")
    skewed_keys = heavy_keys(df if sized_by is None else sized_by, keys)
    if skewed_keys is None:
        return df.withColumn(output_col, row_index)
    df = materialize(df)
    numbered = with_ordinal(
        df.join(skewed_keys, keys, "left_semi"), [*keys, *order_by], output_col
    )
    group_offsets = broadcast(
        numbered.groupBy(keys).agg(F.min(output_col).alias("_origin"))
    )
    skewed_df = (
        numbered.join(group_offsets, keys)
        .withColumn(output_col, col(output_col) - col("_origin"))
        .drop("_origin")
    )
    return (
        df.join(skewed_keys, keys, "left_anti")
        .withColumn(output_col, row_index)
        .unionByName(skewed_df)
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the following row in the group, or null for the last row.

    Rows in a group that tie on ``order_by`` must be exact duplicates, and only one is kept. Non-skewed groups
    use a window. Skewed groups are numbered across multiple tasks and self-joined on the row number.
    ``sized_by`` is an optional DataFrame with the same skewed keys that is cheaper to scan for skew detection.
    """
    keys = list(keys)

    def lead_via_window(groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(keys).orderBy(*order_by)
        sort_key = struct(*order_by)
        # Duplicates are adjacent in the window, so keeping only the last avoids a separate shuffle to deduplicate.
        is_duplicate = lead(sort_key).over(window).eqNullSafe(sort_key)
        with_lead = groups.withColumns(
            {"next": lead(struct(*columns)).over(window), "_is_copy": is_duplicate}
        )
        return with_lead.filter("NOT _is_copy").drop("_is_copy")

    def lead_via_self_join(groups: DataFrame) -> DataFrame:
        numbered = with_ordinal(groups.distinct(), [*keys, *order_by], "_row")
        successors = numbered.select(
            *keys, expr("_row - 1 AS _row"), struct(*columns).alias("next")
        )
        return numbered.join(successors, [*keys, "_row"], "left").drop("_row")

    skewed_keys = heavy_keys(df if sized_by is None else sized_by, keys)
    if skewed_keys is None:
        return lead_via_window(df)
    df = materialize(df)
    non_skewed_df = df.join(skewed_keys, keys, "left_anti")
    skewed_df = df.join(skewed_keys, keys, "left_semi")
    return (
        lead_via_window(non_skewed_df)
        .unionByName(lead_via_self_join(skewed_df))
        .select(*df.columns, "next")
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row for each key in the given order, plus any ``aggregates`` over all of the key's rows.

    Uses an aggregation instead of a ranking window so that rows are combined map-side before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    last_row = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    grouped = df.groupBy(*keys).agg(
        last_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*keys, "_last.*", *aggregates).select(
        *df.columns, *aggregates
    )
