"""Row-level diff of two large tables that avoids shuffling most unchanged rows.

Each id range has a digest, the sum of its row hashes, which is aggregated map-side. Ranges with matching digests
are pruned. The rest are split recursively, and only the rows in the small ranges that still differ are shuffled
and compared. A difference is missed only if four sums of 32-bit hashes all collide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log2,
    shiftleft,
    shiftright,
    try_sum,
    xxhash64,
)

from streetmill.errors import PatchError
from streetmill.operators import sizing
from streetmill.operators.columns import quoted, unique_column_name
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.sources.scratch import materialize_with_count, materialize_with_metrics

# Ranges are split until they hold about this many rows across both tables, with a fan-out of up to roughly 2 ** 15.
LEAF_ROWS = 256
FAN_OUT_BITS = 15

# Ids in a top-level range share their bit length and this many leading bits, which works for ids of any magnitude.
LEADING_BITS = 12

_COPIES_PER_ROW = 10_000


def bag_difference(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Return each distinct row whose count differs between the tables, with the counts in ``num_old`` and ``num_new``.

    Comparison is null-safe. ``key`` is an integer column that may contain duplicates and nulls. The diff is
    cheapest when changes are clustered by key.
    """
    sign_col = unique_column_name("sign", old)
    signed_df = old.withColumn(sign_col, lit(-1)).unionByName(
        new.withColumn(sign_col, lit(1))
    )
    count_exprs = count_if(col(sign_col) < 0).alias("num_old"), count_if(
        col(sign_col) > 0
    ).alias("num_new")
    row_counts = (
        filter_mismatched_ranges(signed_df, key, sign_col)
        .groupBy(*map(quoted, old.columns))
        .agg(*count_exprs)
    )
    return row_counts.filter("num_old != num_new")


def filter_mismatched_ranges(
    signed_df: DataFrame, key: str, sign_col: str
) -> DataFrame:
    """Keep the rows in ``key`` ranges with a non-zero digest, weighting each row by ``sign_col`` (-1 or 1).

    Each level costs a scan, so a range is split according to its own id span, which outliers elsewhere cannot widen.
    """
    key_expr = _place(key)
    range_col = unique_column_name("range", signed_df)
    shift_col = unique_column_name("shift", signed_df)
    initial_shift = _shift_for_width(
        F.abs(key_expr.cast("double")) / 2 ** (LEADING_BITS - 1)
    )
    # Subrange sizes are uneven. Target well below the limit so the larger ones do not need another level.
    subrange_count = least(col("size") / (LEAF_ROWS / 4), lit(2**FAN_OUT_BITS))
    next_shift = _shift_for_width(col("spread") / subrange_count)
    # A subrange is identified by a hash of its parent range and its key prefix.
    subrange_id = xxhash64(
        range_col, call_function("shiftright", key_expr, col(shift_col))
    )
    candidates = signed_df.withColumns(
        {range_col: initial_shift, shift_col: initial_shift}
    )
    typical_size = math.inf
    while typical_size > LEAF_ROWS:
        bucketed = candidates.withColumn(range_col, subrange_id).drop(shift_col)
        range_stats = bucketed.groupBy(range_col).agg(
            count("*").alias("size"),
            (F.max(key_expr) - F.min(key_expr)).alias("spread"),
            _is_digest_zero(signed_df, sign_col).alias("agrees"),
        )
        mismatched_ranges, metrics = materialize_with_metrics(
            range_stats.filter("NOT agrees"),
            count=count("*"),
            typical_size=expr("sum(if(spread = 0, 0, pow(size, 2))) / sum(size)"),
        )
        if metrics["count"] > sizing.BROADCAST_ROWS:
            break
        candidates = bucketed.join(
            broadcast(mismatched_ranges.select(range_col, next_shift.alias(shift_col))),
            range_col,
        )
        typical_size = metrics["typical_size"] or 0
    return candidates.drop(range_col, shift_col)


def apply_difference(
    old: DataFrame, difference: DataFrame, key: str = "id"
) -> DataFrame:
    """Reconstruct the new table from the old table and their ``bag_difference``.

    Raises ``PatchError`` if a row's count in ``old`` does not match its ``num_old`` in the difference.
    """
    columns = list(map(quoted, old.columns))
    temp_col = unique_column_name("touched", old)
    changed_keys, key_count = materialize_with_count(
        difference.select(_place(key).alias(temp_col)).distinct()
    )
    changed_keys = broadcast_if_few_rows(changed_keys, key_count)
    join_condition = _place(key) == col(temp_col)
    combined = old.join(changed_keys, join_condition, "left_semi").unionByName(
        difference, allowMissingColumns=True
    )
    existing_count = count_if(col("num_old").isNull())
    row_counts = combined.groupBy(columns).agg(
        coalesce(F.max("num_new"), existing_count).alias("num_new"),
        (F.max("num_old") != existing_count).alias(temp_col),
    )
    row_counts, metrics = materialize_with_metrics(
        row_counts, conflicts=count_if(temp_col)
    )
    if metrics["conflicts"]:
        raise PatchError(
            f"{metrics['conflicts']} rows do not have the number of copies that the patch expects"
        )
    # Explode in two steps to bound the array size for heavily duplicated rows.
    chunks = row_counts.filter("num_new > 0").withColumn(
        temp_col, expr(f"explode(sequence(num_new, 1, -{_COPIES_PER_ROW}))")
    )
    replicated = chunks.withColumn(
        temp_col, expr(f"explode(sequence(1, least({temp_col}, {_COPIES_PER_ROW})))")
    )
    return old.join(changed_keys, join_condition, "left_anti").union(
        replicated.select(columns)
    )


def table_digest(rows: DataFrame) -> list[int]:
    """Return a checksum of a table's rows, including duplicates, that is independent of row order and partitioning."""
    hash_sums = (
        F.sum(row_hash.cast("decimal(19)")) for row_hash in _row_hashes(rows.columns)
    )
    return [int(total or 0) for total in rows.agg(count("*"), *hash_sums).first()]


def _place(key: str) -> Column:
    return coalesce(col(key).cast("bigint"), lit(0))


def _shift_for_width(width: Column) -> Column:
    """Return the right shift that buckets ids into ranges no wider than ``width``, with a minimum of one id each."""
    return log2(greatest(width, lit(1))).cast("int")


def _row_hashes(columns: list[str]) -> list[Column]:
    values = [col(quoted(column)) for column in columns]
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    return [
        xxhash64(lit(seed), *values, *(value.isNull() for value in values))
        for seed in range(2)
    ]


def _is_digest_zero(signed_df: DataFrame, sign_col: str) -> Column:
    """Return whether a group's signed digest is zero. A sum that overflows is treated as a mismatch."""
    hashes = _row_hashes([column for column in signed_df.columns if column != sign_col])
    hash_halves = [
        shiftright(half, 32)
        for row_hash in hashes
        for half in (row_hash, shiftleft(row_hash, 32))
    ]
    return least(*(try_sum(col(sign_col) * half).eqNullSafe(0) for half in hash_halves))
