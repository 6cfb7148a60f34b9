"""As-of (point-in-time) join that avoids pairing each row with every earlier state.

Both sides are unioned and sorted by key and time, and a running maximum carries the preferred state forward. Skewed
keys are range-partitioned by time so that several tasks sort them, and each partition is seeded with the preferred
state from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, xxhash64

from streetmill.operators.columns import hashable_columns, quoted, unique_column_name
from streetmill.operators.shaping import union_by_name
from streetmill.operators.sizing import materialize_if_large
from streetmill.operators.skew import heavy_keys
from streetmill.sources.scratch import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    output_col: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to one right row with the same join keys and an equal or earlier ``time_col``.

    The match is added as the struct ``output_col``. It is the latest eligible row or, if ``prefer`` is given, the one
    with the greatest values in those columns, so a late-arriving state need not override a newer one. The remaining
    columns break ties. The struct is null if there is no match, or if a join key or the time is null. Every left row
    appears exactly once in the result.
    """
    on = list(on)
    is_left_col, partition_col = (
        unique_column_name(name, left) for name in ("asks", "slice_no")
    )
    fields = [
        column
        for column in dict.fromkeys([*prefer, time_col, *right.columns])
        if column not in on
    ]
    states = (
        right.dropna(subset=[*on, time_col])
        .groupBy(*on, time_col)
        .agg(F.max(struct(*fields)).alias(output_col))
    )
    combined = materialize_if_large(
        union_by_name([left.withColumn(is_left_col, lit(True)), states])
    ).withColumn(partition_col, lit(0))

    if (skewed_keys := heavy_keys(combined, on)) is not None:
        key_col = unique_column_name("heavy", combined)
        skewed_keys = skewed_keys.select(struct(*on).alias(key_col))
        is_skewed = struct(*on) == col(key_col)
        # Break time ties by hashing the row and its input partition, so even exact duplicates spread across partitions.
        skewed_rows = combined.join(skewed_keys, is_skewed, "left_semi").withColumn(
            partition_col, spark_partition_id()
        )
        repartitioned = skewed_rows.repartitionByRange(
            *on, time_col, is_left_col, xxhash64(partition_col, *hashable_columns(left))
        )
        with_partition_ids = materialize(
            repartitioned.withColumn(partition_col, spark_partition_id())
        )
        # Each key has at most one seed row per shuffle partition. Seed rows have a null time, so they sort first.
        preceding_window = (
            Window.partitionBy(on)
            .orderBy(partition_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_rows = with_partition_ids.groupBy(*on, partition_col).agg(
            F.max(F.max(output_col)).over(preceding_window).alias(output_col)
        )
        combined = union_by_name(
            [
                combined.join(skewed_keys, is_skewed, "left_anti"),
                with_partition_ids,
                seed_rows,
            ]
        )

    running_window = (
        Window.partitionBy(*on, partition_col)
        .orderBy(time_col, is_left_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(output_col, F.max(output_col).over(running_window))
        .filter(is_left_col)
        .select(*map(quoted, left.columns), output_col)
    )
