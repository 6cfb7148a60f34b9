"""Salted joins for skewed data, where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and it detects
skew from input bytes rather than output rows per key. Joins against an aggregate and many-to-many joins
therefore use this module to salt their hot keys.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from streetmill.operators.columns import hashable_columns, unique_column_name
from streetmill.operators.sizing import has_small_input, input_bytes
from streetmill.sources.scratch import materialize_with_count, scratch_folder

# Maximum rows of one key per salt bucket: the default, and a lower limit for many-to-many joins.
LANE_ROWS = 100_000
PAIRING_LANE_ROWS = 2_000

# Any key ranked beyond this limit has less than 1/10,000 of the rows, and therefore of a self-join's output.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096

_SAMPLES_PER_BUCKET = 40
_LANES = "_lanes"

_hot_key_cache: deque[tuple[tuple, DataFrame | None]] = deque(maxlen=16)


def heavy_keys(
    rows: DataFrame, keys: Sequence[str], lane_rows: int | None = None
) -> DataFrame | None:
    """Return the hot keys (more than about ``lane_rows`` rows each) with a broadcast hint, or None if there are none.

    Counts are estimated from a sample. They only affect how work is distributed, never the join result.
    """
    if has_small_input(rows):
        return None
    lane_rows = lane_rows or LANE_ROWS
    samples_per_bucket = min(lane_rows, _SAMPLES_PER_BUCKET)
    sampled_keys = rows.select(*keys).sample(
        fraction=samples_per_bucket / lane_rows, seed=0
    )
    bucket_counts = sampled_keys.groupBy(*keys).agg(
        ceil(F.count("*") / samples_per_bucket).alias(_LANES)
    )
    # Joins in one query often check the same keys of the same table. A cached result lives as long as its scratch folder.
    cache_key = (
        scratch_folder(rows.sparkSession),
        bucket_counts.semanticHash(),
        input_bytes(rows),
        bucket_counts.schema.json(),
    )
    cache = dict(tuple(_hot_key_cache))
    if cache_key not in cache:
        hot_keys, count = materialize_with_count(
            bucket_counts.filter(f"{_LANES} > 1").sort(desc(_LANES)).limit(MAX_HOT_KEYS)
        )
        cache[cache_key] = broadcast(hot_keys) if count else None
        _hot_key_cache.append((cache_key, cache[cache_key]))
    return cache[cache_key]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
    lane_rows: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting any hot keys on the left side.

    The left rows of a hot key are distributed across salt buckets and its right rows are replicated to each
    bucket. Other keys are joined as usual. If ``left`` is expensive to compute, pass a cheaper DataFrame with
    the same hot keys as ``sized_by``. Non-key columns may have any names and types.
    """
    on = list(on)
    hot_keys = heavy_keys(left if sized_by is None else sized_by, on, lane_rows)
    if hot_keys is None:
        return left.join(right, on, how)
    buckets_column, salt_column = (
        unique_column_name(name, left, right) for name in (_LANES, "_lane")
    )
    hot_keys = hot_keys.withColumnRenamed(_LANES, buckets_column)
    num_buckets = least(coalesce(col(buckets_column), lit(1)), lit(MAX_SALT_BUCKETS))
    # Null keys never match, so their rows can go to any bucket without replicating the right side.
    num_left_buckets = when(
        greatest(lit(False), *map(isnull, on)), MAX_SALT_BUCKETS
    ).otherwise(num_buckets)
    # Hash the partition id and row content, so exact duplicates spread out but task retries produce the same salt.
    row_hash = xxhash64(spark_partition_id(), *hashable_columns(left))
    salted_left = left.join(hot_keys, on, "left").withColumn(
        salt_column,
        when(num_left_buckets > 1, pmod(row_hash, num_left_buckets)).otherwise(0),
    )
    replicated_right = right.join(hot_keys, on, "left").withColumn(
        salt_column, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_left.drop(buckets_column)
        .join(replicated_right.drop(buckets_column), [*on, salt_column], how)
        .drop(salt_column)
    )


def pairing_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted many-to-many inner join, using smaller salt buckets because each row may have many matches."""
    return salted_join(left, right, on, sized_by=sized_by, lane_rows=PAIRING_LANE_ROWS)
