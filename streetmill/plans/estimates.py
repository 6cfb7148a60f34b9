"""Approximate aggregations using fixed-size sketches, for when exact counts would shuffle too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    left,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    substr,
    substring,
    substring_index,
    xxhash64,
)

from streetmill.functions.times import extract_year_month
from streetmill.sources.scratch import output_path
from streetmill.sources.store import publish_table
from streetmill.sources.tables import Tables

# 2^14 registers give a standard error below 1% in at most 8 KB per sketch.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# Global sketches are first merged in this many groups, so that no single task receives one from every input split.
_MERGE_GROUPS = 64


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def monthly_user_sketches(elements: DataFrame) -> DataFrame:
    """Count ``elements`` and build an HLL ``sketch`` of users per ``month``. Invalid timestamps get a null month."""
    per_month = elements.filter(col("uid").isNotNull()).groupBy(
        extract_year_month(col("edited_at")).alias("month")
    )
    return per_month.agg(
        count("*").alias("elements"),
        hll_sketch_agg("uid", _LOG_REGISTERS).alias("sketch"),
    )


def merge_user_sketches(sketches: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Roll up monthly sketches into element counts and estimated distinct users, without rescanning the source."""
    return sketches.groupBy(*group_columns).agg(
        coalesce(F.sum("elements"), lit(0)).alias("elements"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )


def approx_unique_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per month, per year and overall (``all``), and publish the monthly sketches."""
    monthly = monthly_user_sketches(Tables(spark, data_dir).elements())
    sketches = publish_table(
        monthly, output_path(spark, output, "user-sketches"), "monthly_users"
    )
    periods = explode(array("month", substring("month", 1, 4)))
    per_period = merge_user_sketches(
        sketches.filter(col("month").isNotNull()).withColumn("period", periods),
        "period",
    )
    return per_period.unionByName(
        merge_user_sketches(sketches).withColumn("period", lit("all"))
    )


def _non_null_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .tags()
        .filter(col("tag_key").isNotNull() & col("tag_value").isNotNull())
    )


def approx_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per tag key, to distinguish categorical keys from free text."""
    # Hash the values first because the sketch skips empty strings, which are valid values here.
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("tag_value"), _LOG_REGISTERS)
    )
    per_key = _non_null_tags(spark, data_dir).groupBy("tag_key")
    return per_key.agg(count("*").alias("row_count"), estimate.alias("distinct_values"))


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, inverse_support: int = 500
) -> DataFrame:
    """Find key-value pairs that make up at least ``1 / inverse_support`` of tag rows, with estimated counts.

    Runs in a single pass. There are no false negatives, and no pair below half the threshold is returned.
    """
    # Tracking 20 times as many pairs as can qualify bounds each count's error to a fifth of the threshold.
    max_items_tracked = 20 * inverse_support
    top_k = 2 * inverse_support
    pair = concat(length("tag_key").cast("string"), lit(":"), "tag_key", "tag_value")
    pairs = _non_null_tags(spark, data_dir).select(_merge_group(), pair.alias("pair"))
    partial_sketches = pairs.groupBy("merge_group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
    )
    # Combining zero sketches raises an error, so group by a constant to return no rows for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    candidates = merged.select(
        "rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )

    key_length = substring_index("item", ":", 1).cast("int")
    key_and_value = substr("item", instr("item", ":") + 1)
    return candidates.filter(
        col("count") >= 0.75 * col("rows") / inverse_support
    ).select(
        left(key_and_value, key_length).alias("tag_key"),
        substr(key_and_value, key_length + 1).alias("tag_value"),
        col("count").alias("num"),
    )


def approx_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of members per way, tags per node and tag value length, to help choose size limits."""
    tables = Tables(spark, data_dir)
    tags = tables["nodes_tags"]
    sizes = {
        "way_members": tables["ways_nodes"].groupBy("id").count(),
        "node_tags": tags.filter(col("id").isNotNull()).groupBy("id").count(),
        "value_length": tags.filter(col("tag_value").isNotNull()).select(
            length("tag_value").alias("count")
        ),
    }
    member_counts, tag_counts, lengths = (
        df.select(lit(name).alias("measure"), "count") for name, df in sizes.items()
    )
    estimates = percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    per_measure = member_counts.union(tag_counts).union(lengths).groupBy("measure")
    summary = per_measure.agg(
        count("*").alias("observations"), estimates.alias("estimates")
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percent", "estimate"
    )
    return summary.select("*", quantiles).select(
        "measure", "percent", "observations", "estimate"
    )
