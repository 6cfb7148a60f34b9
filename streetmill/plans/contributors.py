"""Contributor statistics by user, month and changeset, based on each stored element's last edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    unix_seconds,
    when,
)

from streetmill.functions.geo import is_located
from streetmill.functions.times import parse_timestamp, extract_year_month, utc_text
from streetmill.operators.ordering import with_running_totals
from streetmill.sources.scratch import materialize_with_metrics
from streetmill.sources.tables import Tables, union_nodes_and_ways


def kind_counts() -> list[Column]:
    """Return the ``node_count`` and ``way_count`` aggregate expressions over the ``kind`` column."""
    return [
        count_if(col("kind") == kind).alias(f"{kind}_count") for kind in ("node", "way")
    ]


def contributor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per user id, ranked by element count, with the cumulative share of elements."""
    elements = Tables(spark, data_dir).elements().filter(col("uid").isNotNull())
    edit_time = parse_timestamp(col("edited_at"))
    per_changeset = elements.groupBy("uid", "changeset", "user_name").agg(
        *kind_counts(), F.min(edit_time).alias("first"), F.max(edit_time).alias("last")
    )
    profiles = per_changeset.groupBy("uid").agg(
        expr("sort_array(collect_set(nullif(user_name, '')))").alias("user_names"),
        F.sum("node_count").alias("node_count"),
        F.sum("way_count").alias("way_count"),
        count_distinct("changeset").alias("changeset_count"),
        utc_text(F.min("first")).alias("first_edit"),
        utc_text(F.max("last")).alias("last_edit"),
    )
    element_count = col("node_count") + col("way_count")
    profiles, metrics = materialize_with_metrics(
        profiles, total=coalesce(F.sum(element_count), lit(1))
    )
    ranked = with_running_totals(
        profiles,
        [element_count.desc(), "uid"],
        rank=lit(1),
        cumulative_share=element_count,
    )
    return ranked.withColumn(
        "cumulative_share", col("cumulative_share") / metrics["total"]
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count elements, users and new users by month of last edit, with a running total of elements."""
    elements = Tables(spark, data_dir).elements()
    per_user = elements.groupBy(
        extract_year_month(col("edited_at")).alias("month"), "uid"
    ).agg(*kind_counts())
    # Both windows hold at most one row per month in each partition, regardless of element counts.
    first_month = F.min("month").over(Window.partitionBy("uid"))
    per_month = (
        per_user.withColumn(
            "is_new", col("uid").isNotNull() & (col("month") == first_month)
        )
        .filter(col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("node_count").alias("node_count"),
            F.sum("way_count").alias("way_count"),
            count("uid").alias("users"),
            count_if("is_new").alias("new_users"),
        )
    )
    running_total = F.sum(col("node_count") + col("way_count")).over(
        Window.orderBy("month")
    )
    return per_month.withColumn("running_total", running_total)


def changeset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each changeset's author, size, bounding box and duration, to find bulk imports and wide-area edits."""
    tables = Tables(spark, data_dir)
    null_coord = lit(None).cast("double")
    elements = union_nodes_and_ways(
        tables["nodes"],
        tables["ways"].withColumns({"lat": null_coord, "lon": null_coord}),
    )
    lat = when(is_located(), col("lat"))
    lon = when(is_located(), col("lon"))
    epoch_seconds = unix_seconds(parse_timestamp(col("edited_at")))
    per_changeset = elements.filter(col("changeset").isNotNull()).groupBy("changeset")
    return per_changeset.agg(
        F.min("uid").alias("uid"),
        *kind_counts(),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
        (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("seconds"),
    )
