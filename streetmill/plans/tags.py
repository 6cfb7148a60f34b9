"""Tag usage queries over the stored map."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    translate,
    when,
)

from streetmill.functions.text import normalize_nfc, lower_case
from streetmill.operators.sizing import broadcast_if_small
from streetmill.operators.spelling import find_most_frequent_similar_name
from streetmill.operators.tag_queries import has_key, filter_matching_element_tags
from streetmill.sources.scratch import materialize, materialize_with_count
from streetmill.sources.tables import Tables


def search_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tags of wheelchair-accessible cafes and restaurants, for both nodes and ways."""
    key, value = col("tag_key"), col("tag_value")
    conditions = [
        value.isin("cafe", "restaurant"),
        (key == "wheelchair") & (value == "yes"),
    ]
    return filter_matching_element_tags(
        Tables(spark, data_dir).tags(), conditions, by=["kind", "id"]
    )


def tag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag key: counts of rows, elements, missing and distinct values, plus the most frequent value."""
    group_keys = ["kind", "tag_type", "tag_key"]
    tags = (
        Tables(spark, data_dir)
        .tags()
        .filter(col("tag_type").isNotNull() & col("tag_key").isNotNull())
    )
    key_counts = tags.groupBy(group_keys).agg(
        count("*").alias("row_count"), count_distinct("id").alias("elements")
    )
    has_value = col("tag_value") != ""
    most_frequent = F.min(
        when(has_value, struct((-col("count")).alias("rank"), "tag_value"))
    )
    value_stats = (
        tags.groupBy(*group_keys, "tag_value")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum(when(has_value, 0).otherwise(col("count"))).alias("missing_values"),
            count_if(has_value).alias("distinct_values"),
            most_frequent["tag_value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )
    return key_counts.join(value_stats, group_keys)


def frequent_key_sets(
    spark: SparkSession, data_dir: str, support_denominator: int = 100
) -> DataFrame:
    """Find key sets that co-occur on at least two nodes and at least ``1 / support_denominator`` of tagged nodes."""
    item = concat("tag_type", lit(":"), "tag_key").alias("item")
    items = materialize(
        Tables(spark, data_dir)["nodes_tags"].select("id", item).dropna().distinct()
    )
    node_count = items.select("id").distinct().count()
    min_count = max(2, math.ceil(node_count / support_denominator))

    # A frequent itemset contains only frequent keys. Pruning the others bounds the size of every basket.
    frequent_items = materialize(
        items.groupBy("item").count().filter(col("count") >= min_count)
    )
    filtered_items = items.join(broadcast_if_small(frequent_items), "item", "left_semi")
    baskets, basket_count = materialize_with_count(
        filtered_items.groupBy("id").agg(collect_list("item").alias("items"))
    )
    if not basket_count:
        return spark.createDataFrame(
            [], "items array<string>, num bigint, support double"
        )
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.select(
        sort_array("items").alias("items"),
        col("freq").alias("num"),
        (col("freq") / node_count).alias("support"),
    )


def name_variants(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """Find likely spelling variants of more frequent names, with the most frequent match as the ``suggestion``.

    Names match if their edit distance is at most one, ignoring case, spaces, hyphens and Unicode normalization form.
    """
    tags = Tables(spark, data_dir).tags().filter(has_key("name"))
    name_counts = tags.groupBy(col("tag_value").alias("name")).agg(
        count("*").alias("num")
    )
    normalized_names = name_counts.withColumn(
        "form", translate(lower_case(normalize_nfc(col("name"))), " -", "")
    )
    matched_names = find_most_frequent_similar_name(
        normalized_names.filter(length("form") >= min_length)
    )
    return matched_names.filter(col("suggestion_num") > col("num"))
