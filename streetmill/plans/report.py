"""The fifteen standard queries on the stored map tables, available individually and as a combined report.

String comparisons are exact, keys match in any namespace, and duplicate rows are counted. Rankings exclude null
values and break ties by ascending value, so results are deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from streetmill.model import MapTables
from streetmill.operators.sizing import has_small_input
from streetmill.operators.tag_queries import (
    count_values_for_marker,
    most_frequent,
    filter_matching_element_tags,
    value_counts,
    get_value_pairs,
)
from streetmill.sources.files import run_concurrently
from streetmill.sources.scratch import materialize
from streetmill.sources.tables import Tables, table_parts_by_key, union_nodes_and_ways

# Tag value rankings: report section -> (table, tag key, row limit).
_RANKINGS = {
    "top_amenities": ("nodes_tags", "amenity", 10),
    "top_names": ("nodes_tags", "name", 20),
    "top_postal_codes": ("ways_tags", "postal_code", 20),
    "opening_hours_counts": ("nodes_tags", "opening_hours", None),
    "top_maxspeeds": ("nodes_tags", "maxspeed", 20),
}
_DINING_AMENITIES = ("cafe", "restaurant")


def _totals(tables: MapTables, anonymous_as_user: bool = False) -> DataFrame:
    # Union the three tables to count them in one aggregation and avoid a join.
    nodes = tables["nodes"].selectExpr("uid", "1 AS nodes", "0 AS ways", "0L AS tags")
    ways = tables["ways"].selectExpr("uid", "0", "1", "0")
    tags = tables["nodes_tags"].selectExpr("NULL", "0", "0", "count(tag_key)")
    per_user = (
        nodes.union(ways)
        .union(tags)
        .groupBy("uid")
        .sum("nodes", "ways", "tags")
        .toDF(*nodes.columns)
    )
    return per_user.selectExpr(
        "sum(nodes) AS node_count",
        "sum(ways) AS way_count",
        f"{'count_if(nodes + ways > 0)' if anonymous_as_user else 'count(uid)'} AS unique_users",
        "sum(tags) AS node_tag_count",
        "sum(nodes + ways) AS total_contributions",
    )


def _top_contributors(tables: MapTables) -> DataFrame:
    return most_frequent(
        union_nodes_and_ways(tables["nodes"], tables["ways"]), "user_name", 10
    )


def _top_keys(nodes_tags: DataFrame) -> DataFrame:
    return most_frequent(nodes_tags.filter("tag_key IS NOT NULL"), "tag_key", 10)


def _ranking(tables: MapTables, section: str) -> DataFrame:
    table, key, limit = _RANKINGS[section]
    return value_counts(tables[table], key, limit)


def _cafe_hours(parts: list[DataFrame]) -> DataFrame:
    return get_value_pairs(parts, "cafe", "opening_hours", "name")


def _node_tag_parts(tables: MapTables) -> list[DataFrame]:
    return table_parts_by_key("id", tables, "nodes_tags")


def _reduce_node_tags(tables: MapTables) -> tuple[DataFrame, list[DataFrame]]:
    """Reduce a large node tags table to pre-aggregated counts for rankings and filtered tags for dining queries."""
    nodes_tags = tables["nodes_tags"]
    parts = _node_tag_parts(tables)
    if has_small_input(nodes_tags):
        return nodes_tags, parts
    key, value = col("tag_key"), col("tag_value")
    ranked_value = when(
        key.isin([ranked_key for _, ranked_key, _ in _RANKINGS.values()]), value
    ).alias("tag_value")
    tag_counts = nodes_tags.groupBy(key, ranked_value).agg(count("*").alias("copies"))
    is_relevant = value.isin(*_DINING_AMENITIES) | key.isin(
        "name", "opening_hours", "wheelchair"
    )
    filtered_parts = (
        tags.filter(is_relevant).select("id", key, value) for tags in parts
    )
    dining_tags = reduce(
        DataFrame.union,
        (
            filter_matching_element_tags(tags, [value.isin(*_DINING_AMENITIES)])
            for tags in filtered_parts
        ),
    )
    tag_counts, dining_tags = run_concurrently(
        nodes_tags.sparkSession, materialize, [tag_counts, dining_tags]
    )
    return tag_counts, [dining_tags]


def full_report(tables: MapTables, anonymous_as_user: bool = False) -> DataFrame:
    """Return all fifteen results as ``section``, ``label``, ``detail`` and ``num`` rows; unused columns are null.

    Set ``anonymous_as_user`` to match legacy reports, which counted all edits without a user id as one extra user.
    """
    ranking_tags, dining_parts = _reduce_node_tags(tables)
    ranking_tables = {"nodes_tags": ranking_tags, "ways_tags": tables["ways_tags"]}
    totals = _totals(tables, anonymous_as_user)

    def to_report_rows(
        df: DataFrame, section: str, label_column: str = "tag_value"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{section}' AS section",
            f"{label_column} AS label",
            "string(NULL) AS detail",
            "num",
        )

    sections = [
        to_report_rows(_top_contributors(tables), "top_contributors", "user_name"),
        to_report_rows(_top_keys(ranking_tags), "top_keys", "tag_key"),
        *(
            to_report_rows(_ranking(ranking_tables, section), section)
            for section in _RANKINGS
        ),
        *(
            to_report_rows(
                count_values_for_marker(dining_parts, amenity, "wheelchair"),
                f"{amenity}_wheelchair",
            )
            for amenity in _DINING_AMENITIES
        ),
        _cafe_hours(dining_parts).selectExpr(
            "'cafe_opening_hours'", "name", "opening_hours", "NULL"
        ),
        totals.unpivot([], totals.columns, "section", "num").selectExpr(
            "section", "NULL", "NULL", "num"
        ),
    ]
    return reduce(DataFrame.union, sections)


def report_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables and run all fifteen queries, returning one row per report line."""
    return full_report(Tables(spark, data_dir))


def map_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of nodes, ways, distinct user ids, node tags and contributions."""
    return _totals(Tables(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten user names with the most nodes and ways. Anonymous edits are grouped under a null name."""
    return _top_contributors(Tables(spark, data_dir))


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tag keys on nodes."""
    return _top_keys(Tables(spark, data_dir)["nodes_tags"])


def top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent amenities on nodes."""
    return _ranking(Tables(spark, data_dir), "top_amenities").select(
        lit("amenity").alias("tag_key"), "*"
    )


def top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent names on nodes."""
    return _ranking(Tables(spark, data_dir), "top_names")


def top_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent ``postal_code`` values on ways, excluding address postcodes."""
    return _ranking(Tables(spark, data_dir), "top_postal_codes")


def opening_hours_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw opening-hours value on nodes, most frequent first."""
    return _ranking(Tables(spark, data_dir), "opening_hours_counts")


def top_maxspeeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent raw speed limit values on nodes."""
    return _ranking(Tables(spark, data_dir), "top_maxspeeds")


def cafe_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (opening hours, name) pairs of nodes with any tag whose value is ``cafe``."""
    return _cafe_hours(_node_tag_parts(Tables(spark, data_dir)))


def cafe_wheelchair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wheelchair values of cafes. A node tagged ``cafe`` under two keys is counted twice."""
    return count_values_for_marker(
        _node_tag_parts(Tables(spark, data_dir)), "cafe", "wheelchair"
    )


def restaurant_wheelchair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wheelchair values of restaurants. A node tagged ``restaurant`` under two keys is counted twice."""
    return count_values_for_marker(
        _node_tag_parts(Tables(spark, data_dir)), "restaurant", "wheelchair"
    )
