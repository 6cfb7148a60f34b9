"""Geometry of stored ways. Each way is processed as one row per point and never collected into a single row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from streetmill.functions.geo import distance_m, is_located
from streetmill.model import DEFAULT_TAG_TYPE
from streetmill.operators.ordering import with_next, with_running_totals
from streetmill.operators.skew import salted_join


def get_located_nodes(nodes: DataFrame, id_column: str = "id") -> DataFrame:
    """Return the id, ``lat`` and ``lon`` of nodes with valid coordinates."""
    return nodes.filter(is_located()).select(col("id").alias(id_column), "lat", "lon")


def get_road_ids(ways_tags: DataFrame) -> DataFrame:
    """Return the distinct ids of ways that have a ``highway`` tag, regardless of its value."""
    return (
        ways_tags.filter(
            (col("tag_type") == DEFAULT_TAG_TYPE) & (col("tag_key") == "highway")
        )
        .select("id")
        .distinct()
    )


def get_way_members(ways_nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the member rows of the given ways."""
    return salted_join(ways_nodes, ways.select("id"), ["id"], "left_semi")


def build_way_points(
    ways_nodes: DataFrame, nodes: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return each distinct member row with its ``lat``, ``lon`` and the way's ``next`` point as a struct.

    Points are ordered by member position, then node id. Coordinates are null if a node has no valid location.
    ``only`` restricts the result to the ways whose ``id`` it contains.
    """
    members = ways_nodes if only is None else get_way_members(ways_nodes, only)
    points = salted_join(
        members,
        get_located_nodes(nodes, "node_id"),
        ["node_id"],
        "left",
        sized_by=ways_nodes,
    )
    return with_next(
        points,
        ["id"],
        ["member_pos", "node_id"],
        ["node_id", "lat", "lon"],
        sized_by=ways_nodes,
    )


def measure_ways(points: DataFrame) -> DataFrame:
    """Compute the point count, missing count, closed flag, length and bounding box of each way that has points.

    The length is null if any point lacks coordinates, since a partial sum would understate it.
    """
    missing_count = count_if(col("lat").isNull())
    sort_key = struct("member_pos", "node_id")
    is_closed = (count("*") >= 4) & (
        F.min(sort_key)["node_id"] == F.max(sort_key)["node_id"]
    )
    return points.groupBy("id").agg(
        count("*").alias("point_count"),
        missing_count.alias("missing_count"),
        is_closed.alias("is_closed"),
        when(
            missing_count == 0, F.sum(distance_m("lat", "lon", "next.lat", "next.lon"))
        ).alias("length_m"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


def find_shared_nodes(points: DataFrame) -> DataFrame:
    """Return each ``node_id`` referenced by more than one point."""
    return points.groupBy("node_id").count().filter("count > 1").select("node_id")


def with_stretches(points: DataFrame, split_nodes: DataFrame) -> DataFrame:
    """Return the ``build_way_points`` rows that have a next point, adding a ``stretch`` id and an ``along`` offset.

    A stretch ends at each node in ``split_nodes`` and at each point without a successor. Stretch ids are
    consecutive. ``along`` is the cumulative distance in metres from an arbitrary origin, stored as a decimal so that
    differences stay exact regardless of map size.
    """
    flagged = salted_join(
        points,
        split_nodes.distinct().withColumn("is_cut", lit(True)),
        ["node_id"],
        "left",
    )
    length = coalesce(_link_length(), lit(0)).cast("decimal(24, 12)")
    is_start = expr("int(is_cut IS NOT NULL OR next IS NULL)")
    with_totals = with_running_totals(
        flagged, ["id", "member_pos", "node_id"], stretch=is_start, along=length
    )
    return (
        with_totals.filter("next IS NOT NULL")
        .withColumn("along", col("along") - length)
        .drop("is_cut")
    )


def measure_stretches(links: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate links by ``id`` and ``stretch`` into endpoints (``node_id``, ``next_id``) and a ``length``.

    The length is null if any point of the stretch lacks coordinates.
    """
    sort_key = struct("member_pos", "node_id")
    return links.groupBy("id", "stretch").agg(
        min_by("node_id", sort_key).alias("node_id"),
        max_by("next.node_id", sort_key).alias("next_id"),
        when(count(_link_length()) == count("*"), F.sum(_link_length())).alias(
            "length"
        ),
        *(value.alias(name) for name, value in aggregates.items()),
    )


def _link_length() -> Column:
    return distance_m("lat", "lon", "next.lat", "next.lon")
