"""Way geometry and road network queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, regexp_extract, when

from streetmill.functions.geo import z_order
from streetmill.model import DEFAULT_TAG_TYPE
from streetmill.operators.components import connected_components
from streetmill.operators.crossings import find_segment_crossings
from streetmill.operators.ordering import with_group_index
from streetmill.operators.paths import MAX_PARTITION_EDGES, find_nearest_sources
from streetmill.operators.skew import salted_join
from streetmill.operators.tag_queries import has_key, has_tag, pivot_tags
from streetmill.operators.ways import (
    measure_stretches,
    measure_ways,
    get_way_members,
    get_road_ids,
    find_shared_nodes,
    build_way_points,
    with_stretches,
)
from streetmill.sources.scratch import materialize
from streetmill.sources.tables import Tables

KM_PER_MILE = 1.609344


def _road_points(tables: Tables) -> DataFrame:
    return build_way_points(
        tables["ways_nodes"], tables["nodes"], only=get_road_ids(tables["ways_tags"])
    )


def way_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point count, missing point count, closed flag, length and bounding box of every stored way."""
    tables = Tables(spark, data_dir)
    way_metrics = measure_ways(build_way_points(tables["ways_nodes"], tables["nodes"]))
    all_ways = (
        tables["ways"]
        .select("id")
        .join(way_metrics, "id", "left")
        .fillna(False, "is_closed")
    )
    count_columns = ("point_count", "missing_count")
    return all_ways.withColumns(
        {name: coalesce(name, lit(0)).cast("int") for name in count_columns}
    )


def speed_kmh(maxspeed: Column) -> Column:
    """Parse a speed limit such as ``50``, ``50 km/h`` or ``30 mph`` into km/h. Other formats return null."""
    speed = regexp_extract(maxspeed, r"\A([0-9]{1,3})(?: km/h| mph)?\z", 1).try_cast(
        "int"
    )
    return when(
        maxspeed.endswith("mph"), F.round(speed * KM_PER_MILE).cast("int")
    ).otherwise(speed)


def road_length_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road count, count with a known length (``measured``) and total length per class and speed limit."""
    tables = Tables(spark, data_dir)
    pivoted_tags = pivot_tags(
        tables["ways_tags"], highway=has_key("highway"), maxspeed=has_key("maxspeed")
    )
    roads = pivoted_tags.filter(col("highway").isNotNull()).join(
        tables["ways"], "id", "left_semi"
    )
    road_metrics = roads.join(measure_ways(_road_points(tables)), "id", "left")
    return road_metrics.groupBy(
        "highway", speed_kmh(col("maxspeed")).alias("speed_kmh")
    ).agg(
        count("*").alias("roads"),
        count("length_m").alias("measured"),
        coalesce(F.sum("length_m") / 1000, lit(0.0)).alias("length_km"),
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with its connected component, to identify disconnected parts of the network."""
    tables = Tables(spark, data_dir)
    roads = get_road_ids(tables["ways_tags"])
    members = get_way_members(tables["ways_nodes"], roads).select("node_id", "id")
    # Linking each road at a junction to the lowest road ID gives the same connectivity as linking every pair.
    junctions = members.groupBy("node_id").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    edges = salted_join(
        members,
        junctions.filter("first < last"),
        ["node_id"],
        sized_by=tables["ways_nodes"],
    )
    components = connected_components(edges.filter("id != first").select("id", "first"))
    return roads.join(components, col("id") == col("vertex"), "left").select(
        "id",
        coalesce("component", "id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def distance_to_bus_stop(
    spark: SparkSession, data_dir: str, district_links: int = MAX_PARTITION_EDGES
) -> DataFrame:
    """Return the network distance to the nearest bus stop for each road node with coordinates, or null if unreachable.

    Roads are undirected, and a node without coordinates splits its road. The shortest-path search runs only on
    junctions and stops. Each intermediate node then uses whichever endpoint of its stretch gives the shorter path.
    """
    tables = Tables(spark, data_dir)
    located_points = _road_points(tables).filter("lat IS NOT NULL")
    points = materialize(
        located_points.withColumn("next", expr("nvl2(next.lat, next, NULL)"))
    )
    stops = (
        tables["nodes_tags"]
        .filter(has_tag("highway", "bus_stop"))
        .selectExpr("id AS node_id")
    )
    edges = materialize(with_stretches(points, find_shared_nodes(points).union(stops)))
    stretches = materialize(
        measure_stretches(edges, start=F.min("along"), curve=F.min(z_order()))
    )
    distances = materialize(
        find_nearest_sources(stretches, stops, ["curve", "stretch"], district_links)
    )

    endpoints = stretches.selectExpr(
        "stretch",
        "start",
        "stack(2, node_id, 0D, next_id, length) AS (node_id, exit_at)",
    )
    endpoint_distances = salted_join(endpoints, distances, ["node_id"]).drop("node_id")
    intermediate_distances = salted_join(
        edges, endpoint_distances, ["stretch"]
    ).selectExpr("node_id", "distance + abs(double(along - start) - exit_at)", "source")
    # Include every stop at distance zero, even if it has no edges.
    candidates = distances.union(intermediate_distances).union(
        stops.selectExpr("node_id", "0D", "node_id")
    )
    nearest = candidates.groupBy("node_id").agg(
        expr("min(struct(distance AS distance_m, source AS stop_id)) AS label")
    )
    return (
        points.select("node_id")
        .distinct()
        .join(nearest, "node_id", "left")
        .select("node_id", "label.*")
    )


def check_road_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points where two roads cross without a shared node, which prevents a route planner from turning there.

    Bridges and tunnels are excluded. Each segment is numbered by the index of its first point within the road.
    Segments never connect to or skip over a node without coordinates.
    """
    tables = Tables(spark, data_dir)
    tags = tables["ways_tags"]
    members = tables["ways_nodes"]
    is_bridge_or_tunnel = (col("tag_type") == DEFAULT_TAG_TYPE) & expr(
        "tag_key IN ('bridge', 'tunnel') AND tag_value != 'no'"
    )
    roads = get_road_ids(tags).join(
        tags.filter(is_bridge_or_tunnel).select("id").distinct(), "id", "left_anti"
    )
    points = build_way_points(members, tables["nodes"], roads)
    indexed_points = with_group_index(
        points, ["id"], ["member_pos", "node_id"], "segment_no", sized_by=members
    )
    return find_segment_crossings(
        indexed_points.withColumn("segment_no", col("segment_no").cast("int"))
    )
