"""Convert the stored roads into graph vertices and edges for a route planner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from streetmill.operators.skew import salted_join
from streetmill.operators.tag_queries import has_key, pivot_tags
from streetmill.operators.ways import (
    measure_stretches,
    find_shared_nodes,
    build_way_points,
    with_stretches,
)
from streetmill.plans.roads import speed_kmh
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables

# ``oneway`` tag values that restrict travel to the way's node order (forward) or to the opposite direction (reverse).
ONEWAY_FORWARD_VALUES = ("yes", "true", "1")
ONEWAY_REVERSE_VALUE = "-1"


def build_routing_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split roads at junctions and publish one directed edge per stretch and allowed direction.

    Roads with fewer than two points are ignored. A junction is a road endpoint or a node that roads reference more
    than once. The returned ``edges`` table has each stretch's endpoints, length, road class and speed limit; the length
    is null if any of its nodes lacks coordinates. The ``vertices`` table has the junctions and their stored coordinates.
    """
    tables = Tables(spark, data_dir)
    way_tags = pivot_tags(
        tables["ways_tags"],
        **{key: has_key(key) for key in ("highway", "maxspeed", "oneway")},
    )
    has_two_points = expr(
        "min(member_pos) < max(member_pos) OR min(node_id) < max(node_id) AS has_two_points"
    )
    valid_ways = (
        tables["ways_nodes"]
        .groupBy("id")
        .agg(has_two_points)
        .filter("has_two_points")
        .join(tables["ways"], "id")
    )
    roads = materialize(
        way_tags.filter("highway IS NOT NULL").join(valid_ways, "id", "left_semi")
    )
    points = materialize(
        build_way_points(tables["ways_nodes"], tables["nodes"], only=roads)
    )
    stretches = materialize(
        measure_stretches(with_stretches(points, find_shared_nodes(points)))
    )

    road_attributes = roads.join(
        stretches.groupBy("id").agg(F.min("stretch").alias("first_stretch")), "id"
    )
    oneway = col("oneway")
    oneway_directions = when(oneway.isin(*ONEWAY_FORWARD_VALUES), lit([True])).when(
        oneway == ONEWAY_REVERSE_VALUE, lit([False])
    )
    directed_stretches = salted_join(stretches, road_attributes, ["id"]).withColumn(
        "is_forward", explode(oneway_directions.otherwise(lit([True, False])))
    )
    edges = directed_stretches.withColumn(
        "speed_kmh", speed_kmh(col("maxspeed"))
    ).selectExpr(
        "id AS way_id",
        "int(stretch - first_stretch) AS stretch_no",
        "is_forward",
        "if(is_forward, node_id, next_id) AS from_node",
        "if(is_forward, next_id, node_id) AS to_node",
        "length AS length_m",
        "highway",
        "speed_kmh",
    )
    junctions = stretches.selectExpr(
        "explode(array(node_id, next_id)) AS id"
    ).distinct()
    vertices = junctions.join(tables["nodes"].select("id", "lat", "lon"), "id", "left")
    store = TableStore(spark, output_path(spark, output, "routing-graph"))
    return store.commit({"edges": edges, "vertices": vertices}).read("edges")
