"""Assemble the member ways of relations into rings, and rings into polygons with holes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lead,
    posexplode,
    radians,
    sin,
    sort_array,
    struct,
)

from streetmill.functions.geo import EARTH_RADIUS_M, distance_m
from streetmill.operators.polygons import points_in_rings
from streetmill.operators.sizing import materialize_if_large
from streetmill.operators.skew import salted_join

RING_KEY = ["relation_id", "ring"]

_PLACEMENT_TYPE = pa.struct(
    {
        "member_pos": pa.int32(),
        "ring": pa.int32(),
        "step": pa.int32(),
        "backwards": pa.bool_(),
    }
)


def stitch_rings(
    ways: Sequence[tuple[int, str, str]],
) -> Iterator[list[tuple[int, bool]]]:
    """Stitch ways (member_pos, first node, last node) into rings, each yielded as (member_pos, is_reversed) steps.

    A depth-first traversal emits a ring whenever it revisits a node on its current path, so rings may touch.
    It backtracks at dead ends, which drops only the ways that cannot close a ring.
    """
    adjacency = defaultdict(list)
    for member_pos, first_node, last_node in ways:
        adjacency[first_node].append((member_pos, False, last_node))
        adjacency[last_node].append((member_pos, True, first_node))
    visited_ways = set()
    for start_node in list(adjacency):
        path, depth_by_node = [], {start_node: 0}
        while depth_by_node:
            current_node = next(reversed(depth_by_node))
            if not adjacency[current_node]:
                depth_by_node.popitem()
                del path[-1:]
                continue
            member_pos, is_reversed, next_node = adjacency[current_node].pop()
            if member_pos in visited_ways:
                continue
            visited_ways.add(member_pos)
            path.append((member_pos, is_reversed))
            depth = depth_by_node.setdefault(next_node, len(path))
            if depth < len(path):
                yield path[depth:]
                del path[depth:]
                while len(depth_by_node) > depth + 1:
                    depth_by_node.popitem()


def _compute_placements(relations: pa.Array) -> pa.Array:
    def iter_placements(ways: list[dict]) -> Iterator[tuple]:
        for ring in stitch_rings([tuple(way.values()) for way in ways]):
            ring_id = min(ring)[0]
            yield from (
                (member_pos, ring_id, step, is_reversed)
                for step, (member_pos, is_reversed) in enumerate(ring)
            )

    return pa.array(
        [list(iter_placements(ways)) for ways in relations.to_pylist()],
        pa.list_(_PLACEMENT_TYPE),
    )


def assign_ways_to_rings(members: DataFrame) -> DataFrame:
    """Assign a ``ring`` and ``step`` to each member way of a closed ring, and orient the way along that ring.

    ``members`` has ``relation_id``, ``member_pos`` and ``node_refs``. A ring's id is its smallest ``member_pos``.
    Only the endpoints of open ways are collected per relation, so each array is bounded by the relation's member list.
    """
    ways = members.selectExpr(
        "*", "get(node_refs, 0) AS first", "try_element_at(node_refs, -1) AS last"
    )
    closed_ways = ways.filter("first = last").selectExpr(
        *members.columns, "member_pos AS ring", "0 AS step"
    )
    open_ways = ways.filter("first != last")

    placements_udf = arrow_udf(
        _compute_placements,
        "array<struct<member_pos: int, ring: int, step: int, backwards: boolean>>",
    )
    placements = (
        open_ways.groupBy("relation_id")
        .agg(
            sort_array(collect_list(struct("member_pos", "first", "last"))).alias(
                "ends"
            )
        )
        .select("relation_id", inline(placements_udf("ends")))
    )
    stitched_ways = open_ways.join(placements, ["relation_id", "member_pos"])
    oriented_ways = stitched_ways.withColumn(
        "node_refs", expr("if(backwards, reverse(node_refs), node_refs)")
    )
    return closed_ways.union(oriented_ways.select(closed_ways.columns))


def build_ring_edges(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the edges of all rings, sequenced by ``step`` and ``index``. Endpoints without node coordinates are null."""
    node_refs = materialize_if_large(ways).select(
        *RING_KEY,
        "step",
        "member_role",
        posexplode("node_refs").alias("index", "node_id"),
    )
    # Each window partition holds the nodes of one way, so its size is bounded by a single input row.
    way_window = Window.partitionBy(*RING_KEY, "step").orderBy("index")
    endpoint_exprs = [
        "lat AS lat_a",
        "lon AS lon_a",
        "next.lat AS lat_b",
        "next.lon AS lon_b",
    ]
    return (
        salted_join(node_refs, nodes, ["node_id"], "left")
        .withColumn("next", lead(struct("lat", "lon")).over(way_window))
        .filter("next IS NOT NULL")
        .selectExpr(*RING_KEY, "step", "member_role", "index", *endpoint_exprs)
    )


def measure_rings(edges: DataFrame) -> DataFrame:
    """Compute the spherical area, perimeter and size of each ring with at least three vertices and no missing coordinates."""
    delta_lon = radians(expr("lon_b - lon_a - 360 * round((lon_b - lon_a) / 360)"))
    signed_area = (
        delta_lon
        * (sin(radians("lat_a")) + sin(radians("lat_b")))
        * EARTH_RADIUS_M**2
        / 2
    )
    rings = edges.groupBy(RING_KEY).agg(
        F.abs(F.sum(signed_area)).alias("area_m2"),
        F.sum(distance_m("lat_a", "lon_a", "lat_b", "lon_b")).alias("perimeter_m"),
        count("*").alias("corners"),
        count("lat_a").alias("located"),
        count_if(col("index") == 0).alias("ways"),
        bool_or(col("member_role").eqNullSafe("inner")).alias("marked_inner"),
    )
    return rings.filter("corners >= 3 AND located = corners").drop("located")


def nest_rings(rings: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_hole`` and ``polygon`` (the outer ring's id) to each ring, based on geometry rather than member role.

    A ring contained in an odd number of other rings of the same relation is a hole in the smallest of them.
    """
    multi_ring_relations = (
        rings.groupBy("relation_id").count().filter("count > 1").select("relation_id")
    )
    candidate_rings = salted_join(
        rings, multi_ring_relations, ["relation_id"], "left_semi"
    )
    # Area is the first struct field, so a ring compares as smaller than any ring that can contain it.
    candidate_edges = salted_join(edges, candidate_rings, RING_KEY).withColumn(
        "ring", expr("struct(area_m2, ring AS name)")
    )
    vertices = candidate_edges.selectExpr(
        "relation_id",
        "ring AS own",
        "corners",
        "step",
        "index",
        "lat_a AS lat",
        "lon_a AS lon",
    )
    boundaries = candidate_edges.select(*RING_KEY, "lat_a", "lon_a", "lat_b", "lon_b")
    enclosed_rings = (
        points_in_rings(vertices, boundaries, on=["relation_id"])
        .filter("own < ring")
        .groupBy(*RING_KEY, "own")
        .agg(expr("count(*) = max(corners) AS holds_every_corner"))
        .filter("holds_every_corner")
        .groupBy("relation_id", "own.name")
        .agg(expr("count(*) % 2 = 1 AS is_hole"), expr("min(ring).name AS around"))
        .withColumnRenamed("name", "ring")
    )
    nested_rings = rings.join(enclosed_rings, RING_KEY, "left").fillna(False, "is_hole")
    return nested_rings.withColumn("polygon", expr("if(is_hole, around, ring)")).drop(
        "around"
    )
