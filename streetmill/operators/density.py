"""Exact density-based clustering (DBSCAN) with near-linear cost even in very dense regions.

Points with identical coordinates are aggregated into one weighted position. Positions are assigned to grid cells
small enough that all positions in a cell are neighbours. A dense cell therefore contains only core positions of a
single cluster and needs no pairwise comparison. Pairs are generated only for positions in sparse cells, of which
any neighbourhood can contain only a few. This is the grid method of Gan and Tao, "DBSCAN revisited", 2015.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    when,
)

from streetmill.functions.geo import to_cartesian, chord_length_m
from streetmill.operators.components import connected_components
from streetmill.operators.proximity import nearest, find_pairs_within_radius
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A cell with more distinct positions than this is dense (flagged in the ``crowded`` column).
DENSE_CELL_THRESHOLD = 16


def cluster_by_density(
    points: DataFrame,
    radius_m: float,
    min_points: int,
    crowd_spots: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Cluster points (``id``, ``lat``, ``lon``) with DBSCAN and return each point's ``role`` and ``cluster_id``.

    A ``core`` point has at least ``min_points`` points within the radius, including itself. Connected core
    points form a cluster, identified by its smallest core id. A ``border`` point takes the smallest cluster
    id among its core neighbours, and a ``noise`` point has a null cluster id.
    """
    points = materialize(points.select("id", "lat", "lon"))
    positions = _aggregate_by_position(
        points, radius_m, max(crowd_spots, min_points - 1)
    )
    positions, metrics = materialize_with_metrics(
        positions, crowded=count_if("crowded")
    )
    dense_positions = positions.filter("crowded")
    neighbours = find_pairs_within_radius(
        positions.filter("NOT crowded").select("id", "lat", "lon"), positions, radius_m
    )
    pairs = neighbours.selectExpr(
        "id", "if(other_crowded, other_cell, other_id) AS other_id", "other_weight"
    )
    if metrics["crowded"]:
        # Represent each dense cell by its lowest-id position, limiting every position to a few hundred pairs.
        pairs = pairs.groupBy("id", "other_id").agg(
            F.sum("other_weight").alias("other_weight")
        )
    pairs = materialize(pairs)

    sparse_cell_cores = (
        pairs.groupBy("id")
        .agg(F.sum("other_weight").alias("weight"))
        .filter(col("weight") >= min_points)
    )
    core_ids = sparse_cell_cores.select("id").union(dense_positions.select("id"))
    edges = pairs.join(core_ids, "id", "left_semi").join(
        core_ids.toDF("other_id"), "other_id", "left_semi"
    )
    edges = edges.select("id", "other_id").union(dense_positions.select("id", "cell"))
    if metrics["crowded"]:
        edges = edges.union(_link_dense_cells(dense_positions, radius_m))
    clusters = connected_components(edges).withColumnRenamed("vertex", "other_id")

    core_neighbours = (
        pairs.select("id", "other_id")
        .union(dense_positions.select("id", "id"))
        .join(clusters, "other_id")
    )
    assignments = core_neighbours.groupBy("id").agg(
        when(bool_or(col("id") == col("other_id")), "core")
        .otherwise("border")
        .alias("role"),
        F.min("component").alias("cluster_id"),
    )
    labelled_positions = positions.join(assignments, "id").select(
        "lat", "lon", "role", "cluster_id"
    )
    labelled_points = salted_join(points, labelled_positions, ["lat", "lon"], "left")
    return labelled_points.select(
        "id", coalesce("role", lit("noise")).alias("role"), "cluster_id"
    )


def _aggregate_by_position(
    points: DataFrame, radius_m: float, crowd_spots: int
) -> DataFrame:
    """Return one row per position. ``id`` is the smallest point id at the position, ``cell`` the smallest in its cell."""
    cell_size_m = 0.999 * chord_length_m(radius_m) / math.sqrt(3)
    cell_coords = {
        f"cube_{axis}": floor(value / cell_size_m)
        for axis, value in to_cartesian().items()
    }
    positions = (
        points.groupBy("lat", "lon")
        .agg(F.min("id").alias("id"), count("*").alias("weight"))
        .withColumns(cell_coords)
    )
    cells = positions.groupBy(*cell_coords).agg(
        F.min("id").alias("cell"), (count("*") > crowd_spots).alias("crowded")
    )
    return salted_join(positions, cells, list(cell_coords)).drop(*cell_coords)


def _link_dense_cells(dense_positions: DataFrame, radius_m: float) -> DataFrame:
    """Return enough edges to connect, directly or transitively, all dense cells that contain neighbouring positions."""
    # Each position is within the radius of its cell's representative, so representatives of neighbouring cells are within 3 radii.
    representatives = dense_positions.filter("id = cell").select("cell", "lat", "lon")
    candidate_pairs = materialize(
        find_pairs_within_radius(representatives, representatives, 3 * radius_m)
        .filter("cell <= other_cell")
        .drop("lat", "lon")
    )
    direct_edges = candidate_pairs.filter(col("distance_m") <= radius_m).select(
        "cell", "other_cell"
    )

    # Direct edges connect nearly all of a dense region. Only pairs in different components need a nearest-neighbour search.
    components = connected_components(direct_edges).select("vertex", "component")
    unresolved_pairs = (
        candidate_pairs.join(components.toDF("cell", "group"), "cell")
        .join(components.toDF("other_cell", "other_group"), "other_cell")
        .filter(col("group") != col("other_group"))
        .select("cell", "other_cell")
    )
    unresolved_pairs, unresolved_count = materialize_with_count(unresolved_pairs)
    if not unresolved_count:
        return direct_edges
    query_points = salted_join(
        dense_positions.select("cell", "lat", "lon"), unresolved_pairs, ["cell"]
    )
    targets = dense_positions.select(
        col("cell").alias("other_cell"), "id", "lat", "lon"
    )
    matches = nearest(query_points, targets, on=["other_cell"], within_m=radius_m)
    extra_edges = (
        matches.join(dense_positions, ["lat", "lon"])
        .select("cell", "other_cell")
        .distinct()
    )
    return direct_edges.union(extra_edges)
