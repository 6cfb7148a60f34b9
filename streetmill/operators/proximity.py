"""Exact distance joins between tables of points with ``lat`` and ``lon`` coordinates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from streetmill.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    chord_length_m,
    distance_m,
    segment_distance_m,
    z_order,
)
from streetmill.operators.ordering import ROW_OFFSET_BITS, with_monotonic_id
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.operators.skew import pairing_join
from streetmill.sources.scratch import materialize_with_metrics

# Targets whose distances differ by at most this much are treated as tied.
TIE_TOLERANCE_M = 1e-6

# Added to every pruning bound, so that floating-point error cannot drop a true match.
_PRUNING_TOLERANCE_M = 1e-3
_AXES = ("x", "y", "z")
_BBOX_COLUMNS = tuple(f"{bound}_{axis}" for bound in ("min", "max") for axis in _AXES)
_FANOUT = 16


def find_pairs_within_radius(
    left: DataFrame, right: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs of left and right points that have the same ``on`` keys and are at most ``radius_m`` apart.

    The result has the left columns, the right columns prefixed with ``other_``, and ``distance_m``. Left points
    are indexed in a 3D grid; each right point probes the cells within its radius, three or four on average.
    """
    search_radius = chord_length_m(radius_m) + _PRUNING_TOLERANCE_M
    cell_size = 4 * search_radius
    coordinates = {f"cube_{axis}": value for axis, value in to_cartesian().items()}
    indexed_left = left.withColumns(
        {
            cell_column: floor(value / cell_size)
            for cell_column, value in coordinates.items()
        }
    )
    probes = right
    for cell_column, value in coordinates.items():
        cells_in_range = sequence(
            floor((value - search_radius) / cell_size),
            floor((value + search_radius) / cell_size),
        )
        probes = probes.withColumn(cell_column, explode(cells_in_range))
    probes = probes.withColumnsRenamed(
        {name: f"other_{name}" for name in right.columns if name not in on}
    )
    candidates = pairing_join(indexed_left, probes, [*on, *coordinates]).drop(
        *coordinates
    )
    with_distance = candidates.withColumn(
        "distance_m", distance_m("lat", "lon", "other_lat", "other_lon")
    )
    return with_distance.filter(col("distance_m") <= radius_m)


def nearest(
    points: DataFrame,
    targets: DataFrame,
    on: Sequence[str] = (),
    within_m: float = math.inf,
) -> DataFrame:
    """Return the nearest target's ``nearest_id`` and ``distance_m`` for each distinct position in ``points``.

    Only targets with the same ``on`` keys and within ``within_m`` are considered; unmatched points are dropped.
    Ties are broken by the smallest target ``id``. Targets that also have ``end_lat`` and ``end_lon`` are segments.

    Targets are sorted along a Z-order curve and packed into a bounding box tree with a fanout of 16. Points
    descend the tree with one join per level, pruning boxes that are farther away than the nearest target found
    so far. Each point therefore visits only a few boxes per level, regardless of target distance or density.
    """
    point_keys = [*on, "lat", "lon"]
    geometry_columns = [
        name for name in ("lat", "lon", "end_lat", "end_lon") if name in targets.columns
    ]
    distance_fn = segment_distance_m if "end_lat" in geometry_columns else distance_m
    leaves, leaf_limit = _assign_leaves(
        targets.groupBy(*on, *geometry_columns).agg(F.min("id").alias("id")), on
    )
    # Number of leaves per box at each tree level, from the top down.
    spans = [_FANOUT]
    while 2 * spans[0] < leaf_limit:
        spans.insert(0, spans[0] * _FANOUT)

    candidates = (
        points.select(point_keys)
        .distinct()
        .withColumns({**to_cartesian(), "reach": lit(chord_length_m(within_m))})
        .withColumn(
            "parent", expr(f"explode(sequence(0, {(leaf_limit - 1) // spans[0]}))")
        )
    )
    for span in spans[1:]:
        max_boxes = leaf_limit if on else math.ceil(leaf_limit / span)
        candidates = _descend_tree_level(
            candidates,
            broadcast_if_few_rows(_build_bounding_boxes(leaves, on, span), max_boxes),
            on,
        )

    target = struct("id", *geometry_columns).alias("target")
    leaf_entries = leaves.select(
        *on, expr(f"leaf div {_FANOUT} AS parent"), *_BBOX_COLUMNS, target
    )
    return (
        candidates.join(leaf_entries, [*on, "parent"])
        .filter(_is_within_search_radius())
        .select(
            *point_keys,
            "target.id",
            distance_fn(
                "lat", "lon", *(f"target.{name}" for name in geometry_columns)
            ).alias("apart"),
        )
        .withColumn(
            "tie_limit",
            least(
                F.min("apart").over(Window.partitionBy(point_keys)) + TIE_TOLERANCE_M,
                lit(within_m),
            ),
        )
        .filter("apart <= tie_limit")
        .groupBy(point_keys)
        .agg(F.min("id").alias("nearest_id"), min_by("apart", "id").alias("distance_m"))
    )


def _descend_tree_level(
    candidates: DataFrame, boxes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each point to the child boxes, shrink its ``reach`` to the nearest target so far, and prune boxes beyond it."""
    point_keys = [*on, "lat", "lon"]
    best_distance = F.min(
        expr(f"least(reach, {_vector_norm_sql('some_{0} - {0}')})")
    ).over(Window.partitionBy(point_keys))
    return (
        candidates.join(boxes, [*on, "parent"])
        .filter(_is_within_search_radius())
        .withColumn("reach", best_distance)
        .filter(_is_within_search_radius())
        .selectExpr(*point_keys, *_AXES, "reach", "box AS parent")
    )


def _assign_leaves(targets: DataFrame, on: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the targets with a nearly contiguous ``leaf`` index in Z-order, and an exclusive upper bound on that index."""
    partition_id = f"shiftright(leaf, {ROW_OFFSET_BITS})"
    row_offset = f"leaf % {1 << ROW_OFFSET_BITS}"
    ordered = with_monotonic_id(
        targets.withColumn("curve", z_order()), [*on, "curve", "id"], "leaf"
    )
    metric_exprs = {
        "parts": expr(f"coalesce(max({partition_id}), 0) + 1"),
        "longest": expr(f"coalesce(max({row_offset}), 0) + 1"),
    }
    ordered, metrics = materialize_with_metrics(
        ordered.withColumns(to_cartesian()), **metric_exprs
    )
    leaves = ordered.withColumn(
        "leaf", expr(f"{partition_id} * {metrics['longest']} + {row_offset}")
    )
    return (
        leaves.withColumns(_target_bounds(leaves)),
        metrics["parts"] * metrics["longest"],
    )


def _target_bounds(leaves: DataFrame) -> dict[str, Column]:
    """Return the bounding box columns for a target. Segment boxes are padded to allow for the earth's curvature."""
    if "end_lat" not in leaves.columns:
        return {name: col(name[-1]) for name in _BBOX_COLUMNS}
    arc_height = EARTH_RADIUS_M * (
        1 - cos(distance_m("lat", "lon", "end_lat", "end_lon") / (2 * EARTH_RADIUS_M))
    )
    end_coordinates = to_cartesian("end_lat", "end_lon").items()
    lower_bounds = {
        f"min_{axis}": least(axis, end) - arc_height for axis, end in end_coordinates
    }
    return lower_bounds | {
        f"max_{axis}": greatest(axis, end) + arc_height for axis, end in end_coordinates
    }


def _is_within_search_radius() -> Column:
    return expr(
        f"{_vector_norm_sql('greatest(min_{0} - {0}, {0} - max_{0}, 0)')} <= reach + {_PRUNING_TOLERANCE_M}D"
    )


def _build_bounding_boxes(leaves: DataFrame, on: Sequence[str], span: int) -> DataFrame:
    """Compute a bounding box per run of ``span`` leaves, with a representative target position from its middle."""
    offset_from_middle = f"(leaf + {span // 2}) % {span}"
    boxes = leaves.groupBy(*on, expr(f"leaf div {span} AS box")).agg(
        *(
            expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
            for bound in ("min", "max")
            for axis in _AXES
        ),
        *(
            expr(f"min_by({axis}, {offset_from_middle}) AS some_{axis}")
            for axis in _AXES
        ),
    )
    return boxes.withColumn("parent", expr(f"box div {_FANOUT}"))


def _vector_norm_sql(offset: str) -> str:
    """Build SQL for a vector's Euclidean norm. ``offset`` is a template for its component along axis ``{0}``."""
    return f"sqrt({' + '.join(f'pow({offset.format(axis)}, 2)' for axis in _AXES)})"
