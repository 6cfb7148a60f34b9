"""Exact segment crossing detection on an adaptive grid.

Each segment is assigned to the cells it passes through. Cells containing many endpoints are subdivided recursively,
so an isolated segment across an ocean occupies few cells and a town centre many. Candidate pairs come from a self-join
on the leaf cells. A pair may share several cells, but only the cell containing its crossing point emits it, so the
result needs no deduplication.

A *family* is a group of segments that need not be compared: those of the same way, or those sharing a high-degree
endpoint. The largest family in a cell is compared only with the cell's other segments, which avoids a quadratic join
when thousands of roads meet at one misplaced node. Segments with identical endpoints are deduplicated before comparison.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    signum,
    struct,
    when,
)

from streetmill.functions.geo import STEPS_PER_DEGREE
from streetmill.operators import skew
from streetmill.operators.sizing import broadcast_if_few_rows, filter_by_keys, spread
from streetmill.operators.skew import pairing_join, salted_join
from streetmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A point is high-degree if more segments than this end there. Such a cell is subdivided unless one family dominates it.
CELL_SEGMENTS = 256

# Cell side length at each level, as log2 of coordinate steps: the world, 750 km, 23 km, 730 m, ... 2 cm.
_CELL_BITS = (32, 26, 21, 16, 11, 6, 1)
# Added to all coordinates to make them non-negative.
_COORDINATE_OFFSET = 180 * STEPS_PER_DEGREE
_CELL_KEY = ["bits", "cell_x", "cell_y"]
_SEGMENT_KEY = ["id", "segment_no"]
_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_SEGMENT_COLUMNS = ["owner", *_ENDPOINT_COLUMNS]


def find_segment_crossings(segments: DataFrame) -> DataFrame:
    """Find all crossings between segments of different ways.

    ``segments`` has ``id``, ``segment_no``, ``lat``, ``lon`` and a ``next`` point. Segments are treated as straight lines
    in planar integer coordinates. Two cross if each has its endpoints strictly on opposite sides of the other, so
    touching and overlapping do not count. The result has ``way_a``, ``segment_a``, ``way_b``, ``segment_b`` (with
    ``way_a < way_b``), and the ``lat`` and ``lon`` of the crossing.
    """
    quantized = _quantize_segments(segments)
    # Segments with identical endpoints collapse to one row with a null owner. Their ids are joined back if it has a crossing.
    unique_owner = when(
        count("*") == 1,
        struct(*(F.min(f"owner.{name}").alias(name) for name in _SEGMENT_KEY)),
    )
    deduplicated = materialize(
        quantized.groupBy(_ENDPOINT_COLUMNS).agg(unique_owner.alias("owner"))
    )
    cell_segments = _assign_grid_cells(_with_family(deduplicated))
    a, b = (
        cell_segments.select(
            *_CELL_KEY, struct(*_SEGMENT_COLUMNS, "is_passive").alias(side)
        )
        for side in "ab"
    )
    candidates = pairing_join(a, b.filter("NOT b.is_passive"), _CELL_KEY)
    # Check bounding box overlap first: it is the cheapest test and rejects most pairs.
    for side, other_side in ("ab", "ba"):
        candidates = candidates.filter(
            f"{side}.x1 < {other_side}.x2 AND least({side}.y1, {side}.y2) < greatest({other_side}.y1, {other_side}.y2)"
        )
    for sides in ("ab", "ba"):
        candidates = candidates.filter(
            signum(_orientation(*sides, 1)) * signum(_orientation(*sides, 2)) < 0
        )
    crossings = materialize(
        candidates.filter(
            "(a.is_passive OR a < b) AND nvl(a.owner.id != b.owner.id, true)"
        )
    )

    # The crossing point divides a in the ratio of its endpoints' distances from b. The products need more than 64 bits.
    start_area, end_area = (
        F.abs(_orientation("a", "b", end)).cast("decimal(19)") for end in (1, 2)
    )
    weighted = crossings.withColumns({"near": start_area, "far": end_area})
    for axis in "xy":
        start, end = (f"CAST(a.{axis}{end} AS decimal(10))" for end in (1, 2))
        crossing_coord = f"({start} * far + {end} * near) div nullif(near + far, 0)"
        weighted = weighted.filter(f"shiftright({crossing_coord}, bits) = cell_{axis}")

    def interpolate_degrees(axis: str) -> str:
        delta = f"(a.{axis}2 - a.{axis}1) * (double(near) / double(near + far))"
        return f"(a.{axis}1 - {_COORDINATE_OFFSET} + {delta}) / {STEPS_PER_DEGREE}"

    points = weighted.selectExpr(
        "a",
        "b",
        f"{interpolate_degrees('y')} AS lat",
        f"{interpolate_degrees('x')} AS lon",
    )
    points_with_ids = _join_segment_ids(points, quantized).filter("a.id != b.id")
    key_exprs = (
        f"{func}(a, b).{field}"
        for func in ("least", "greatest")
        for field in _SEGMENT_KEY
    )
    return points_with_ids.selectExpr(*key_exprs, "lat", "lon").toDF(
        "way_a", "segment_a", "way_b", "segment_b", "lat", "lon"
    )


def _join_segment_ids(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Replace the endpoints in ``a`` and ``b`` with segment keys, producing one row per matching pair of segments."""
    unresolved = points.select(inline(array("a", "b"))).filter("owner IS NULL")
    shared_endpoints, shared_count = materialize_with_count(
        unresolved.select(_ENDPOINT_COLUMNS).distinct()
    )
    owners = materialize(filter_by_keys(segments, shared_endpoints, shared_count))
    for side in "ab":
        keyed = points.withColumns(
            {name: col(side)[name] for name in _ENDPOINT_COLUMNS}
        )
        joined = salted_join(
            keyed, owners, _ENDPOINT_COLUMNS, "left", lane_rows=skew.PAIRING_LANE_ROWS
        )
        points = joined.withColumn(side, coalesce("owner", f"{side}.owner")).drop(
            *_SEGMENT_COLUMNS
        )
    return points


def _orientation(segment: str, line: str, end: int) -> Column:
    """Return twice the signed area of the triangle formed by ``line`` and one endpoint of ``segment``.

    The result fits in 64 bits for any coordinates on Earth.
    """
    dx, dy = (f"({segment}.{axis}{end} - {line}.{axis}1)" for axis in "xy")
    return expr(f"({line}.x2 - {line}.x1) * {dy} - ({line}.y2 - {line}.y1) * {dx}")


def _quantize_segments(segments: DataFrame) -> DataFrame:
    """Convert segments to integer coordinates, oriented west to east. Drop those with null coordinates or zero length."""

    def quantize_point(prefix: str) -> Column:
        coords = (
            F.round(col(prefix + name) * STEPS_PER_DEGREE).cast("bigint")
            + _COORDINATE_OFFSET
            for name in ("lon", "lat")
        )
        return struct(*(value.alias(axis) for value, axis in zip(coords, "xy")))

    endpoints = {
        "west": least(quantize_point(""), quantize_point("next.")),
        "east": greatest(quantize_point(""), quantize_point("next.")),
    }
    with_endpoints = segments.filter(
        "lat + lon + next.lat + next.lon IS NOT NULL"
    ).withColumns(endpoints)
    quantized = materialize(
        with_endpoints.select(struct(_SEGMENT_KEY), "west.*", "east.*").toDF(
            *_SEGMENT_COLUMNS
        )
    )
    return quantized.filter("x1 != x2 OR y1 != y2")


def _with_family(segments: DataFrame) -> DataFrame:
    endpoints = segments.selectExpr(
        "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    )
    high_degree_points, point_count = materialize_with_count(
        endpoints.groupBy("x", "y").count().filter(col("count") > CELL_SEGMENTS)
    )
    family_candidates = [
        expr(
            "nvl2(owner, struct(0L AS count, owner.id AS x, 0L AS y), (1L AS count, x1 AS x, y1 AS y))"
        )
    ]
    for end in (1, 2) if point_count else ():
        lookup = high_degree_points.selectExpr(
            f"x AS x{end}", f"y AS y{end}", f"struct(count, x, y) AS busy{end}"
        )
        segments = segments.join(
            broadcast_if_few_rows(lookup, point_count), lookup.columns[:2], "left"
        )
        family_candidates.append(col(f"busy{end}"))
    return segments.select(
        *_SEGMENT_COLUMNS, array_max(array(family_candidates)).alias("family")
    )


def _assign_grid_cells(segments: DataFrame) -> DataFrame:
    """Return one row per segment and leaf cell it touches, with ``is_passive`` marking the cell's dominant family."""
    pending = segments.selectExpr("*", "0L AS cell_x", "0L AS cell_y")
    leaf_dfs = []
    for parent_bits, bits in pairwise(_CELL_BITS):
        cell_segments = materialize(
            _subdivide_cells(spread(pending), parent_bits, bits)
        )
        endpoint_in_cell = (
            f"(shiftright(x{end}, bits) = cell_x AND shiftright(y{end}, bits) = cell_y)"
            for end in (1, 2)
        )
        family_stats = cell_segments.groupBy(*_CELL_KEY, "family").agg(
            count("*").alias("size"),
            count_if(expr(" OR ".join(endpoint_in_cell))).alias("ends"),
        )
        largest_family = F.max(
            when(col("size") > CELL_SEGMENTS // 2, struct("size", "family"))
        )
        other_count = F.sum("size") - coalesce(largest_family["size"], lit(0))
        should_subdivide = (
            (F.sum("ends") > CELL_SEGMENTS)
            & (other_count > CELL_SEGMENTS // 16)
            & lit(bits != _CELL_BITS[-1])
        )
        cells = family_stats.groupBy(_CELL_KEY).agg(
            largest_family["family"].alias("passive"), should_subdivide.alias("is_cut")
        )
        flagged_cells, metrics = materialize_with_metrics(
            cells.filter("is_cut OR passive IS NOT NULL"),
            count=count("*"),
            cut=count_if("is_cut"),
        )
        with_flags = cell_segments.join(
            broadcast_if_few_rows(flagged_cells, metrics["count"]), _CELL_KEY, "left"
        )
        leaf_dfs.append(
            with_flags.filter("is_cut IS NOT TRUE").withColumn(
                "is_passive", expr("family <=> passive")
            )
        )
        pending = with_flags.filter("is_cut").drop("bits", "passive", "is_cut")
        if not metrics["cut"]:
            break
    return reduce(DataFrame.union, leaf_dfs)


def _subdivide_cells(pieces: DataFrame, parent_bits: int, bits: int) -> DataFrame:
    """Explode each row into the child cells its segment passes through, with a tolerance of one coordinate step."""

    def explode_child_cells(cell_col: str, low: str, high: str) -> Column:
        first = f"greatest(shiftright({low}, {bits}), shiftleft({cell_col}, {parent_bits - bits}))"
        last = f"least(shiftright({high}, {bits}), shiftleft({cell_col} + 1, {parent_bits - bits}) - 1)"
        return explode(expr(f"if({first} <= {last}, sequence({first}, {last}), NULL)"))

    def interpolate_y(x: str, vertical_fallback: str) -> str:
        return f"nvl(y1 + floor(try_divide({x} - x1, x2 - x1) * (y2 - y1)), {vertical_fallback})"

    left_y = interpolate_y(f"greatest(x1, shiftleft(cell_x, {bits}))", "y1")
    right_y = interpolate_y(f"least(x2, shiftleft(cell_x + 1, {bits}))", "y2")
    with_cell_x = pieces.withColumn("cell_x", explode_child_cells("cell_x", "x1", "x2"))
    cell_y = explode_child_cells(
        "cell_y",
        f"least({left_y}, {right_y}) - 1",
        f"greatest({left_y}, {right_y}) + 1",
    )
    return with_cell_x.withColumn("cell_y", cell_y).withColumn("bits", lit(bits))
