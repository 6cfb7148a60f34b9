"""Planar point-in-polygon join on longitude and latitude that operates on edges rather than whole rings.

Each ring is split into horizontal bands of a few edges each. A point is joined to the bands whose bounding
box contains it, and ray casting only tests the edges of those bands. The cost of a ring with many edges, or
of a long sliver caused by a misplaced node, therefore depends mostly on the number of points it contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_set, expr

from streetmill.operators.sizing import materialize_if_large
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize, materialize_with_metrics

_MAX_SLIVER_COPIES = 8_192
# Bounding box padding in degrees, so that floating-point error cannot drop points on the boundary.
_MARGIN = 1e-9
# Grid cell sizes are powers of eight in degrees, starting at 8^-3 (about 200 m): seven sizes per axis.
_CELL_RATIO = 8
_FINEST_CELL_POWER = -3


def points_in_rings(
    points: DataFrame, edges: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every ``ring`` that has the same ``on`` keys and contains it by the even-odd rule.

    ``points`` must be distinct rows with ``lat`` and ``lon``. ``edges`` has one row per edge of a closed ring:
    ``ring``, ``lat_a``, ``lon_a``, ``lat_b`` and ``lon_b``. Points on the boundary count as inside.
    """
    ring_keys = [*on, "ring"]
    banded_edges = materialize_if_large(
        _explode_edge_bands(materialize(edges), ring_keys)
    )
    candidates = _join_points_to_boxes(
        points, _compute_band_boxes(banded_edges, ring_keys), on
    ).filter(f"band = {_band_index_sql('lat')}")
    candidates = materialize_if_large(
        candidates.select(*points.columns, "ring", "band")
    )

    on_edge = f"side = 0 AND {_is_between_sql('lat')} AND {_is_between_sql('lon')}"
    crosses_eastward_ray = (
        "(lat_a > lat) != (lat_b > lat) AND (side > 0) = (lat_b > lat_a)"
    )
    containment = (
        salted_join(candidates, banded_edges.drop("layout"), [*ring_keys, "band"])
        .withColumn(
            "side",
            expr("(lon_b - lon_a) * (lat - lat_a) - (lat_b - lat_a) * (lon - lon_a)"),
        )
        .groupBy(*points.columns, "ring")
        .agg(
            expr(
                f"bool_or({on_edge}) OR count_if({crosses_eastward_ray}) % 2 = 1 AS is_inside"
            )
        )
    )
    return containment.filter("is_inside").drop("is_inside")


def _is_between_sql(axis: str) -> str:
    return f"{axis} >= least({axis}_a, {axis}_b) AND {axis} <= greatest({axis}_a, {axis}_b)"


def _band_index_sql(lat: str) -> str:
    return f"floor(({lat} - layout.south) / layout.band_height)"


def _explode_edge_bands(edges: DataFrame, ring_keys: Sequence[str]) -> DataFrame:
    """Explode each edge into one row per ``band`` of its ring that it overlaps."""
    height = "(max(lat_a) - min(lat_a))"
    width = "(max(lon_a) - min(lon_a))"
    area = "abs(sum((lon_b - lon_a) * (lat_a + lat_b) / 2))"
    # A jagged boundary crosses every band many times, and each crossing replicates an edge.
    bands_per_copy = f"try_divide({height}, sum(abs(lat_b - lat_a)))"
    bands_for_edges = f"count(*) / 2 * {bands_per_copy}"
    # A ring that fills little of its bounding box gets more bands, but none thinner than the finest grid cell.
    sparsity = f"{height} * {width} / (4 * {area} + {_MARGIN**2})"
    height_in_cells = f"{height} / {_CELL_RATIO**_FINEST_CELL_POWER}"
    bands_for_slivers = (
        f"least({sparsity}, {height_in_cells}, {_MAX_SLIVER_COPIES} * {bands_per_copy})"
    )
    band_height = f"({height} + {_MARGIN}) / floor(greatest({bands_for_edges}, {bands_for_slivers}, 1))"
    layout = expr(
        f"struct(min(lat_a) AS south, {band_height} AS band_height) AS layout"
    )
    # Floating-point sums depend on row order, so materialize the layout before assigning edges to bands.
    layouts = materialize(edges.groupBy(*ring_keys).agg(layout))
    bands = expr(
        f"explode(sequence({_band_index_sql('lat_a')}, {_band_index_sql('lat_b')}))"
    )
    return salted_join(edges, layouts, ring_keys).withColumn("band", bands)


def _compute_band_boxes(banded_edges: DataFrame, ring_keys: Sequence[str]) -> DataFrame:
    """Compute the bounding box of each ring clipped to each of its bands."""
    south = f"layout.south + band * layout.band_height - {_MARGIN}"
    north = f"layout.south + (band + 1) * layout.band_height + {_MARGIN}"

    def interpolate_lon_sql(lat: str, horizontal_default: int) -> str:
        fraction = (
            f"coalesce(try_divide({lat} - lat_a, lat_b - lat_a), {horizontal_default})"
        )
        return f"lon_a + (lon_b - lon_a) * greatest(0, least({fraction}, 1))"

    clipped_lons = f"{interpolate_lon_sql(south, 0)}, {interpolate_lon_sql(north, 1)}"
    boxes = banded_edges.groupBy(*ring_keys, "layout", "band").agg(
        expr(f"min(least({clipped_lons})) - {_MARGIN} AS min_lon"),
        expr(f"max(greatest({clipped_lons})) + {_MARGIN} AS max_lon"),
    )
    return boxes.selectExpr("*", f"{south} AS min_lat", f"{north} AS max_lat")


def _join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join points to the bounding boxes that contain them.

    Each box is indexed in the grid whose cell size best matches its height and width, where it covers at most
    16 cells. Each point probes one cell in every grid in use, of which there are at most 49.
    """
    axes = ("lat", "lon")

    def cell_index_sql(axis: str, coordinate: str) -> str:
        return f"floor({coordinate} / pow({_CELL_RATIO}, power_{axis}))"

    def nearest_power(axis: str) -> Column:
        return expr(
            f"int(greatest(rint(log({_CELL_RATIO}, max_{axis} - min_{axis})), {_FINEST_CELL_POWER}))"
        )

    powers = {f"power_{axis}": nearest_power(axis) for axis in axes}
    indexed_boxes, metrics = materialize_with_metrics(
        boxes.withColumns(powers), grids=collect_set(array(*powers))
    )
    grids = ", ".join(
        f"({lat} AS power_lat, {lon} AS power_lon)"
        for lat, lon in metrics["grids"] or [(0, 0)]
    )
    probes = points.selectExpr("*", f"inline(array({grids}))")
    for axis in axes:
        covered_cells = f"explode(sequence({cell_index_sql(axis, f'min_{axis}')}, {cell_index_sql(axis, f'max_{axis}')}))"
        indexed_boxes = indexed_boxes.withColumn(f"cell_{axis}", expr(covered_cells))
        probes = probes.withColumn(f"cell_{axis}", expr(cell_index_sql(axis, axis)))
    candidates = salted_join(
        probes, indexed_boxes, [*on, *powers, "cell_lat", "cell_lon"]
    )
    return candidates.filter(
        "lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon"
    )
