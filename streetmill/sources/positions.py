"""Bounding box queries on nodes, using a ``Lookup`` sorted in Z-order to avoid a full scan.

A square cell whose side is a power of two maps to one contiguous range of the Z-order curve. Each box is covered by at
most five by five cells of a suitable size, and only their ranges are read. Nodes are then matched to boxes with an
equi-join on the containing cell, once for each cell size in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, explode, expr, lit

from streetmill.functions.geo import (
    interleave_bits,
    is_located,
    z_order,
    z_grid_index_sql,
)
from streetmill.operators import sizing
from streetmill.operators.skew import pairing_join
from streetmill.sources.lookup import Lookup
from streetmill.sources.scratch import materialize_with_metrics

BOUNDS = ("min_lat", "max_lat", "min_lon", "max_lon")

_AXES = {"lat": 90, "lon": 180}
# Sentinel bit above all Z-order values. Shifted with them, it encodes the cell size, so the join key is one number.
_TOP_BIT = 1 << 62


def build_spatial_index_rows(nodes: DataFrame) -> DataFrame:
    """Build an index row for each ``node_id`` with valid coordinates, using its Z-order value as ``id``."""
    return nodes.filter(is_located()).select(
        z_order().alias("id"), col("id").alias("node_id"), "lat", "lon"
    )


def nodes_in_boxes(spatial_index: Lookup, boxes: DataFrame) -> DataFrame:
    """Return the distinct (``area_id``, ``id``) pairs of nodes inside any of an area's bounding boxes.

    A box has the ``BOUNDS`` columns and includes only its southern and western edges. A box with null, NaN or
    reversed bounds matches nothing, so an area that crosses the antimeridian needs two boxes.
    """
    cells, metrics = materialize_with_metrics(
        _covering_cells(boxes), count=count("*"), shifts=collect_set("shift")
    )
    ranges = cells.selectExpr(
        "shiftleft(cell, shift) AS first", "shiftleft(cell + 1, shift) - 1 AS last"
    )
    shifts = explode(lit(sorted(metrics["shifts"])).cast("array<int>"))
    candidates = spatial_index.rows_around(ranges).withColumn("shift", shifts)
    candidates = candidates.selectExpr(
        "node_id", "lat", "lon", f"shiftright({_TOP_BIT}L | id, shift) AS sized_cell"
    )
    cells = cells.selectExpr(
        "area_id", *BOUNDS, f"shiftright({_TOP_BIT}L, shift) | cell AS sized_cell"
    )
    if metrics["count"] <= sizing.BROADCAST_ROWS:
        joined = candidates.join(broadcast(cells), "sized_cell")
    else:
        joined = pairing_join(candidates, cells, ["sized_cell"])
    in_bounds = joined.filter(
        "min_lat <= lat AND lat < max_lat AND min_lon <= lon AND lon < max_lon"
    )
    return in_bounds.selectExpr("area_id", "node_id AS id").distinct()


def _covering_cells(boxes: DataFrame) -> DataFrame:
    """Return one row per box and intersecting ``cell``, which is a Z-order value without its lowest ``shift`` bits."""
    cells = boxes.select(
        "area_id", *(col(bound).cast("double") for bound in BOUNDS)
    ).dropna(subset=list(BOUNDS))
    cells = cells.filter("min_lat < max_lat AND min_lon < max_lon")
    grid_bounds = {
        axis: [
            z_grid_index_sql(f"greatest(-{limit}, least({prefix}_{axis}, {limit}))")
            for prefix in ("min", "max")
        ]
        for axis, limit in _AXES.items()
    }
    extents = ", ".join(f"{high} - {low}" for low, high in grid_bounds.values())
    cells = cells.withColumn(
        "level", expr(f"greatest(0, length(bin(greatest({extents}))) - 2)")
    )
    for axis, (low, high) in grid_bounds.items():
        cells = cells.withColumn(
            f"{axis}_cell", expr(f"explode(sequence({low} >> level, {high} >> level))")
        )
    cell = interleave_bits("lat_cell", "lon_cell")
    return cells.select(
        "area_id", *BOUNDS, expr("2 * level AS shift"), cell.alias("cell")
    )
