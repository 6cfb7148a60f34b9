"""Geospatial column expressions for coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, expr, get, least, shiftleft, sin, when

EARTH_RADIUS_M = 6_371_000.0

# Map coordinates have seven decimal places of precision.
STEPS_PER_DEGREE = 10_000_000

# Parsing binary digits as base 4 inserts a zero between adjacent bits.
_BIT_SPREAD_LOOKUP = ", ".join(f"{int(bin(byte)[2:], 4)}L" for byte in range(256))


def is_located(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether both coordinates are present and in range."""
    return expr(f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180")


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term})"
    )
    return expr(
        f"{2 * EARTH_RADIUS_M}D * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )


def segment_distance_m(
    lat: str, lon: str, lat_a: str, lon_a: str, lat_b: str, lon_b: str
) -> Column:
    """Return the shortest distance in metres from a point to the great-circle segment between a and b."""
    point = (lat, lon)
    a = (lat_a, lon_a)
    b = (lat_b, lon_b)
    angle_a = _bearing(*a, *point) - _bearing(*a, *b)
    angle_b = _bearing(*b, *point) - _bearing(*b, *a)
    projects_onto_segment = (
        (distance_m(*a, *b) > 0) & (cos(angle_a) > 0) & (cos(angle_b) > 0)
    )
    cross_track_m = EARTH_RADIUS_M * F.abs(
        asin(sin(distance_m(*a, *point) / EARTH_RADIUS_M) * sin(angle_a))
    )
    return least(
        when(projects_onto_segment, cross_track_m),
        distance_m(*a, *point),
        distance_m(*b, *point),
    )


def _bearing(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the initial bearing from a to b in radians. The formula is numerically stable over short distances."""
    delta_lon = f"radians({lon_b} - {lon_a})"
    cos_b = f"cos(radians({lat_b}))"
    north = f"sin(radians({lat_b} - {lat_a})) + 2 * sin(radians({lat_a})) * {cos_b} * pow(sin({delta_lon} / 2), 2)"
    return expr(f"atan2(sin({delta_lon}) * {cos_b}, {north})")


def chord_length_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def to_cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in metres.

    Euclidean distance ranks pairs in the same order as great-circle distance, and a grid in this space needs no
    special cases at the poles or the antimeridian.
    """
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def grid_index(coordinate: str, cell_size_deg: float) -> Column:
    """Return the row or column index in a square grid. Fixed-point units avoid rounding errors at cell boundaries."""
    return expr(
        f"int(floor(round({coordinate} * {STEPS_PER_DEGREE}) / {round(cell_size_deg * STEPS_PER_DEGREE)}))"
    )


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a position's Z-order (Morton) code. Sorting by it preserves spatial locality."""
    return interleave_bits(z_grid_index_sql(lat), z_grid_index_sql(lon))


def z_grid_index_sql(coordinate: str) -> str:
    """Return a SQL expression for a coordinate's row or column index in the ``z_order`` grid."""
    return f"floor(({coordinate} + 180) * {2**21})"


def interleave_bits(row: str, column: str) -> Column:
    """Interleave the bits of a cell's row and column indexes to produce its Z-order code."""
    return shiftleft(_spread_bits(row), 1).bitwiseOR(_spread_bits(column))


def _spread_bits(value_sql: str) -> Column:
    """Insert a zero between adjacent bits of an integer of up to 32 bits, using a per-byte lookup table."""
    lookup_table = expr(f"array({_BIT_SPREAD_LOOKUP})")
    spread_bytes = {
        shift: get(lookup_table, expr(f"int(shiftright({value_sql}, {shift}) & 255)"))
        for shift in range(0, 32, 8)
    }
    return reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (shiftleft(bits, 2 * shift) for shift, bits in spread_bytes.items()),
    )
