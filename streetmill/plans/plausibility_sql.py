"""DuckDB SQL for the plausibility checks."""

from streetmill.plans.common_sql import (
    HAS_VALID_COORDINATES,
    LOCATED_NODES,
    WAY_POINTS,
    distance,
    node_values,
)

_WRAPPED_LON = "(lon - 360 * floor((lon + 180) / 360))"
_ADDRESS = ("a.lat", "a.lon")
_START = ("b.lat", "b.lon")
_END = ("end_lat", "end_lon")


def _is_near_changeset_center(lat: str, lon: str) -> str:
    return f"""(CASE WHEN home_lat IS NOT NULL AND abs({lat}) <= 90 AND abs({lon}) <= 180
        THEN {distance(lat, lon, "home_lat", "home_lon")} <= 50000 ELSE false END)"""


def _bearing(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""atan2(sin(radians({lon_b} - {lon_a})) * cos(radians({lat_b})), sin(radians({lat_b} - {lat_a}))
        + 2 * sin(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"""


def _normalize_street_name(column: str) -> str:
    compact_name = (
        rf"regexp_replace(lower(nfc_normalize({column})), '[^\pL\pM\pN]', '', 'g')"
    )
    return f"regexp_replace(replace({compact_name}, 'ß', 'ss'), 'str$', 'strasse')"


CHECK_COORDINATES = f"""
WITH homes AS (
    SELECT changeset, (floor(round(lat * 1e7) / 1e6) + 0.5) / 10 AS home_lat,
           (floor(round(lon * 1e7) / 1e6) + 0.5) / 10 AS home_lon
    FROM nodes WHERE {HAS_VALID_COORDINATES} AND (lat != 0 OR lon != 0) GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY changeset ORDER BY count(*) DESC, home_lat DESC, home_lon DESC) = 1
), checked AS (
    SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
                   WHEN lat = 0 AND lon = 0 THEN 'at_origin'
                   WHEN {_is_near_changeset_center("lon", "lat")} AND NOT {_is_near_changeset_center("lat", "lon")} THEN 'swapped'
                   WHEN NOT ({HAS_VALID_COORDINATES}) THEN 'out_of_range' END AS problem,
           problem = 'out_of_range' AND {_is_near_changeset_center("lat", _WRAPPED_LON)} AS wraps
    FROM nodes LEFT JOIN homes USING (changeset)
)
SELECT id, lat, lon, problem,
       CASE WHEN problem = 'swapped' THEN lon WHEN wraps THEN lat END AS fixed_lat,
       CASE WHEN problem = 'swapped' THEN lat WHEN wraps THEN {_WRAPPED_LON} END AS fixed_lon
FROM checked WHERE problem IS NOT NULL"""

CHECK_UNUSED_NODES = """
SELECT changeset, count(*) AS node_count, count(*) FILTER (unused) AS unused_nodes,
       min(id) FILTER (unused) AS example_id
FROM (
    SELECT *, NOT EXISTS (FROM nodes_tags t WHERE t.id = n.id)
          AND NOT EXISTS (FROM ways_nodes m WHERE m.node_id = n.id) AS unused
    FROM nodes n
)
GROUP BY changeset HAVING bool_or(unused)"""

CHECK_ADDRESS_STREETS = f"""
WITH roads AS (
    SELECT id AS road_id, min(tag_value) FILTER (tag_key = 'name') AS road_name
    FROM ways_tags WHERE tag_type = 'regular' AND tag_value != '' GROUP BY id HAVING bool_or(tag_key = 'highway')
), road_points AS (
    SELECT road_id, road_name, {_normalize_street_name("road_name")} AS form, lat, lon,
           coalesce(next_lat, lat) AS end_lat, coalesce(next_lon, lon) AS end_lon
    FROM roads JOIN {WAY_POINTS} ON id = road_id WHERE lat IS NOT NULL
), addresses AS (
    SELECT id, street, {_normalize_street_name("street")} AS form, lat, lon
    FROM {node_values("street", "addr")} JOIN {LOCATED_NODES} USING (id)
), triangles AS (
    SELECT id, street, road_id, road_name, {distance(*_START, *_ADDRESS)} AS to_start,
           {distance(*_END, *_ADDRESS)} AS to_end, {distance(*_START, *_END)} AS base,
           {_bearing(*_START, *_ADDRESS)} - {_bearing(*_START, *_END)} AS start_angle,
           {_bearing(*_END, *_ADDRESS)} - {_bearing(*_END, *_START)} AS end_angle
    FROM addresses a JOIN road_points b USING (form) WHERE form != ''
), tied AS (
    SELECT *, CASE WHEN base > 0 AND cos(start_angle) > 0 AND cos(end_angle) > 0
                   THEN 6371000 * abs(asin(sin(to_start / 6371000) * sin(start_angle)))
                   ELSE least(to_start, to_end) END AS distance_m
    FROM triangles
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY id, street) + 1e-6
)
SELECT id, street, road_id, road_name, distance_m,
       CASE WHEN road_id IS NULL THEN 'unknown' WHEN distance_m > 1000 THEN 'far'
            WHEN street != road_name THEN 'spelling' ELSE 'ok' END AS status
FROM addresses LEFT JOIN tied USING (id, street)
QUALIFY row_number() OVER (PARTITION BY id, street ORDER BY road_id, distance_m) = 1"""
