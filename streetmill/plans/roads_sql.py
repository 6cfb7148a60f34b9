"""DuckDB SQL equivalents of the way geometry queries."""

from streetmill.plans.common_sql import SPEED_KMH, WAY_POINTS, distance

WAY_GEOMETRIES = f"""
SELECT id, count(node_id)::INTEGER AS point_count, (count(node_id) - count(lat))::INTEGER AS missing_count,
       count(node_id) >= 4 AND arg_min(node_id, place) = arg_max(node_id, place) AS is_closed,
       CASE WHEN count(node_id) >= 2 AND count(node_id) = count(lat)
            THEN sum({distance("lat", "lon", "next_lat", "next_lon")}) FILTER (next_lat IS NOT NULL)
       END AS length_m,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM ways LEFT JOIN {WAY_POINTS} USING (id) GROUP BY id"""

ROAD_LENGTH_BY_SPEED = f"""
WITH roads AS (
    SELECT id, min(tag_value) FILTER (tag_key = 'highway') AS highway,
           min(tag_value) FILTER (tag_key = 'maxspeed') AS maxspeed
    FROM ways_tags WHERE tag_type = 'regular' AND tag_value != '' GROUP BY id
)
SELECT highway, {SPEED_KMH} AS speed_kmh,
       count(*) AS roads, count(length_m) AS measured, coalesce(sum(length_m), 0) / 1000 AS length_km
FROM roads JOIN ({WAY_GEOMETRIES}) USING (id) WHERE highway IS NOT NULL GROUP BY 1, 2"""


def _cross_product(point_alias: str, line_alias: str, endpoint: int) -> str:
    dx, dy = (
        f"({point_alias}.{axis}{endpoint} - {line_alias}.{axis}1)" for axis in "xy"
    )
    return f"(({line_alias}.x2 - {line_alias}.x1)::HUGEINT * {dy} - ({line_alias}.y2 - {line_alias}.y1)::HUGEINT * {dx})"


CHECK_ROAD_CROSSINGS = f"""
WITH roads AS (
    SELECT id FROM ways_tags WHERE tag_type = 'regular' AND tag_key = 'highway'
    EXCEPT SELECT id FROM ways_tags WHERE tag_type = 'regular' AND tag_key IN ('bridge', 'tunnel') AND tag_value != 'no'
), segments AS (
    SELECT id, (place - 1)::INTEGER AS number, round(lon * 1e7)::BIGINT AS x1, round(lat * 1e7)::BIGINT AS y1,
           round(next_lon * 1e7)::BIGINT AS x2, round(next_lat * 1e7)::BIGINT AS y2,
           least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS south, greatest(y1, y2) AS north
    FROM {WAY_POINTS} SEMI JOIN roads USING (id) WHERE lat IS NOT NULL AND next_lat IS NOT NULL
), crossings AS (
    SELECT a, b, {_cross_product("a", "b", 1)} / ({_cross_product("a", "b", 1)} - {_cross_product("a", "b", 2)}) AS along
    FROM segments a JOIN segments b ON a.west <= b.east AND b.west <= a.east
    WHERE a.id < b.id AND a.south <= b.north AND b.south <= a.north
      AND sign({_cross_product("a", "b", 1)}) * sign({_cross_product("a", "b", 2)}) < 0
      AND sign({_cross_product("b", "a", 1)}) * sign({_cross_product("b", "a", 2)}) < 0
)
SELECT a.id AS way_a, a.number AS segment_a, b.id AS way_b, b.number AS segment_b,
       (a.y1 + along * (a.y2 - a.y1)) / 1e7 AS lat, (a.x1 + along * (a.x2 - a.x1)) / 1e7 AS lon
FROM crossings"""
