"""DuckDB SQL for the edges of the routing graph."""

from streetmill.plans.common_sql import SPEED_KMH, WAY_POINTS, distance

BUILD_ROUTING_GRAPH = f"""
WITH roads AS (
    SELECT id, min(tag_value) FILTER (tag_key = 'highway') AS highway,
           min(tag_value) FILTER (tag_key = 'maxspeed') AS maxspeed,
           coalesce(min(tag_value) FILTER (tag_key = 'oneway'), '') AS oneway
    FROM ways_tags SEMI JOIN ways USING (id) WHERE tag_type = 'regular' AND tag_value != ''
    GROUP BY id HAVING highway IS NOT NULL
), points AS (
    SELECT *, lead(node_id) OVER (PARTITION BY id ORDER BY place) AS next_id,
           place > 1 AND count(*) OVER (PARTITION BY node_id) > 1 AS cuts
    FROM (SELECT * FROM {WAY_POINTS} QUALIFY count(*) OVER (PARTITION BY id) > 1) SEMI JOIN roads USING (id)
), stretches AS (
    SELECT id, stretch_no, arg_min(node_id, place) AS a, arg_max(next_id, place) AS b,
           if(count(lat + next_lat) = count(*), sum({distance("lat", "lon", "next_lat", "next_lon")}), NULL) AS length_m
    FROM (SELECT *, sum(cuts::INTEGER) OVER (PARTITION BY id ORDER BY place)::INTEGER AS stretch_no FROM points)
    WHERE next_id IS NOT NULL GROUP BY id, stretch_no
)
SELECT id AS way_id, stretch_no, is_forward, if(is_forward, a, b) AS from_node, if(is_forward, b, a) AS to_node,
       length_m, highway, {SPEED_KMH} AS speed_kmh
FROM (SELECT *, unnest([true, false]) AS is_forward FROM stretches) JOIN roads USING (id)
WHERE if(is_forward, oneway != '-1', oneway NOT IN ('yes', 'true', '1'))"""
