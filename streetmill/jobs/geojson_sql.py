"""DuckDB SQL for the features in the GeoJSON export."""

from streetmill.plans.common_sql import LOCATED_NODES, TAGS, WAY_POINTS

EXPORT_GEOJSON = f"""
WITH entries AS (
    SELECT kind, id, if(tag_type IS NULL OR tag_type = 'regular', tag_key, tag_type || ':' || tag_key) AS k,
           string_agg(DISTINCT tag_value, ';' ORDER BY tag_value) AS v
    FROM {TAGS} WHERE tag_key IS NOT NULL AND tag_value IS NOT NULL GROUP BY ALL
), tagged AS (
    SELECT kind, id, list(struct_pack(k, v) ORDER BY k) AS properties,
           bool_or(k IN ('highway', 'barrier', 'waterway')) AS is_line
    FROM entries GROUP BY ALL
), shapes AS (
    SELECT 'way' AS kind, id, list(struct_pack(lon, lat) ORDER BY place) AS path,
           count(*) >= 4 AND arg_min(node_id, place) = arg_max(node_id, place) AS is_closed,
           sum(round(lon * 1e7)::HUGEINT * round(next_lat * 1e7)::HUGEINT
               - round(next_lon * 1e7)::HUGEINT * round(lat * 1e7)::HUGEINT) AS area
    FROM {WAY_POINTS} SEMI JOIN ways USING (id) GROUP BY id HAVING count(*) >= 2 AND count(*) = count(lat)
)
SELECT kind, id, 'Point' AS geometry_type, [struct_pack(lon, lat)] AS coordinates, properties
FROM {LOCATED_NODES} JOIN tagged USING (id) WHERE kind = 'node'
UNION ALL
SELECT kind, id, if(is_closed AND is_line IS NOT true, 'Polygon', 'LineString') AS shape,
       if(shape = 'Polygon' AND area < 0, list_reverse(path), path), coalesce(properties, [])
FROM shapes LEFT JOIN tagged USING (kind, id)"""
