"""DuckDB SQL for the place queries. The spatial queries use brute-force comparison and are only suitable for tests."""

from streetmill.plans.common_sql import (
    LOCATED_NODES,
    TAGS,
    WAY_POINTS,
    distance,
    node_values,
)

_PAIR_DISTANCE = distance("a.lat", "a.lon", "b.lat", "b.lon")


def _min_tag_values(namespace: str, *keys: str) -> str:
    return ", ".join(
        f"min(tag_value) FILTER (tag_type = '{namespace}' AND tag_key = '{key}') AS {key}"
        for key in keys
    )


PLACES_TABLE = f"""
WITH wide AS (
    SELECT kind, id, {_min_tag_values("regular", "amenity", "name", "phone", "opening_hours", "wheelchair")},
           {_min_tag_values("addr", "street", "postcode")}
    FROM {TAGS} WHERE id IS NOT NULL AND tag_value != '' GROUP BY kind, id
), positions AS (
    SELECT 'node' AS kind, id, lat, lon FROM {LOCATED_NODES}
    UNION ALL
    SELECT 'way', m.id, avg(lat), avg(lon)
    FROM (SELECT DISTINCT id, node_id FROM ways_nodes) m JOIN {LOCATED_NODES} n ON n.id = m.node_id
    GROUP BY m.id
)
SELECT * FROM wide LEFT JOIN positions USING (kind, id) WHERE amenity IS NOT NULL"""

WHEELCHAIR_BY_AMENITY = f"""
WITH places AS (
    SELECT list(DISTINCT tag_value) FILTER (tag_key = 'amenity' AND tag_value != '') AS amenities,
           CASE WHEN bool_or(tag_key = 'wheelchair' AND tag_value = 'no') THEN 'no'
                WHEN bool_or(tag_key = 'wheelchair' AND tag_value = 'limited') THEN 'limited'
                WHEN bool_or(tag_key = 'wheelchair' AND tag_value = 'yes') THEN 'yes' END AS worst
    FROM {TAGS} WHERE id IS NOT NULL AND tag_type = 'regular' GROUP BY kind, id
)
SELECT amenity, count(*) AS places, count(*) FILTER (worst = 'yes') AS num_yes,
       count(*) FILTER (worst = 'limited') AS num_limited, count(*) FILTER (worst = 'no') AS num_no,
       count(*) - count(worst) AS num_unknown, num_yes / nullif(count(worst), 0) AS yes_share
FROM (SELECT unnest(amenities) AS amenity, worst FROM places) GROUP BY amenity"""

TOP_AMENITIES_PER_POSTCODE = f"""
SELECT postcode, (row_number() OVER (PARTITION BY postcode ORDER BY count(*) DESC, amenity))::INTEGER AS rank,
       amenity, count(*) AS num, count(*) / sum(count(*)) OVER (PARTITION BY postcode) AS share
FROM {node_values("postcode", "addr")} JOIN {node_values("amenity")} USING (id)
GROUP BY postcode, amenity QUALIFY rank <= 3"""

NODE_DENSITY_GRID = f"""
SELECT floor(round(lat * 1e7) / 100000)::INTEGER AS cell_y,
       floor(round(lon * 1e7) / 100000)::INTEGER AS cell_x,
       count(*) AS node_count,
       count(*) FILTER (id IN (SELECT id FROM {node_values("amenity")})) AS amenity_count,
       count(DISTINCT uid) AS users
FROM {LOCATED_NODES} GROUP BY 1, 2"""

DUPLICATE_PLACES = f"""
WITH places AS (
    SELECT id, lat, lon, amenity, lower(trim(name, ' ')) AS spelled
    FROM {LOCATED_NODES} JOIN {node_values("amenity")} USING (id) JOIN {node_values("name")} USING (id)
)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, {_PAIR_DISTANCE} AS distance_m
FROM places a JOIN places b USING (amenity, spelled) WHERE spelled != '' AND a.id < b.id AND {_PAIR_DISTANCE} <= 50"""

NEAREST_ACCESSIBLE_CAFE = f"""
WITH cafes AS (
    SELECT id, lat, lon, id IN (SELECT id FROM {node_values("wheelchair")} WHERE wheelchair = 'yes') AS usable
    FROM {LOCATED_NODES} JOIN {node_values("amenity")} USING (id) WHERE amenity = 'cafe'
), tied AS (
    SELECT a.id, b.id AS other, {_PAIR_DISTANCE} AS apart FROM cafes a, cafes b WHERE b.usable AND NOT a.usable
    QUALIFY apart <= min(apart) OVER (PARTITION BY a.id) + 1e-6
)
SELECT id, min(other) AS nearest_id, arg_min(apart, other) AS distance_m
FROM cafes LEFT JOIN tied USING (id) WHERE NOT usable GROUP BY id"""

POSTCODE_AREA_CHECK = f"""
WITH codes AS (
    SELECT id, min(tag_value) FILTER (tag_key = 'postal_code' AND tag_value != '') AS code
    FROM ways_tags WHERE tag_type = 'regular' GROUP BY id
    HAVING code IS NOT NULL AND bool_or(tag_key = 'boundary' AND tag_value = 'postal_code')
), outlines AS (
    SELECT * FROM {WAY_POINTS} JOIN codes USING (id) WINDOW way AS (PARTITION BY id)
    QUALIFY count(*) OVER way >= 4 AND count(lat) OVER way = count(*) OVER way
        AND arg_min(node_id, place) OVER way = arg_max(node_id, place) OVER way
), addresses AS (
    SELECT id, postcode, lat AS y, lon AS x
    FROM {LOCATED_NODES} JOIN {node_values("postcode", "addr")} USING (id)
), contained AS (
    SELECT a.id, postcode, code
    FROM addresses a JOIN outlines o ON y >= least(lat, next_lat) AND y <= greatest(lat, next_lat)
    WHERE next_lat IS NOT NULL GROUP BY a.id, postcode, o.id, code
    HAVING bool_or((next_lon - lon) * (y - lat) = (next_lat - lat) * (x - lon)
                   AND x BETWEEN least(lon, next_lon) AND greatest(lon, next_lon))
        OR count(*) FILTER ((lat > y) != (next_lat > y)
                            AND x < lon + (y - lat) * (next_lon - lon) / nullif(next_lat - lat, 0)) % 2 = 1
)
SELECT id, postcode, list_sort(list_distinct(list(code))) AS area_codes,
       CASE WHEN count(code) = 0 THEN 'outside' WHEN bool_or(code = postcode) THEN 'match' ELSE 'mismatch' END
           AS status
FROM addresses LEFT JOIN contained USING (id, postcode) GROUP BY id, postcode"""


def _coverage(level: str, *group_columns: str) -> str:
    select_list = ", ".join(
        name if name in group_columns else f"NULL AS {name}"
        for name in ("region_id", "postcode", "amenity")
    )
    return f"""
SELECT '{level}' AS level, {select_list}, count(*) AS places, count(opening_hours) AS with_hours, count(phone) AS with_phone,
       count(wheelchair) AS with_wheelchair, count(DISTINCT name) AS names
FROM placed GROUP BY ({", ".join(group_columns)})"""


PLACE_COVERAGE_REPORT = f"""
WITH placed AS (
    SELECT *, (
        SELECT region_id FROM calendar_regions
        WHERE min_lat <= lat AND lat < max_lat AND min_lon <= lon AND lon < max_lon
        ORDER BY (max_lat - min_lat) * (max_lon - min_lon), region_id LIMIT 1
    ) AS region_id
    FROM ({PLACES_TABLE})
)
{_coverage("amenity", "region_id", "postcode", "amenity")}
UNION ALL {_coverage("postcode", "region_id", "postcode")}
UNION ALL {_coverage("region", "region_id")}
UNION ALL {_coverage("total")}"""
