"""DuckDB SQL for fetching complete elements by id and by area directly from the stored tables."""

from streetmill.plans.common_sql import LOCATED_NODES, TAGS


def _fetch_elements_sql(requests_sql: str) -> str:
    return f"""
WITH requested AS ({requests_sql}), elements AS (
    SELECT 'node' AS kind, * REPLACE (version_no::VARCHAR AS version_no) FROM nodes
    UNION ALL BY NAME SELECT 'way' AS kind, * FROM ways
), tag_lists AS (
    SELECT kind, id, list(struct_pack(k, v) ORDER BY k, v) AS tags
    FROM (SELECT kind, id, coalesce(nullif(tag_type, 'regular') || ':', '') || tag_key AS k, tag_value AS v FROM {TAGS})
    WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY kind, id
), node_lists AS (
    SELECT 'way' AS kind, id, list(node_id ORDER BY member_pos, node_id) AS node_ids FROM ways_nodes GROUP BY id
), way_lists AS (
    SELECT 'node' AS kind, node_id AS id, list_sort(list(DISTINCT m.id)) AS way_ids FROM ways_nodes m GROUP BY node_id
)
SELECT kind, id, elements.id IS NOT NULL AS found, lat, lon, user_name, uid, version_no, changeset, edited_at,
       if(found, coalesce(tags, []), NULL) AS tags, if(found, coalesce(node_ids, []), NULL) AS node_ids,
       coalesce(way_ids, []) AS way_ids
FROM requested LEFT JOIN elements USING (kind, id) LEFT JOIN tag_lists USING (kind, id)
    LEFT JOIN node_lists USING (kind, id) LEFT JOIN way_lists USING (kind, id)"""


FETCH_ELEMENTS_BY_ID = _fetch_elements_sql(
    """
    SELECT 'node' AS kind, id FROM node_edits
    UNION SELECT 'way', id FROM ways_nodes WHERE node_id IN (SELECT id FROM node_edits)"""
)

FETCH_MAP_AREAS = f"""
WITH inside AS (
    SELECT region_id AS area_id, id FROM calendar_regions
    JOIN {LOCATED_NODES} ON min_lat <= lat AND lat < max_lat AND min_lon <= lon AND lon < max_lon
), touching AS (
    SELECT DISTINCT area_id, m.id FROM inside JOIN ways_nodes m ON m.node_id = inside.id
), outside AS (
    SELECT area_id, node_id AS id FROM touching JOIN ways_nodes USING (id) SEMI JOIN ways USING (id)
    EXCEPT SELECT * FROM inside
), listed AS (
    SELECT *, 'node' AS kind, 'inside' AS reason FROM inside
    UNION ALL SELECT *, 'way', 'uses_node' FROM touching
    UNION ALL SELECT *, 'node', 'completes_way' FROM outside
)
SELECT area_id, reason, whole.*
FROM listed JOIN ({_fetch_elements_sql("SELECT DISTINCT kind, id FROM listed")}) whole USING (kind, id)"""
