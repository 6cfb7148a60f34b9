"""DuckDB SQL for the expected contents of the XML export."""

from streetmill.plans.common_sql import TAGS, replace_invalid_xml_chars

_RAW_KEY = (
    "if(tag_type IS NULL OR tag_type = 'regular', tag_key, tag_type || ':' || tag_key)"
)

WRITE_TABLES_TO_XML = f"""
WITH elements AS (
    SELECT 'node' AS kind, * REPLACE (version_no::VARCHAR AS version_no) FROM nodes
    UNION ALL BY NAME SELECT 'way' AS kind, * FROM ways
), tag_lists AS (
    SELECT kind, id, list(struct_pack(k, v) ORDER BY k, v) AS tags
    FROM (SELECT kind, id, {replace_invalid_xml_chars(_RAW_KEY)} AS k, {replace_invalid_xml_chars("tag_value")} AS v FROM {TAGS})
    WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY kind, id
), node_lists AS (
    SELECT 'way' AS kind, id, list(node_id ORDER BY member_pos, node_id) AS node_ids
    FROM ways_nodes GROUP BY id
)
SELECT kind, id, lat, lon, {replace_invalid_xml_chars("user_name")} AS user_name, uid,
       {replace_invalid_xml_chars("version_no")} AS version_no, changeset, {replace_invalid_xml_chars("edited_at")} AS edited_at,
       coalesce(tags, []) AS tags, coalesce(node_ids, []) AS node_ids
FROM elements LEFT JOIN tag_lists USING (kind, id) LEFT JOIN node_lists USING (kind, id)"""
