"""DuckDB reference SQL for the integrity checks."""

from streetmill.plans.common_sql import RAW_TAGS, parse_decimal, integer

VALIDATE_ELEMENTS = f"""
WITH fields AS (
    SELECT element_pos, kind, id, -1 AS child_pos,
           unnest(['id', 'lat', 'lon', 'user_name', 'uid', 'version_no', 'changeset', 'edited_at']) AS field,
           unnest([id, lat, lon, user_name, uid, version_no, changeset, edited_at]) AS bad_value
    FROM raw_elements
    UNION ALL
    SELECT element_pos, kind, id, generate_subscripts(node_refs, 1) - 1, 'ref', unnest(node_refs)
    FROM raw_elements WHERE kind = 'way'
    UNION ALL
    SELECT element_pos, kind, id, tag_pos, unnest(['k', 'v']), unnest([k, v]) FROM {RAW_TAGS}
)
SELECT element_pos, kind, id, field, child_pos::INTEGER AS child_pos,
       CASE WHEN bad_value IS NULL THEN 'missing'
            WHEN field IN ('id', 'uid', 'changeset', 'ref') AND ({integer("bad_value")}) IS NULL
                THEN 'not_integer'
            WHEN field IN ('lat', 'lon') AND ({parse_decimal("bad_value")}) IS NULL THEN 'not_decimal'
       END AS "rule", bad_value
FROM fields
WHERE "rule" IS NOT NULL AND (kind = 'node' OR kind = 'way' AND field NOT IN ('lat', 'lon'))"""

CHECK_PRIMARY_KEYS = f"""
SELECT kind, id, if(id IS NULL, 'unusable', 'repeated') AS problem, count(*) AS num,
       min(element_pos) AS first_pos, max(element_pos) AS last_pos
FROM (SELECT kind, {integer("id")} AS id, element_pos FROM raw_elements WHERE kind IN ('node', 'way'))
GROUP BY kind, id HAVING id IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_id, count(*) AS num
    FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for child, column, parent in (
        ("nodes_tags", "id", "nodes"),
        ("ways_tags", "id", "ways"),
        ("ways_nodes", "id", "ways"),
        ("ways_nodes", "node_id", "nodes"),
    )
)

CHECK_MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column in required.split()} AS required,
           count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count,
           count(*) FILTER ({column}::VARCHAR = '') AS blank_count
    FROM {table}"""
    for table, required, optional in (
        ("nodes", "id", "lat lon user_name uid version_no changeset edited_at"),
        ("nodes_tags", "", "id tag_key tag_value tag_type"),
        ("ways", "id", "user_name uid version_no changeset edited_at"),
        ("ways_tags", "id tag_key tag_value", "tag_type"),
        ("ways_nodes", "id node_id member_pos", ""),
    )
    for column in f"{required} {optional}".split()
)

CHECK_WAY_POSITIONS = """
SELECT id, count(*) AS row_count, count(DISTINCT member_pos) AS position_count,
       min(member_pos) AS min_pos, max(member_pos) AS max_pos,
       count(DISTINCT (member_pos, node_id)) = count(DISTINCT member_pos) AS order_known
FROM ways_nodes GROUP BY id HAVING list(member_pos ORDER BY member_pos) != range(count(*))"""
