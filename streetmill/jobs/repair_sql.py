"""DuckDB SQL for the repair job's outcome counts."""

from streetmill.plans.common_sql import HAS_VALID_COORDINATES


def _classify_children_sql(table: str, parent_table: str, columns: str) -> str:
    return f"""
    SELECT '{table}', c.id, CASE WHEN p.id IS NULL THEN 'orphan' WHEN outcome != 'kept' THEN 'parent_removed'
        WHEN row_number() OVER (PARTITION BY c.id, {columns}) > 1 THEN 'repeat' ELSE 'kept' END
    FROM {table} c LEFT JOIN {parent_table} p ON p.id = c.id"""


REPAIR_STORED_TABLES = f"""
WITH judged_nodes AS (
    SELECT id, if({HAS_VALID_COORDINATES}, 'kept', 'unlocated') AS outcome FROM nodes
), judged_ways AS (
    SELECT w.id, CASE WHEN count(node_id) < 2 THEN 'too_short'
                      WHEN count(DISTINCT member_pos) < count(*) THEN 'unordered'
                      WHEN bool_or(n.outcome IS DISTINCT FROM 'kept') THEN 'incomplete' ELSE 'kept' END AS outcome
    FROM ways w LEFT JOIN (SELECT DISTINCT * FROM ways_nodes) m ON m.id = w.id
        LEFT JOIN judged_nodes n ON n.id = node_id
    GROUP BY w.id
)
SELECT *, count(*) AS num FROM (
    SELECT 'nodes' AS table_name, * FROM judged_nodes
    UNION ALL SELECT 'ways', * FROM judged_ways
    UNION ALL {_classify_children_sql("nodes_tags", "judged_nodes", "tag_key, tag_value, tag_type")}
    UNION ALL {_classify_children_sql("ways_tags", "judged_ways", "tag_key, tag_value, tag_type")}
    UNION ALL {_classify_children_sql("ways_nodes", "judged_ways", "node_id, member_pos")}
) GROUP BY ALL"""
