"""DuckDB SQL for diffing and patching the stored nodes and their tags with changes from the edit feed."""

from streetmill.jobs import update_sql


def _table_diff_sql(table: str, new_snapshot_sql: str, excluded_column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS num_old,
           count(*) FILTER (is_new) AS num_new
    FROM (SELECT *, false AS is_new FROM {table} UNION ALL SELECT * EXCLUDE ({excluded_column}), true FROM ({new_snapshot_sql}))
    GROUP BY ALL"""


DIFF_MAP_SNAPSHOTS = f"""
SELECT table_name, if(num_new > num_old, 'added', 'removed') AS change, id, lat, lon, user_name, uid, version_no,
       changeset, edited_at, tag_key, tag_value, tag_type, num_old, num_new
FROM (
    {_table_diff_sql("nodes", update_sql.UPSERT_NODE_EDITS, "outcome")}
    UNION ALL BY NAME {_table_diff_sql("nodes_tags", update_sql.UPSERT_NODE_TAGS, "edit_id")}
)
WHERE num_old != num_new"""

APPLY_MAP_PATCH = f"""
SELECT 'nodes' AS table_name, * EXCLUDE (outcome) FROM ({update_sql.UPSERT_NODE_EDITS})
UNION ALL BY NAME SELECT 'nodes_tags' AS table_name, * EXCLUDE (edit_id) FROM ({update_sql.UPSERT_NODE_TAGS})"""
