"""DuckDB SQL equivalents of the node and tag upsert jobs."""

from streetmill.plans.common_sql import (
    APPLICABLE_EDITS,
    CLEAN_VALUE,
    IS_VALID_TAG,
    TAG_KEY,
    TAG_TYPE,
)

UPSERT_NODE_EDITS = f"""
SELECT *, 'kept' AS outcome FROM nodes ANTI JOIN {APPLICABLE_EDITS} USING (id)
UNION ALL
SELECT id, lat, lon, user_name, uid, version_no, changeset,
       strftime(make_timestamp(epoch_us(edited_at)), '%Y-%m-%dT%H:%M:%SZ'),
       if(is_stored, 'updated', 'inserted')
FROM {APPLICABLE_EDITS} WHERE edit_op != 'delete'"""

UPSERT_NODE_TAGS = f"""
SELECT *, NULL::BIGINT AS edit_id FROM nodes_tags ANTI JOIN {APPLICABLE_EDITS} USING (id)
UNION ALL
SELECT id, {TAG_KEY}, {CLEAN_VALUE}, {TAG_TYPE}, edit_id
FROM (
    SELECT id, edit_id, unnest(tags).k AS k, unnest(tags).v AS v
    FROM {APPLICABLE_EDITS} WHERE edit_op != 'delete'
) LEFT JOIN name_fixes ON v = old_name
WHERE {IS_VALID_TAG}"""
