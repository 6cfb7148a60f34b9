"""DuckDB SQL for the final results of the streaming jobs, after the entire edit feed has been processed."""

from streetmill.jobs.update_sql import UPSERT_NODE_EDITS, UPSERT_NODE_TAGS
from streetmill.plans.common_sql import (
    APPLICABLE_EDITS,
    CLEAN_VALUE,
    EDITS,
    IS_VALID_TAG,
    HAS_VALID_COORDINATES,
    LOCATED_NODES,
    TAG_KEY,
    TAG_TYPE,
    LATEST_EDITS,
    distance,
    node_values,
)
from streetmill.plans.report_sql import REPORT_STORED_TABLES

CLEAN_EDIT_TAGS = f"""
SELECT edit_id, tag_pos, id, {TAG_KEY} AS tag_key, {CLEAN_VALUE} AS tag_value, {TAG_TYPE} AS tag_type
FROM (
    SELECT edit_id, id, (generate_subscripts(tags, 1) - 1)::INTEGER AS tag_pos,
           unnest(tags).k AS k, unnest(tags).v AS v
    FROM {EDITS} WHERE edit_op != 'delete'
) LEFT JOIN name_fixes ON v = old_name
WHERE {IS_VALID_TAG}"""

LATEST_NODES = f"""
SELECT id, edit_id, version_no, edit_op = 'delete' AS deleted, lat, lon, uid, edited_at, tags
FROM {LATEST_EDITS}"""

AMENITY_COUNTS = f"""
WITH held AS (
    SELECT id, amenity, 'before' AS moment FROM {node_values("amenity")}
    UNION SELECT id, amenity, 'after' FROM {node_values("amenity")} ANTI JOIN {APPLICABLE_EDITS} USING (id)
    UNION SELECT id, tag.v, 'after'
    FROM (SELECT id, unnest(tags) AS tag FROM {APPLICABLE_EDITS} WHERE edit_op != 'delete')
    WHERE tag.k = 'amenity' AND tag.v != ''
)
SELECT amenity, count(*) FILTER (moment = 'before') AS num_before,
       count(*) FILTER (moment = 'after') AS num_after
FROM held GROUP BY amenity"""

HOURLY_EDITS = f"""
SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start, count(*) AS edits,
       count(*) FILTER (edit_op = 'create') AS creates, count(*) FILTER (edit_op = 'delete') AS deletes,
       count(DISTINCT uid) AS users,
       count(*) FILTER (epoch_us(published_at) - epoch_us(edited_at) > 600e6) AS late_edits
FROM {EDITS} WHERE edited_at IS NOT NULL GROUP BY 1"""

EDIT_SESSIONS = f"""
WITH pauses AS (
    SELECT *, epoch_us(edited_at) - lag(epoch_us(edited_at)) OVER by_time AS pause
    FROM {EDITS} WHERE uid IS NOT NULL AND edited_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY uid ORDER BY edited_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY uid ORDER BY edited_at) AS session_no
    FROM pauses
)
SELECT uid, min(edited_at) AS session_start, max(edited_at) AS session_end, count(*) AS edits,
       count(DISTINCT id) AS node_count
FROM numbered GROUP BY uid, session_no"""

EDIT_CONFLICTS = f"""
SELECT a.edit_id AS edit_a, b.edit_id AS edit_b, id, a.uid AS uid_a, b.uid AS uid_b,
       a.version_no = b.version_no AS same_version
FROM {EDITS} a JOIN {EDITS} b USING (id)
WHERE a.edit_id < b.edit_id AND a.uid != b.uid
  AND abs(epoch_us(a.edited_at) - epoch_us(b.edited_at)) <= 3600e6"""

MOVED_NODES = f"""
SELECT edit_id, id, e.uid, {distance("n.lat", "n.lon", "e.lat", "e.lon")} AS distance_m
FROM (FROM {EDITS} WHERE edit_op != 'delete' AND {HAS_VALID_COORDINATES}) e JOIN {LOCATED_NODES} n USING (id)
WHERE distance_m > 500"""

LIVE_REPORT = f"""
WITH current_nodes AS ({UPSERT_NODE_EDITS}), current_tags AS ({UPSERT_NODE_TAGS})
SELECT * FROM (WITH nodes AS (FROM current_nodes), nodes_tags AS (FROM current_tags) {REPORT_STORED_TABLES})"""

_TILE = f"if({HAS_VALID_COORDINATES}, [floor(round(lat * 1e7) / 500000)::INTEGER, floor(round(lon * 1e7) / 500000)::INTEGER], NULL)"

CHANGED_TILES = f"""
WITH placed AS (
    SELECT edit_id, id, coalesce(own, stored) AS tile,
           floor(epoch_us(edited_at) / 3600000000)::BIGINT * 3600000000 AS hour_us,
           CASE WHEN edited_at IS NULL THEN 'undated'
                WHEN epoch_us(published_at) < hour_us + 4200000000 THEN 'timely' ELSE 'late' END AS outcome
    FROM (SELECT *, {_TILE} AS own FROM {EDITS}) LEFT JOIN (SELECT id, {_TILE} AS stored FROM nodes) USING (id)
)
SELECT outcome, make_timestamp(hour_us) AS hour_start, tile[1] AS tile_y, tile[2] AS tile_x,
       if(outcome = 'timely', NULL, edit_id) AS edit_id, count(*) AS edits, count(DISTINCT id) AS node_count
FROM placed GROUP BY 1, 2, 3, 4, 5"""
