"""DuckDB reference SQL for the node history queries."""

from streetmill.plans.common_sql import (
    EDITS,
    HAS_VALID_COORDINATES,
    WAY_POINTS,
    distance,
)

_VERSIONS = """(
    SELECT * FROM node_edits QUALIFY row_number() OVER (PARTITION BY id, version_no ORDER BY edit_id DESC) = 1
)"""

NODE_VERSION_HISTORY = f"""
SELECT id, version_no, edit_id, edit_op, lat, lon, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       version_no = max(version_no) OVER (PARTITION BY id) AND edit_op != 'delete' AS is_current
FROM {_VERSIONS}"""

TAG_CHANGES = f"""
WITH versions AS (
    SELECT *, lead(version_no) OVER by_age AS next_version, row_number() OVER by_age > 1 AS has_earlier
    FROM {_VERSIONS} WINDOW by_age AS (PARTITION BY id ORDER BY version_no)
), entries AS (
    SELECT * FROM (
        SELECT id, version_no, next_version, has_earlier,
               generate_subscripts(tags, 1) AS place, unnest(tags).k AS k, unnest(tags).v AS v
        FROM versions WHERE edit_op != 'delete'
    )
    WHERE k IS NOT NULL AND v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, version_no, k ORDER BY place DESC) = 1
)
SELECT id, version_no, k,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       old_value, new_value
FROM (SELECT id, next_version AS version_no, k, v AS old_value FROM entries WHERE next_version IS NOT NULL)
FULL JOIN (SELECT id, version_no, k, v AS new_value FROM entries WHERE has_earlier) USING (id, version_no, k)
WHERE old_value IS DISTINCT FROM new_value"""

WAY_NEIGHBOURS_AT_EDIT = f"""
WITH neighbours AS (
    SELECT DISTINCT a.id AS way_id, a.node_id AS id, b.node_id AS neighbour_id
    FROM {WAY_POINTS} a, (VALUES (-1), (1)) steps (step), {WAY_POINTS} b
    WHERE a.id = b.id AND a.place + step = b.place AND a.node_id != b.node_id
), states AS (
    SELECT edit_id, id, version_no, edited_at, if(edit_op != 'delete' AND {HAS_VALID_COORDINATES}, [lat, lon], NULL) AS spot
    FROM {EDITS} WHERE edited_at IS NOT NULL
), paired AS (
    SELECT e.edit_id, way_id, neighbour_id, e.id, e.spot, s.edit_id AS neighbour_edit_id,
           if(s.edit_id IS NULL, if({HAS_VALID_COORDINATES}, [lat, lon], NULL), s.spot) AS there
    FROM states e JOIN neighbours USING (id) LEFT JOIN nodes n ON n.id = neighbour_id
    LEFT JOIN states s
        ON s.id = neighbour_id AND s.edited_at <= e.edited_at AND s.version_no > coalesce(n.version_no, -2147483649)
    QUALIFY row_number() OVER (
        PARTITION BY e.edit_id, way_id, neighbour_id ORDER BY s.version_no DESC, s.edit_id DESC) = 1
)
SELECT edit_id, way_id, neighbour_id, id, neighbour_edit_id, there[1] AS neighbour_lat, there[2] AS neighbour_lon,
       if(spot IS NULL OR there IS NULL, NULL, {distance("spot[1]", "spot[2]", "there[1]", "there[2]")}) AS distance_m
FROM paired"""
