"""DuckDB reference SQL for the contributor queries."""

from streetmill.plans.common_sql import ELEMENTS, HAS_VALID_COORDINATES, VALID_TIME

_KIND_COUNTS = "count(*) FILTER (kind = 'node') AS node_count, count(*) FILTER (kind = 'way') AS way_count"

CONTRIBUTOR_PROFILES = f"""
SELECT uid, list_sort(list_distinct(list(nullif(user_name, '')))) AS user_names, {_KIND_COUNTS},
       count(DISTINCT changeset) AS changeset_count,
       min(edited_at) FILTER ({VALID_TIME}) AS first_edit, max(edited_at) FILTER ({VALID_TIME}) AS last_edit,
       row_number() OVER ranking AS rank,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM {ELEMENTS} WHERE uid IS NOT NULL GROUP BY uid WINDOW ranking AS (ORDER BY count(*) DESC, uid)"""

MONTHLY_ACTIVITY = f"""
WITH dated AS (
    SELECT kind, uid, edited_at[:7] AS "month", min(edited_at[:7]) OVER (PARTITION BY uid) AS first_month
    FROM {ELEMENTS} WHERE {VALID_TIME}
)
SELECT "month", {_KIND_COUNTS}, count(DISTINCT uid) AS users,
       count(DISTINCT uid) FILTER ("month" = first_month) AS new_users,
       (sum(count(*)) OVER (ORDER BY "month"))::BIGINT AS running_total
FROM dated GROUP BY 1"""

CHANGESET_SUMMARY = f"""
SELECT changeset, min(uid) AS uid, {_KIND_COUNTS},
       min(lat) FILTER ({HAS_VALID_COORDINATES}) AS min_lat, max(lat) FILTER ({HAS_VALID_COORDINATES}) AS max_lat,
       min(lon) FILTER ({HAS_VALID_COORDINATES}) AS min_lon, max(lon) FILTER ({HAS_VALID_COORDINATES}) AS max_lon,
       date_diff('second', min(moment), max(moment)) AS seconds
FROM (SELECT *, if({VALID_TIME}, try_cast(edited_at AS TIMESTAMP), NULL) AS moment FROM {ELEMENTS})
WHERE changeset IS NOT NULL GROUP BY changeset"""
