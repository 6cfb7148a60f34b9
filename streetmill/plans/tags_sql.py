"""DuckDB SQL equivalents of the tag usage queries."""

from streetmill.plans.common_sql import TAGS

SEARCH_TAGS = f"""
SELECT * FROM {TAGS} t
SEMI JOIN (FROM {TAGS} WHERE tag_value IN ('cafe', 'restaurant')) eateries USING (kind, id)
SEMI JOIN (FROM {TAGS} WHERE tag_key = 'wheelchair' AND tag_value = 'yes') step_free USING (kind, id)"""

TAG_KEY_PROFILE = f"""
WITH counted AS (
    SELECT *, nullif(tag_value, '') AS filled,
           count(nullif(tag_value, '')) OVER (PARTITION BY kind, tag_type, tag_key, tag_value) AS uses
    FROM {TAGS} WHERE tag_type IS NOT NULL AND tag_key IS NOT NULL
)
SELECT kind, tag_type, tag_key, count(*) AS row_count, count(DISTINCT id) AS elements,
       count(*) - count(filled) AS missing_values, count(DISTINCT filled) AS distinct_values,
       first(filled ORDER BY uses DESC, filled) AS top_value, max(uses) AS top_count
FROM counted GROUP BY kind, tag_type, tag_key"""

FREQUENT_KEY_SETS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT id, tag_type || ':' || tag_key AS item FROM nodes_tags
    WHERE id IS NOT NULL AND tag_type IS NOT NULL AND tag_key IS NOT NULL
), grown AS (
    SELECT id, []::VARCHAR[] AS items, count(*) OVER () AS node_count FROM (SELECT DISTINCT id FROM held)
    UNION ALL
    SELECT id, list_append(items, item), node_count FROM grown JOIN held USING (id)
    WHERE len(items) = 0 OR item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(2, node_count / 100)
)
SELECT items, count(*) AS num, count(*) / node_count AS support
FROM grown WHERE len(items) > 0 GROUP BY items, node_count"""

NAME_VARIANTS = f"""
WITH names AS (
    SELECT tag_value AS name, count(*) AS num,
           replace(replace(lower(nfc_normalize(tag_value)), ' ', ''), '-', '') AS form
    FROM {TAGS} WHERE tag_key = 'name' AND tag_type = 'regular' GROUP BY tag_value HAVING length(form) >= 5
), shortened AS (
    SELECT form, place, substr(form, 1, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT DISTINCT form, unnest(range(1, length(form) + 1)) AS place FROM names)
), near AS (
    SELECT form, form AS other FROM names
    UNION SELECT a.form, b.form FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT form, rest FROM shortened
    UNION SELECT rest, form FROM shortened
)
SELECT a.name, a.num, b.name AS suggestion, b.num AS suggestion_num, (a.form != b.form)::INTEGER AS distance
FROM names a JOIN near USING (form) JOIN names b ON b.form = near.other AND b.num > a.num
QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY b.num DESC, b.name) = 1"""
