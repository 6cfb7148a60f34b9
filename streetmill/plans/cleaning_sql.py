"""DuckDB reference SQL for the cleaning queries."""

from streetmill.plans.common_sql import (
    CLEAN_VALUE,
    DIGITS,
    HAS_PROBLEM_CHARS,
    IS_VALID_TAG,
    LEGACY_VALUE,
    NATIONAL_NUMBER_PATTERN,
    PHONE,
    RAW_TAGS,
    TAG_KEY,
    TAG_TYPE,
    parse_decimal,
    integer,
)

CLEAN_TAGS = f"""
SELECT element_pos, tag_pos, kind, id,
       {TAG_KEY} AS tag_key, {CLEAN_VALUE} AS tag_value, {TAG_TYPE} AS tag_type
FROM {RAW_TAGS} LEFT JOIN name_fixes ON v = old_name
WHERE kind IN ('node', 'way') AND {IS_VALID_TAG}"""

CLEAN_TAGS_LEGACY = f"""
SELECT element_pos, tag_pos, kind, id,
       {TAG_KEY} AS tag_key, {LEGACY_VALUE} AS tag_value, {TAG_TYPE} AS tag_type
FROM {RAW_TAGS} LEFT JOIN name_fixes ON v = old_name
WHERE kind IN ('node', 'way') AND k IS NOT NULL AND NOT {HAS_PROBLEM_CHARS}"""

EXPLODE_WAY_MEMBERS = """
SELECT element_pos, id, unnest(node_refs) AS node_id,
       (generate_subscripts(node_refs, 1) - 1)::INTEGER AS member_pos
FROM raw_elements WHERE kind = 'way'"""

SHAPE_ELEMENTS = f"""
WITH cleaned AS (
    SELECT element_pos, list(struct_pack(tag_key, tag_value, tag_type) ORDER BY tag_pos) AS entries
    FROM ({CLEAN_TAGS}) GROUP BY element_pos
), numbered AS (
    SELECT element_pos, list(struct_pack(node_id, member_pos) ORDER BY member_pos) AS entries
    FROM ({EXPLODE_WAY_MEMBERS}) GROUP BY element_pos
)
SELECT element_pos, kind, id, if(kind = 'node', lat, NULL) AS lat, if(kind = 'node', lon, NULL) AS lon,
       user_name, uid, version_no, changeset, edited_at,
       coalesce(cleaned.entries, []) AS tags, coalesce(numbered.entries, []) AS way_nodes
FROM raw_elements LEFT JOIN cleaned USING (element_pos) LEFT JOIN numbered USING (element_pos)
WHERE kind IN ('node', 'way')"""

TYPE_ATTRIBUTES = f"""
WITH texts AS (
    SELECT * REPLACE (if(kind = 'node', lat, NULL) AS lat, if(kind = 'node', lon, NULL) AS lon),
           if(kind = 'node', version_no, NULL) AS node_version
    FROM raw_elements WHERE kind IN ('node', 'way')
), typed AS (
    SELECT element_pos, kind, {integer("id")} AS id, {parse_decimal("lat")} AS lat, {parse_decimal("lon")} AS lon,
           user_name, {integer("uid")} AS uid, ({integer("node_version", 9)})::INTEGER AS node_version,
           if(kind = 'way', version_no, NULL) AS way_version, {integer("changeset")} AS changeset, edited_at,
           list_count([t.id, t.lat, t.lon, t.uid, t.node_version, t.changeset]) AS given
    FROM texts t
)
SELECT * EXCLUDE (given),
       (given - list_count([id, lat, lon, uid, node_version, changeset]))::INTEGER AS lost_values
FROM typed"""

NORMALIZE_PHONES = f"""
SELECT element_pos, tag_pos, k, v, {PHONE} AS phone,
       CASE WHEN contains(v, ',') OR contains(v, ';') THEN 'list'
            WHEN {DIGITS} = '' THEN 'no_digits'
            WHEN regexp_matches({DIGITS}, {NATIONAL_NUMBER_PATTERN}) THEN 'formatted'
            ELSE 'unmatched' END AS outcome
FROM {RAW_TAGS} WHERE kind IN ('node', 'way') AND k IN ('phone', 'fax') AND v IS NOT NULL"""
