"""DuckDB reference SQL for the audit queries."""

from streetmill.plans.common_sql import (
    CLEAN_VALUE,
    HAS_PROBLEM_CHARS,
    IS_VALID_TAG,
    LEGACY_VALUE,
    RAW_TAGS,
    TAGS,
)

_COMPLETE_TAGS = f"(FROM {RAW_TAGS} WHERE kind IN ('node', 'way') AND k IS NOT NULL AND v IS NOT NULL)"

AUDIT_NAME_FIXES = f"""
SELECT old_name, new_name, count(v) AS hits, count(DISTINCT element_pos) AS elements,
       list_sort(list_distinct(list(k))) AS raw_keys
FROM name_fixes LEFT JOIN {RAW_TAGS} ON v = old_name GROUP BY old_name, new_name"""

AUDIT_PHONE_FORMATS = f"""
SELECT regexp_replace(v, '[0-9]+', '9', 'g') AS pattern, count(*) AS num,
       count(DISTINCT v) AS distinct_values, min(v) AS example
FROM {RAW_TAGS} WHERE kind = 'node' AND k IN ('phone', 'fax') AND v IS NOT NULL GROUP BY 1"""

AUDIT_POSTCODES = f"""
SELECT v AS postcode, count(*) AS num, regexp_full_match(v, '[0-9]{{5}}') AS five_digits
FROM {RAW_TAGS} WHERE kind = 'node' AND k = 'addr:postcode' AND v IS NOT NULL GROUP BY v"""

AUDIT_PROBLEM_CHARS = f"""
WITH chars AS (SELECT k, unnest(list_distinct(regexp_extract_all(v, '(?s).'))) AS v FROM {_COMPLETE_TAGS}),
per_char AS (SELECT k, v AS problem_char, count(*) AS num FROM chars WHERE {HAS_PROBLEM_CHARS} GROUP BY k, v),
per_key AS (
    SELECT k, count(*) FILTER ({HAS_PROBLEM_CHARS}) AS key_hits, count(*) AS key_total
    FROM {_COMPLETE_TAGS} GROUP BY k
)
SELECT * FROM per_char JOIN per_key USING (k)"""

AUDIT_KEY_COLLISIONS = f"""
SELECT kind, id, tag_key, count(*) AS num, list_sort(list_distinct(list(tag_type))) AS tag_types,
       list_sort(list_distinct(list(tag_value))) AS tag_values
FROM {TAGS} WHERE id IS NOT NULL AND tag_key IS NOT NULL GROUP BY kind, id, tag_key HAVING count(*) > 1"""

COMPARE_CLEANING_RULES = f"""
WITH cleaned AS (
    SELECT k, {IS_VALID_TAG} AS kept, NOT {HAS_PROBLEM_CHARS} AS kept_before,
           {CLEAN_VALUE} AS value_now, {LEGACY_VALUE} AS value_before
    FROM {_COMPLETE_TAGS} LEFT JOIN name_fixes ON v = old_name
)
SELECT k, count(*) AS total,
       count(*) FILTER (NOT kept AND NOT kept_before) AS dropped,
       count(*) FILTER (kept AND NOT kept_before) AS rescued,
       count(*) FILTER (kept AND kept_before AND value_before IS NULL) AS blanked,
       count(*) FILTER (kept AND kept_before AND value_before != value_now) AS different,
       count(*) FILTER (kept AND kept_before AND value_before = value_now) AS same
FROM cleaned GROUP BY k"""
