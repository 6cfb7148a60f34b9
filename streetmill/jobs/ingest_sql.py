"""DuckDB SQL for merging overlapping extracts."""

from streetmill.plans.common_sql import integer

MERGE_OVERLAPPING_EXTRACTS = f"""
SELECT kind, id, element_pos, version_no, edited_at, tags, count(*) OVER (PARTITION BY kind, id) AS copies
FROM (SELECT * REPLACE ({integer("id")} AS id) FROM raw_elements)
WHERE kind IN ('node', 'way', 'relation') AND id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY kind, id
    ORDER BY if(regexp_full_match(version_no, '[0-9]{{1,9}}'), try_cast(version_no AS INTEGER), -1) DESC,
             element_pos DESC
)"""
