"""DuckDB SQL equivalents of the raw element sampling jobs."""

_ELEMENTS_WITH_SAMPLE_FLAG = """(
    SELECT *, (row_number() OVER (ORDER BY element_pos) - 1) % 30 = 0 AS sampled
    FROM raw_elements WHERE kind IN ('node', 'way', 'relation')
)"""

SAMPLE_WITH_WAY_NODES = f"""
SELECT element_pos, kind, id, if(sampled, 'sampled', 'member') AS reason FROM {_ELEMENTS_WITH_SAMPLE_FLAG}
WHERE sampled
   OR kind = 'node' AND id IN (SELECT unnest(node_refs) FROM {_ELEMENTS_WITH_SAMPLE_FLAG} WHERE sampled AND kind = 'way')"""

SAMPLE_COUNT_ERROR = f"""
SELECT kind, k, count(*) AS full_count, count(*) FILTER (sampled) AS sample_count,
       30 * sample_count AS estimate, (estimate - full_count) / full_count AS relative_error
FROM (SELECT kind, sampled, unnest(tags).k AS k FROM {_ELEMENTS_WITH_SAMPLE_FLAG}) WHERE k IS NOT NULL GROUP BY kind, k"""
