"""DuckDB SQL for the standard report queries."""


def _value_counts(table: str, key: str) -> str:
    return f"""
    SELECT tag_value, count(*) AS num FROM {table} WHERE tag_key = '{key}' AND tag_value IS NOT NULL
    GROUP BY tag_value ORDER BY num DESC, tag_value"""


def _wheelchair_values(marker_value: str) -> str:
    return f"""
    SELECT count(*) AS num, access.tag_value
    FROM nodes_tags place JOIN nodes_tags access USING (id)
    WHERE place.tag_value = '{marker_value}' AND access.tag_key = 'wheelchair' AND access.tag_value IS NOT NULL
    GROUP BY access.tag_value"""


MAP_TOTALS = """
SELECT (SELECT count(*) FROM nodes) AS node_count,
       (SELECT count(*) FROM ways) AS way_count,
       (SELECT count(uid) FROM (SELECT uid FROM nodes UNION SELECT uid FROM ways)) AS unique_users,
       (SELECT count(tag_key) FROM nodes_tags) AS node_tag_count,
       (SELECT count(*) FROM nodes) + (SELECT count(*) FROM ways) AS total_contributions"""

TOP_CONTRIBUTORS = """
SELECT user_name, count(*) AS num FROM (SELECT user_name FROM nodes UNION ALL SELECT user_name FROM ways)
GROUP BY user_name ORDER BY num DESC, user_name NULLS LAST LIMIT 10"""

TOP_KEYS = """
SELECT tag_key, count(*) AS num FROM nodes_tags WHERE tag_key IS NOT NULL
GROUP BY tag_key ORDER BY num DESC, tag_key LIMIT 10"""

TOP_AMENITIES = f"SELECT 'amenity' AS tag_key, * FROM ({_value_counts('nodes_tags', 'amenity')} LIMIT 10)"
TOP_NAMES = f"{_value_counts('nodes_tags', 'name')} LIMIT 20"
TOP_POSTAL_CODES = f"{_value_counts('ways_tags', 'postal_code')} LIMIT 20"
OPENING_HOURS_COUNTS = _value_counts("nodes_tags", "opening_hours")
TOP_MAXSPEEDS = f"{_value_counts('nodes_tags', 'maxspeed')} LIMIT 20"
CAFE_WHEELCHAIR = _wheelchair_values("cafe")
RESTAURANT_WHEELCHAIR = _wheelchair_values("restaurant")

CAFE_OPENING_HOURS = """
SELECT DISTINCT hours.tag_value AS opening_hours, names.tag_value AS name
FROM nodes_tags hours JOIN nodes_tags names USING (id)
WHERE hours.tag_key = 'opening_hours' AND hours.tag_value IS NOT NULL
  AND names.tag_key = 'name' AND names.tag_value IS NOT NULL
  AND id IN (SELECT id FROM nodes_tags WHERE tag_value = 'cafe')"""

REPORT_STORED_TABLES = f"""
SELECT section, NULL::VARCHAR AS label, NULL::VARCHAR AS detail, num
FROM ({MAP_TOTALS}) UNPIVOT (num FOR section IN (COLUMNS(*)))
UNION ALL SELECT 'top_contributors', user_name, NULL, num FROM ({TOP_CONTRIBUTORS})
UNION ALL SELECT 'top_keys', tag_key, NULL, num FROM ({TOP_KEYS})
UNION ALL SELECT 'top_amenities', tag_value, NULL, num FROM ({TOP_AMENITIES})
UNION ALL SELECT 'top_names', tag_value, NULL, num FROM ({TOP_NAMES})
UNION ALL SELECT 'top_postal_codes', tag_value, NULL, num FROM ({TOP_POSTAL_CODES})
UNION ALL SELECT 'opening_hours_counts', tag_value, NULL, num FROM ({OPENING_HOURS_COUNTS})
UNION ALL SELECT 'top_maxspeeds', tag_value, NULL, num FROM ({TOP_MAXSPEEDS})
UNION ALL SELECT 'cafe_wheelchair', tag_value, NULL, num FROM ({CAFE_WHEELCHAIR})
UNION ALL SELECT 'restaurant_wheelchair', tag_value, NULL, num FROM ({RESTAURANT_WHEELCHAIR})
UNION ALL SELECT 'cafe_opening_hours', name, opening_hours, NULL FROM ({CAFE_OPENING_HOURS})"""
