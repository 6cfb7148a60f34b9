"""DuckDB SQL fragments shared by the reference queries."""

ELEMENTS = """(
    SELECT 'node' AS kind, id, lat, lon, user_name, uid, changeset, edited_at FROM nodes
    UNION ALL
    SELECT 'way', id, NULL, NULL, user_name, uid, changeset, edited_at FROM ways
)"""

TAGS = "(SELECT 'node' AS kind, * FROM nodes_tags UNION ALL SELECT 'way', * FROM ways_tags)"

RAW_TAGS = """(
    SELECT element_pos, kind, id, (generate_subscripts(tags, 1) - 1)::INTEGER AS tag_pos,
           unnest(tags).k AS k, unnest(tags).v AS v
    FROM raw_elements
)"""

HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

LOCATED_NODES = f"(SELECT id, lat, lon, uid FROM nodes WHERE {HAS_VALID_COORDINATES})"

# Distinct way member rows with the coordinates of the current and next point.
WAY_POINTS = f"""(
    SELECT m.*, n.lat, n.lon, lead(n.lat) OVER along AS next_lat, lead(n.lon) OVER along AS next_lon,
           row_number() OVER along AS place
    FROM (SELECT DISTINCT * FROM ways_nodes) m LEFT JOIN {LOCATED_NODES} n ON n.id = m.node_id
    WINDOW along AS (PARTITION BY m.id ORDER BY member_pos, node_id)
)"""

SPEED_KMH = """CASE WHEN regexp_full_match(maxspeed, '[0-9]{1,3}( km/h| mph)?')
    THEN round(split_part(maxspeed, ' ', 1)::INTEGER * if(maxspeed LIKE '%mph', 1.609344, 1))::INTEGER END"""

EDITS = "(SELECT DISTINCT * FROM node_edits)"

LATEST_EDITS = """(
    SELECT * FROM node_edits
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_no DESC, edit_id DESC) = 1
)"""

APPLICABLE_EDITS = f"""(
    SELECT e.*, n.id IS NOT NULL AS is_stored
    FROM {LATEST_EDITS} e LEFT JOIN nodes n ON n.id = e.id
    WHERE n.version_no IS NULL OR n.version_no < e.version_no
)"""

VALID_TIME = """(
    strftime(try_strptime(edited_at, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = edited_at
    AND regexp_matches(edited_at, '^[0-9]{4}-') AND edited_at >= '0001'
)"""

HAS_PROBLEM_CHARS = r"""regexp_matches(v, '[=+/&<>;''"?%#$@,.\t\r\n]')"""
DIGITS = "regexp_replace(v, '[^0-9]', '', 'g')"
NATIONAL_NUMBER_PATTERN = "'^(?:(?:00)?490?|0)([1-9][0-9]{2})([0-9]+)$'"

PHONE = rf"""CASE WHEN NOT regexp_matches(v, '[,;]') AND regexp_matches({DIGITS}, {NATIONAL_NUMBER_PATTERN})
    THEN regexp_replace({DIGITS}, {NATIONAL_NUMBER_PATTERN}, '(+49) \1 \2') ELSE v END"""

IS_VALID_TAG = f"(k IS NOT NULL AND v IS NOT NULL AND (k IN ('phone', 'fax', 'opening_hours') OR NOT {HAS_PROBLEM_CHARS}))"

# CLEAN_VALUE and LEGACY_VALUE require the tags to be left-joined to name_fixes.
CLEAN_VALUE = f"""CASE
    WHEN k IN ('phone', 'fax') THEN {PHONE}
    WHEN k = 'opening_hours' THEN if(v IN ('0:00-24:00', '00:00-24:00'), '24/7', v)
    ELSE coalesce(new_name, v) END"""

LEGACY_VALUE = f"""CASE
    WHEN k IN ('phone', 'fax') THEN CASE
        WHEN {DIGITS} LIKE '0%' THEN '(+49) ' || substr({DIGITS}, 2, 3) || ' ' || substr({DIGITS}, 7)
        WHEN {DIGITS} != '' THEN '(+49) ' || substr({DIGITS}, 3, 3) || ' ' || substr({DIGITS}, 6) END
    WHEN k = 'opening_hours' THEN if(v IN ('0:00-24:00', '00:00-24:00'), '24/7', NULL)
    ELSE coalesce(new_name, v) END"""

TAG_KEY = "regexp_replace(k, '^[^:]*:', '')"
TAG_TYPE = "if(contains(k, ':'), split_part(k, ':', 1), 'regular')"


def integer(text: str, max_digits: int = 18) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,{max_digits}}}') THEN try_cast({text} AS BIGINT) END"


def parse_decimal(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({text} AS DOUBLE) END"


def replace_invalid_xml_chars(text: str) -> str:
    return rf"regexp_replace({text}, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', chr(65533), 'g')"


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371000 * asin(sqrt(list_min([1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)])))"""


def node_values(key: str, namespace: str = "regular") -> str:
    """Build a subquery of each node's distinct non-empty values for ``key``, as ``id`` and a column named after it."""
    return f"""(
        SELECT DISTINCT id, tag_value AS {key} FROM nodes_tags
        WHERE id IS NOT NULL AND tag_type = '{namespace}' AND tag_key = '{key}' AND tag_value != ''
    )"""
