"""Pure-Python reference implementations of the XML and CSV jobs, used to verify the Spark results."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from tests.support import read_table

ATTRIBUTES = ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp")
EXPORT_COLUMNS = (
    "table_name",
    *ATTRIBUTES,
    "key",
    "value",
    "type",
    "node_id",
    "position",
)
HEADERS = {
    "nodes": list(ATTRIBUTES),
    "ways": ["id", *ATTRIBUTES[3:]],
    "nodes_tags": ["id", "key", "value", "type"],
    "ways_tags": ["id", "key", "value", "type"],
    "ways_nodes": ["id", "node_id", "position"],
}


def integer(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]{1,18}", text or "") else None


def decimal(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def parse(text: str) -> Element | None:
    try:
        return ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None


def extract(data_dir: str, *element_types: str) -> dict[int, Element | None]:
    """Return the parsed elements keyed by position, filtered to ``element_types`` if any are given."""
    rows = sorted(
        (row["element_pos"], row["xml_text"])
        for row in read_table(data_dir, "extract_xml")
    )
    parsed = {position: parse(text) for position, text in rows}
    return {
        pos: elem
        for pos, elem in parsed.items()
        if not element_types or (elem is not None and elem.tag in element_types)
    }


def name_fixes(data_dir: str) -> dict[str, str]:
    return {
        row["old_name"]: row["new_name"] for row in read_table(data_dir, "name_fixes")
    }


def children(element: Element, name: str, *attributes: str) -> list[tuple]:
    return [tuple(map(child.get, attributes)) for child in element.findall(name)]


def legacy_phone(value: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", value or "")
    area, subscriber = (
        (slice(1, 4), slice(6, None))
        if digits.startswith("0")
        else (slice(2, 5), slice(5, None))
    )
    return f"(+49) {digits[area]} {digits[subscriber]}" if digits else None


def phone(value: str) -> str:
    match = re.fullmatch(
        "(?:(?:00)?490?|0)([1-9][0-9]{2})([0-9]+)", re.sub("[^0-9]", "", value)
    )
    return (
        match.expand(r"(+49) \1 \2") if match and not set(value) & set(",;") else value
    )


def cleaned_tags(
    element: Element, fixes: dict[str, str], legacy: bool = False
) -> Iterator[dict]:
    for key, value in children(element, "tag", "k", "v"):
        has_custom_cleaner = key in ("phone", "fax", "opening_hours")
        if key is None or value is None:
            continue
        if set(value) & set("=+/&<>;'\"?%#$@,.\t\r\n") and (
            legacy or not has_custom_cleaner
        ):
            continue
        if not has_custom_cleaner:
            value = fixes.get(value, value)
        elif key != "opening_hours":
            value = legacy_phone(value) if legacy else phone(value)
        elif re.fullmatch("0?0:00-24:00", value):
            value = "24/7"
        elif legacy:
            value = None
        namespace, key = key.split(":", 1) if ":" in key else ("regular", key)
        yield {"key": key, "value": value, "type": namespace}


def table_rows(
    elements: Iterable[Element], fixes: dict[str, str], legacy: bool = False
) -> Iterator[dict]:
    for element in elements:
        table, element_id = f"{element.tag}s", element.get("id")
        yield {
            "table_name": table,
            **{name: element.get(name) for name in HEADERS[table]},
        }
        yield from (
            {"table_name": f"{table}_tags", "id": element_id, **tag}
            for tag in cleaned_tags(element, fixes, legacy)
        )
        for index, (ref,) in enumerate(
            children(element, "nd", "ref") if table == "ways" else []
        ):
            position = min(index, 1) if legacy else index
            yield {
                "table_name": "ways_nodes",
                "id": element_id,
                "node_id": ref,
                "position": position,
            }


def expected_export_rows(
    elements: Iterable[Element], fixes: dict[str, str], legacy: bool = False
) -> list[list]:
    rows = table_rows(elements, fixes, legacy)
    return [
        [None if row.get(name) == "" else row.get(name) for name in EXPORT_COLUMNS]
        for row in rows
    ]


def first_invalid_field(element: Element) -> str | None:
    fields = [(name, element.get(name)) for name in HEADERS[f"{element.tag}s"]]
    fields += [
        ("ref", ref)
        for (ref,) in children(element, "nd", "ref")
        if element.tag == "way"
    ]
    fields += [
        (name, text) for name in "kv" for (text,) in children(element, "tag", name)
    ]
    parsers = dict.fromkeys(("id", "uid", "changeset", "ref"), integer) | dict.fromkeys(
        ("lat", "lon"), decimal
    )
    return next(
        (
            name
            for name, text in fields
            if text is None or parsers.get(name, str)(text) is None
        ),
        None,
    )


def statuses(
    elements: dict[int, Element | None], validate_ids_only: bool = False
) -> dict[int, str]:
    status, versions_by_key = {}, defaultdict(list)
    for position, element in elements.items():
        if element is None or element.tag not in ("node", "way"):
            status[position] = "malformed" if element is None else "skipped"
        elif (
            first_invalid_field(element) == "id"
            if validate_ids_only
            else first_invalid_field(element)
        ):
            status[position] = "invalid"
        else:
            status[position], version = "superseded", element.get("version", "")
            version_no = int(version) if re.fullmatch("[0-9]{1,9}", version) else -1
            versions_by_key[element.tag, int(element.get("id"))].append(
                (version_no, position)
            )
    return status | {
        max(versions)[1]: "loaded" for versions in versions_by_key.values()
    }


def csv_fields(record: str) -> list[str] | None:
    """Parse a CSV record. Return None unless its fields, quoted or unquoted, round-trip to the same text."""
    try:
        fields = next(csv.reader([record], strict=True)) or [""]
    except csv.Error:
        return None
    field_patterns = (
        re.escape('"' + field.replace('"', '""') + '"')
        + ("" if set(field) & set('"\r\n') else f"|{re.escape(field)}")
        for field in fields
    )
    return (
        fields
        if re.fullmatch(
            ",".join(f"(?:{pattern})" for pattern in field_patterns), record
        )
        else None
    )


def csv_exports(data_dir: str) -> dict[int, dict[str, list]]:
    """Return the parsed CSV records grouped by export id and table, header first."""
    exports = defaultdict(lambda: {table: [] for table in HEADERS})
    for row in sorted(
        read_table(data_dir, "csv_records"), key=lambda row: row["record_no"]
    ):
        files = {
            f"{table}.csv": records
            for table, records in exports[row["export_id"]].items()
        }
        files.get(row["file_name"], []).append(csv_fields(row["record_text"]))
    return exports


def typed_records(records: list, table: str) -> list[dict]:
    parsers = dict.fromkeys(
        ("id", "uid", "changeset", "node_id", "position", "node_version"), integer
    )
    parsers |= {"lat": decimal, "lon": decimal}
    column_map = {
        name: f"{table[:-1]}_version" if name == "version" else name
        for name in HEADERS[table]
    }
    return [
        {
            target: parsers.get(target, str)(fields[records[0].index(source)])
            for source, target in column_map.items()
        }
        for fields in records[1:]
    ]


def verdict(files: dict[str, list]) -> str:
    if not all(files.values()):
        return "missing_file"
    if any(
        None in records or len(set(map(len, records))) > 1 for records in files.values()
    ):
        return "bad_record"
    if any(set(HEADERS[table]) - set(records[0]) for table, records in files.items()):
        return "missing_column"
    parsed = {
        table: typed_records(records, table)
        for table, records in files.items()
        if table != "nodes_tags"
    }
    if any(
        row.get(name, 0) is None
        for rows in parsed.values()
        for row in rows
        for name in HEADERS["ways_nodes"]
    ):
        return "missing_number"
    if any(
        len({row["id"] for row in parsed[table]}) < len(parsed[table])
        for table in ("nodes", "ways")
    ):
        return "repeated_id"
    return "ok"
