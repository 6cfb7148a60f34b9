"""The map data model: element kinds and schemas for the five stored tables and their source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

ELEMENT_KINDS = ("node", "way", "relation")
STORED_KINDS = ("node", "way")

ATTRIBUTES = (
    "id",
    "lat",
    "lon",
    "user_name",
    "uid",
    "version_no",
    "changeset",
    "edited_at",
)

# The tag type of keys without a namespace.
DEFAULT_TAG_TYPE = "regular"

# Maps column names to their XML attribute and CSV header names, where these differ.
_FILE_COLUMN_NAMES = {
    "user_name": "user",
    "version_no": "version",
    "edited_at": "timestamp",
    "tag_key": "key",
    "tag_value": "value",
    "tag_type": "type",
    "member_pos": "position",
}

MapTables = Mapping[str, DataFrame]


def name_in_files(column: str) -> str:
    """Return the XML attribute or CSV header name for a column."""
    return _FILE_COLUMN_NAMES.get(column, column)


@dataclass(frozen=True)
class Table:
    """Definition of a stored table: column names and types in file order, plus constraints."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    unique_id: bool = False
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def kind(self) -> str:
        """The element kind that the table's ``id`` column refers to."""
        return "node" if self.name.startswith("nodes") else "way"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def csv_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def csv_header(self) -> list[str]:
        return [name_in_files(column) for column in self.columns]


_TAG_COLUMNS = {
    "id": "bigint",
    "tag_key": "string",
    "tag_value": "string",
    "tag_type": "string",
}

NODES = Table(
    "nodes",
    {
        "id": "bigint",
        "lat": "double",
        "lon": "double",
        "user_name": "string",
        "uid": "bigint",
        "version_no": "int",
        "changeset": "bigint",
        "edited_at": "string",
    },
    required=("id",),
    unique_id=True,
)
NODES_TAGS = Table("nodes_tags", _TAG_COLUMNS, parents={"id": "nodes"})
WAYS = Table(
    "ways",
    {
        "id": "bigint",
        "user_name": "string",
        "uid": "bigint",
        "version_no": "string",
        "changeset": "bigint",
        "edited_at": "string",
    },
    required=("id",),
    unique_id=True,
)
WAYS_TAGS = Table(
    "ways_tags",
    _TAG_COLUMNS,
    required=("id", "tag_key", "tag_value"),
    parents={"id": "ways"},
)
WAYS_NODES = Table(
    "ways_nodes",
    {"id": "bigint", "node_id": "bigint", "member_pos": "int"},
    required=("id", "node_id", "member_pos"),
    parents={"id": "ways", "node_id": "nodes"},
)

MAP_TABLES = (NODES, NODES_TAGS, WAYS, WAYS_TAGS, WAYS_NODES)

_RAW_TAGS_TYPE = "array<struct<k: string, v: string>>"
_RAW_ELEMENTS_SCHEMA = (
    "element_pos bigint, kind string, id string, lat string, lon string, user_name string, uid string, "
    f"version_no string, changeset string, edited_at string, tags {_RAW_TAGS_TYPE}, node_refs array<string>, "
    "members array<struct<member_kind: string, member_ref: string, member_role: string>>"
)

SCHEMAS = {
    **{table.name: table.schema for table in MAP_TABLES},
    "extract_xml": "element_pos bigint, xml_text string",
    "raw_elements": _RAW_ELEMENTS_SCHEMA,
    "area_elements": _RAW_ELEMENTS_SCHEMA,
    "csv_records": "record_no bigint, export_id bigint, file_name string, record_text string",
    "node_edits": (
        "edit_id bigint, edit_op string, id bigint, lat double, lon double, user_name string, uid bigint, "
        "version_no int, changeset bigint, edited_at timestamp, published_at timestamp, "
        f"tags {_RAW_TAGS_TYPE}, harmful boolean"
    ),
    "name_fixes": "old_name string, new_name string",
    "hours_tags": NODES_TAGS.schema,
    "calendar_regions": (
        "region_id bigint, min_lat double, max_lat double, min_lon double, max_lon double, time_zone string"
    ),
    "holidays": "region_id bigint, holiday_date string, holiday_kind string",
    "moments": "moment_id bigint, moment_at timestamp",
}
