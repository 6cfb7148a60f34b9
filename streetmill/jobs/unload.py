"""Export the stored map as an XML extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_xml,
    instr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    substr,
    transform,
    when,
    xxhash64,
)

from streetmill.functions.cleaning import build_raw_key
from streetmill.functions.text import plain_decimal
from streetmill.functions.xml import (
    ELEMENT_SCHEMA,
    READ_OPTIONS,
    element_columns,
    escape,
    start_tag,
    storable,
)
from streetmill.model import MAP_TABLES, NODES, WAYS, MapTables, name_in_files
from streetmill.operators.shaping import union_by_name
from streetmill.operators.sizing import with_column_computed_once
from streetmill.operators.skew import salted_join
from streetmill.operators.ways import get_way_members
from streetmill.sources.files import run_concurrently
from streetmill.sources.scratch import output_path
from streetmill.sources.tables import Tables
from streetmill.sources.versions import Version, new_version
from streetmill.sources.xml_files import file_count_for, write_documents

_START, _MEMBERS, _TAGS, _END = range(4)
_ELEMENT_TABLES = {"node": NODES, "way": WAYS}
_LARGE_ELEMENT_BYTES = 50_000


def write_extract(tables: MapTables, output: str) -> Version:
    """Publish the five map tables as XML files in the ``nodes`` and ``ways`` subdirectories.

    Each tag and member is a separate line, and a single sort groups the lines by element, so an entire
    element never has to fit in memory. Orphaned tags and members are dropped.
    """
    spark = tables["nodes"].sparkSession
    with new_version(spark, output) as version:

        def write_elements(kind: str) -> None:
            lines = _build_element_lines(kind, tables)
            file_count = file_count_for(
                *(tables[table.name] for table in MAP_TABLES if table.kind == kind)
            )
            file_index = pmod(xxhash64("id"), lit(file_count))
            sort_columns = lines.drop("xml_text").columns
            write_documents(
                lines,
                f"{version.folder}/{kind}s",
                file_index,
                file_count,
                sort_columns,
                late_text=_deferred_xml_text(kind),
            )

        run_concurrently(spark, write_elements, _ELEMENT_TABLES)
    return version


def _build_element_lines(kind: str, tables: MapTables) -> DataFrame:
    """Build one row of sort keys per XML line for an element kind. Only start tags have ``xml_text`` at this stage."""
    elements = tables[f"{kind}s"]
    tags = tables[f"{kind}s_tags"]
    formatters = {"string": escape, "double": plain_decimal}
    attributes = {
        name_in_files(column): (
            formatters[data_type](col(column))
            if data_type in formatters
            else col(column)
        )
        for column, data_type in _ELEMENT_TABLES[kind].columns.items()
    }
    valid_tags = salted_join(
        tags.dropna(subset=["tag_key", "tag_value"]),
        elements.select("id"),
        ["id"],
        "left_semi",
    )
    raw_key = build_raw_key(col("tag_type"), col("tag_key"))
    tag_pairs = valid_tags.withColumns(
        {"k": storable(raw_key), "v": storable(col("tag_value"))}
    )
    boundary_lines = elements.withColumn("part", explode(lit([_START, _END])))
    start_xml = when(col("part") == _START, start_tag(kind, attributes))
    parts = [
        boundary_lines.select("id", "part", start_xml.alias("xml_text")),
        tag_pairs.select("id", lit(_TAGS).alias("part"), "k", "v"),
    ]
    if kind == "way":
        members = get_way_members(tables["ways_nodes"], elements)
        parts.append(
            members.select("id", lit(_MEMBERS).alias("part"), "member_pos", "node_id")
        )
    return union_by_name(parts)


def _deferred_xml_text(kind: str) -> Column:
    """Render the XML for tags, members and end tags from their sort columns."""

    def render_child(name: str, **attributes: Column) -> Column:
        return concat(lit("  "), start_tag(name, attributes, self_closing=True))

    part = col("part")
    tag_xml = render_child("tag", k=escape(col("k")), v=escape(col("v")))
    text = when(part == _END, f"</{kind}>").when(part == _TAGS, tag_xml)
    return (
        text.when(part == _MEMBERS, render_child("nd", ref=col("node_id")))
        if kind == "way"
        else text
    )


def _read_written_elements(
    spark: SparkSession, extract: Version, kind: str
) -> DataFrame:
    """Read and parse the exported elements of one kind.

    Spark's XML parser is quadratic in an element's child count, which is unbounded in the stored tables.
    These files have one tag per line, so large elements are parsed in chunks of 1,000 lines instead.
    """
    start_marker, end_tag = f"<{kind} ", f"</{kind}>"
    records = spark.read.text(f"{extract.folder}/{kind}s", lineSep=end_tag).filter(
        col("value").contains(start_marker)
    )
    fragments = records.select(
        substr("value", instr("value", start_marker)).alias("text")
    )

    def parse_chunk(chunk: Column, index: Column) -> Column:
        wrapped_xml = concat_ws("", when(index > 0, f"<{kind}>"), chunk, lit(end_tag))
        return from_xml(
            wrapped_xml, ELEMENT_SCHEMA, {**READ_OPTIONS, "mode": "FAILFAST"}
        )

    line_chunks = regexp_extract_all("text", lit(r"(?:[^\n]*+\n){1,1000}+"), 0)
    chunks = when(octet_length("text") < _LARGE_ELEMENT_BYTES, array("text")).otherwise(
        line_chunks
    )
    element = expr("pieces[0]")
    for child in ("tag", "nd"):
        element = element.withField(
            child, expr(f"flatten(array_compact(pieces.{child}))")
        )
    parsed = with_column_computed_once(
        fragments, "pieces", transform(chunks, parse_chunk)
    ).withColumn("element", element)
    return parsed.select(lit(kind).alias("kind"), *element_columns("element"))


def write_tables_to_xml(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored map as an XML extract, and return its nodes and ways as read back from the files."""
    extract = write_extract(
        Tables(spark, data_dir), output_path(spark, output, "extract")
    )
    nodes, ways = (
        _read_written_elements(spark, extract, kind) for kind in _ELEMENT_TABLES
    )
    return nodes.union(ways).selectExpr(
        "kind",
        "bigint(id)",
        "double(lat)",
        "double(lon)",
        "user_name",
        "bigint(uid)",
        "version_no",
        "bigint(changeset)",
        "edited_at",
        "tags",
        "CAST(node_refs AS array<bigint>) AS node_ids",
    )
