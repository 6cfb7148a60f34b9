"""Cleaning steps that transform raw elements into table rows, each exposed as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from streetmill.functions.cleaning import LEGACY_RULES, STANDARD_RULES, CleaningRules
from streetmill.functions.text import as_decimal, as_integer, as_short_integer
from streetmill.model import ELEMENT_KINDS
from streetmill.operators.parsing import parse_elements
from streetmill.operators.shaping import (
    clean_tag_rows,
    explode_members,
    explode_tags,
    filter_nodes_and_ways,
    filter_by_kind,
    shape,
)
from streetmill.sources.scratch import materialize_with_metrics
from streetmill.sources.tables import Tables
from streetmill.sources.xml_files import report_malformed


def scan_xml_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract into one raw nested record per node, way and relation.

    Malformed rows are dropped and their count is logged.
    """
    parsed = parse_elements(Tables(spark, data_dir)["extract_xml"]).drop("xml_text")
    elements, metrics = materialize_with_metrics(
        parsed, malformed=count_if(col("kind").isNull())
    )
    report_malformed(metrics["malformed"])
    return filter_by_kind(elements, *ELEMENT_KINDS)


def shape_elements(
    spark: SparkSession, data_dir: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return one nested record per raw node and way, with cleaned tags and indexed members."""
    tables = Tables(spark, data_dir)
    return shape(tables["raw_elements"], tables["name_fixes"], rules)


def type_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw node and way attributes to typed columns. Invalid values become null and count in ``lost_values``.

    Node versions are cast to integers and way versions remain strings, matching the stored tables.
    """
    is_node = col("kind") == "node"
    conversions = {
        "id": (col("id"), as_integer),
        "lat": (when(is_node, col("lat")), as_decimal),
        "lon": (when(is_node, col("lon")), as_decimal),
        "uid": (col("uid"), as_integer),
        "node_version": (when(is_node, col("version_no")), as_short_integer),
        "changeset": (col("changeset"), as_integer),
    }
    columns = {name: convert(raw) for name, (raw, convert) in conversions.items()}
    cast_failures = [
        raw.isNotNull() & columns[name].isNull()
        for name, (raw, _) in conversions.items()
    ]
    columns["lost_values"] = sum(flag.cast("int") for flag in cast_failures)
    columns["way_version"] = when(~is_node, col("version_no"))
    typed = filter_nodes_and_ways(Tables(spark, data_dir)["raw_elements"]).withColumns(
        columns
    )
    element_columns = ["element_pos", "kind", "id", "lat", "lon"]
    edit_columns = [
        "user_name",
        "uid",
        "node_version",
        "way_version",
        "changeset",
        "edited_at",
    ]
    return typed.select(*element_columns, *edit_columns, "lost_values")


def explode_way_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw way's node references into rows with zero-based positions, without validating them."""
    return explode_members(Tables(spark, data_dir)["raw_elements"], "element_pos", "id")


def clean_tags(
    spark: SparkSession, data_dir: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the valid tags of raw nodes and ways, with split keys and normalized names, phone numbers and hours."""
    tables = Tables(spark, data_dir)
    tags = explode_tags(
        filter_nodes_and_ways(tables["raw_elements"]), "element_pos", "kind", "id"
    )
    return clean_tag_rows(
        tags.select("element_pos", "tag_pos", "kind", "id", "k", "v"),
        tables["name_fixes"],
        rules,
    )


def clean_tags_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``clean_tags`` with the legacy export rules, which drop or null out many phone numbers and hours."""
    return clean_tags(spark, data_dir, LEGACY_RULES)


def normalize_phones(
    spark: SparkSession, data_dir: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Normalize phone and fax numbers, adding an ``outcome`` that shows which need manual review."""
    tags = explode_tags(
        filter_nodes_and_ways(Tables(spark, data_dir)["raw_elements"]), "element_pos"
    )
    value = col("v")
    phone_tags = tags.filter(col("k").isin(*rules.phone_keys) & value.isNotNull())
    return phone_tags.withColumns(
        {"phone": rules.phone(value), "outcome": rules.phone_outcome(value)}
    )
