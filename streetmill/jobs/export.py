"""Main export job: convert an XML extract into five cleaned CSV tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from streetmill.errors import InvalidElementError
from streetmill.functions.cleaning import LEGACY_RULES, STANDARD_RULES, CleaningRules
from streetmill.operators.parsing import parse_elements
from streetmill.operators.shaping import (
    to_export_format,
    filter_nodes_and_ways,
    stack_tables,
    to_tables,
)
from streetmill.operators.validation import find_first_violation
from streetmill.sources.csv_files import read_csv_tables, write_csv_tables
from streetmill.sources.scratch import materialize, output_path, scratch_path
from streetmill.sources.tables import Tables
from streetmill.sources.versions import Version, new_version
from streetmill.sources.xml_files import read_extract, write_well_formed


def export_extract(
    spark: SparkSession,
    source: str,
    output: str,
    name_fixes: DataFrame,
    *,
    validate: bool = False,
    rules: CleaningRules = STANDARD_RULES,
) -> Version:
    """Read nodes and ways from XML files, clean them, and publish the five CSV tables.

    The job fails on a malformed or truncated file and, if ``validate`` is set, on the first invalid element.
    In both cases, existing output is left unchanged.
    """
    elements = read_extract(spark, source)
    if validate and not (result := find_first_violation(elements).first()).passed:
        raise InvalidElementError(
            f"{result.kind} {result.id!r} has a missing or malformed {result.field!r}"
        )
    return export_elements(elements, name_fixes, output, rules)


def export_elements(
    elements: DataFrame,
    name_fixes: DataFrame,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
    **notes: Any,
) -> Version:
    """Atomically publish parsed elements as the five CSV tables, replacing any previous export."""
    with new_version(elements.sparkSession, output) as version:
        write_csv_tables(to_tables(elements, name_fixes, rules), version.folder)
        version.notes.update(notes)
    return version


def export_xml_to_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Export the well-formed rows of the extract table and return the rows read back from the CSV output."""
    tables = Tables(spark, data_dir)
    xml_dir = scratch_path(spark)
    write_well_formed(tables["extract_xml"], xml_dir)
    version = export_extract(
        spark,
        xml_dir,
        output_path(spark, output, "csv"),
        tables["name_fixes"],
        rules=rules,
    )
    return to_export_format(stack_tables(read_csv_tables(spark, version.folder)))


def export_xml_to_csv_legacy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``export_xml_to_csv`` with the legacy cleaning rules, for compatibility with older exports."""
    return export_xml_to_csv(spark, data_dir, output, LEGACY_RULES)


def export_with_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the extract table only if all its well-formed nodes and ways are valid.

    Returns a single row with a ``passed`` flag and, on failure, the first invalid element and its first failing field.
    """
    tables = Tables(spark, data_dir)
    elements = materialize(
        filter_nodes_and_ways(parse_elements(tables["extract_xml"])).drop("xml_text")
    )
    validation_df = materialize(find_first_violation(elements))
    if validation_df.first().passed:
        export_elements(
            elements, tables["name_fixes"], output_path(spark, output, "csv")
        )
    return validation_df
