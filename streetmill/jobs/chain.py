"""Resumable end-to-end pipeline from an XML extract to CSV files, stored tables and a report.

Each stage publishes its output with a fingerprint of its inputs, and is skipped if the published fingerprint
already matches. An interrupted run therefore resumes at the first incomplete stage, while a change to the
extract or the cleaning rules reruns every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streetmill.functions.cleaning import (
    LEGACY_RULES,
    STANDARD_RULES,
    CleaningRules,
    LegacyRules,
)
from streetmill.jobs.export import export_elements
from streetmill.jobs.ingest import loaded, get_quarantined_rows, triage
from streetmill.jobs.load import load_csv_files
from streetmill.plans.report import full_report
from streetmill.sources.files import list_files
from streetmill.sources.scratch import output_path
from streetmill.sources.stages import fingerprint, run_stage
from streetmill.sources.store import TableStore, publish_table
from streetmill.sources.tables import Tables, table_path
from streetmill.sources.versions import current_folder
from streetmill.sources.xml_split import split_extract


def run_pipeline(
    read_fragments: Callable[[], DataFrame],
    input_files: DataFrame,
    name_fixes: DataFrame,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Update the ``quarantine``, ``csv``, ``tables`` and ``report`` subfolders of ``output`` and return the report.

    ``input_files`` lists the files that ``read_fragments`` reads. Legacy rules keep the report compatible with older
    ones: anonymous and incomplete elements are retained, only rows that would fail the load are quarantined, and all
    anonymous edits count as one additional user.
    """
    spark = name_fixes.sparkSession
    is_legacy = isinstance(rules, LegacyRules)
    quarantine_dir, csv_dir, tables_dir, report_dir = (
        f"{output}/{stage}" for stage in ("quarantine", "csv", "tables", "report")
    )

    def export_csv(origin: str) -> None:
        triaged_df = triage(read_fragments(), only_ids=is_legacy)
        publish_table(get_quarantined_rows(triaged_df), quarantine_dir, "quarantine")
        export_elements(loaded(triaged_df), name_fixes, csv_dir, rules, origin=origin)

    def load_tables(origin: str) -> None:
        load_csv_files(spark, csv_dir, tables_dir, only_ids=is_legacy, origin=origin)

    def write_report(origin: str) -> None:
        report_df = full_report(Tables(spark, tables_dir), anonymous_as_user=is_legacy)
        TableStore(spark, report_dir).commit({"report": report_df}, origin=origin)

    upstream_id = run_stage(
        spark,
        csv_dir,
        export_csv,
        f"{fingerprint(input_files)} {fingerprint(name_fixes)} {rules!r}",
    )
    upstream_id = run_stage(spark, tables_dir, load_tables, upstream_id)
    run_stage(spark, report_dir, write_report, upstream_id)
    return TableStore(spark, report_dir).read("report")


def run_pipeline_from_files(
    spark: SparkSession,
    source: str,
    output: str,
    name_fixes: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Run the pipeline on XML files."""
    source_dir = current_folder(spark, source)
    return run_pipeline(
        lambda: split_extract(spark, source_dir),
        list_files(spark, source_dir),
        name_fixes,
        output,
        rules,
    )


def extract_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Run the pipeline on the extract table. Pass the same ``output`` again to resume an interrupted run."""
    tables = Tables(spark, data_dir)
    output = output_path(spark, output, "chain")
    input_files = list_files(spark, table_path(data_dir, "extract_xml"))
    return run_pipeline(
        lambda: tables["extract_xml"], input_files, tables["name_fixes"], output, rules
    )


def extract_to_report_legacy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``extract_to_report`` with the legacy cleaning rules, for comparison with reports on older exports."""
    return extract_to_report(spark, data_dir, output, LEGACY_RULES)
