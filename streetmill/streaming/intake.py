"""Streaming ingestion jobs that clean incoming data and append it to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streetmill.functions.cleaning import STANDARD_RULES, CleaningRules
from streetmill.model import MAP_TABLES
from streetmill.operators.edits import clean_edit_tags
from streetmill.operators.shaping import to_export_format, stack_tables, to_tables
from streetmill.sources.files import escape_glob
from streetmill.sources.scratch import output_path
from streetmill.sources.store import Change, TableStore
from streetmill.sources.tables import Tables
from streetmill.sources.versions import latest_version, new_version
from streetmill.sources.xml_files import read_extract, write_well_formed
from streetmill.streaming.runner import (
    append_rows,
    read_appended_rows,
    commit_batches,
    file_stream,
    deduplicate_edits,
    stored_feed,
)

EDIT_TAGS_SCHEMA = "edit_id bigint, tag_pos int, id bigint, tag_key string, tag_value string, tag_type string"

_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_extracts(
    input_dir: str,
    name_fixes: DataFrame,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Append the cleaned nodes and ways of each XML file in ``input_dir`` to five text tables, exactly once.

    The stream contains only file paths, and each batch reads its files block by block. A batch is committed to all
    five tables atomically. Files must be complete when moved into the directory: a truncated or malformed file fails
    the stream before any of its batch is committed. Spark ignores zero-byte files.
    """
    spark = name_fixes.sparkSession

    def ingest_batch(batch_df: DataFrame, _: TableStore) -> dict[str, Change]:
        # Safe to collect: these are the paths of one batch, which Spark has just listed on the driver anyway.
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        tables = (
            to_tables(read_extract(spark, paths), name_fixes, rules) if paths else {}
        )
        return {name: Change(df) for name, df in tables.items()}

    files = file_stream(spark).load(
        input_dir, "binaryFile", _FILES_SCHEMA, recursiveFileLookup=True
    )
    return commit_batches(files.select("path"), output, ingest_batch, follow)


def stream_xml_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the extract table to a watched directory as XML files, ingest them and return all appended rows."""
    tables = Tables(spark, data_dir)
    output = output_path(spark, output, "ingested")
    # Write the files only once, so that a resumed run does not ingest them again under new names.
    input_version = latest_version(spark, f"{output}/inbox")
    if input_version is None:
        with new_version(spark, f"{output}/inbox") as input_version:
            write_well_formed(tables["extract_xml"], input_version.folder)
    watch_extracts(
        input_version.folder, tables["name_fixes"], output
    ).awaitTermination()
    store = TableStore(spark, output)
    return to_export_format(
        stack_tables({table.name: store.read(table.name) for table in MAP_TABLES})
    )


def keep_edit_tags(
    edits: DataFrame,
    name_fixes: DataFrame,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Deduplicate the edits and append their cleaned tags to a table."""
    tagged_edits = edits.filter("size(tags) > 0").select(
        "edit_id", "edit_op", "id", "tags"
    )
    return append_rows(
        clean_edit_tags(deduplicate_edits(tagged_edits), name_fixes, rules),
        output,
        follow,
    )


def stream_clean_edit_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed through tag cleaning and return the appended tags."""
    output = output_path(spark, output, "edit-tags")
    keep_edit_tags(
        stored_feed(spark, data_dir), Tables(spark, data_dir)["name_fixes"], output
    ).awaitTermination()
    return read_appended_rows(spark, output, EDIT_TAGS_SCHEMA)
