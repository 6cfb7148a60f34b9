"""Load CSV exports into five typed tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    greatest,
    least,
    lit,
    min_by,
    split,
    try_element_at,
    when,
)

from streetmill.errors import LoadError
from streetmill.functions.csv import csv_fields
from streetmill.jobs.colocate import write_bucketed_tables
from streetmill.model import MAP_TABLES, MapTables, Table, name_in_files
from streetmill.operators.constraints import load_blockers
from streetmill.operators.shaping import (
    sort_for_storage,
    stack_tables,
    cast_column,
    cast_tables,
)
from streetmill.operators.sizing import (
    broadcast_if_few_rows,
    materialize_if_large,
    spread,
)
from streetmill.operators.skew import salted_join
from streetmill.sources.csv_files import read_csv_tables
from streetmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_path,
)
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables
from streetmill.sources.versions import Version, latest_version

log = logging.getLogger(__name__)

_FILE_KEYS = ["export_id", "file_name"]


def load_csv_files(
    spark: SparkSession,
    source: str,
    output: str,
    line_breaks: bool = True,
    *,
    only_ids: bool = False,
    buckets: int | None = None,
    **notes: str,
) -> Version:
    """Load one export's five CSV files, atomically replacing the stored tables.

    A missing required value or a duplicate node or way id aborts the load, and readers still see the previous tables.
    With ``only_ids``, as in legacy loads, only node and way ids are required. If ``buckets`` is set, the tables are
    bucketed as described in ``write_bucketed_tables``; 0 derives the bucket count from their size.
    """

    def validate_constraints(tables: MapTables) -> None:
        if violations := sorted(
            row.problem for row in load_blockers(tables, only_ids).collect()
        ):
            raise LoadError(f"{source} cannot be loaded: {'; '.join(violations)}")

    typed_tables = cast_tables(read_csv_tables(spark, source, line_breaks))
    if buckets is None:
        TableStore(spark, output).commit(
            sort_for_storage(typed_tables), validate_constraints, **notes
        )
    else:
        write_bucketed_tables(
            {name: materialize_if_large(df) for name, df in typed_tables.items()},
            output,
            buckets,
            validate_constraints,
            **notes,
        )
    return latest_version(spark, output)


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Split CSV records into fields and reorder them to match the table schema, using each file's header.

    Returns each record's ``fields`` and the flags ``is_data`` (a data row in one of the five files), ``is_broken``
    (a malformed record) and ``lacks_column`` (its header is missing a column). Records from unrecognized files have
    a null ``file_name``.
    """
    with_headers = salted_join(
        spread(records), _parse_headers(records), _FILE_KEYS, sized_by=records
    )
    return with_headers.withColumn("found", csv_fields(col("record_text"))).selectExpr(
        "export_id",
        "if(is_wanted, file_name, NULL) AS file_name",
        "is_wanted AND record_no > header_no AS is_data",
        "is_wanted AND NOT coalesce(array_size(found) = width, false) AS is_broken",
        "array_contains(places, -1) AS lacks_column",
        "transform(places, place -> get(found, place)) AS fields",
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return each file header's record number, ``width`` and table column indexes (``places``, -1 if missing)."""
    expected_headers = [
        (table.csv_name, ",".join(table.csv_header)) for table in MAP_TABLES
    ]
    headers_by_file = create_map(
        *(lit(text) for entry in expected_headers for text in entry)
    )
    return (
        records.groupBy(_FILE_KEYS)
        .agg(
            F.min("record_no").alias("header_no"),
            csv_fields(min_by("record_text", "record_no")).alias("names"),
        )
        .withColumn("wanted", split(try_element_at(headers_by_file, "file_name"), ","))
        .selectExpr(
            *_FILE_KEYS,
            "header_no",
            "array_size(names) AS width",
            "wanted IS NOT NULL AS is_wanted",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
        )
    )


def _cast_field(table: Table, column: str) -> Column:
    return cast_column(
        table, column, expr(f"get(fields, {list(table.columns).index(column)})")
    )


def _is_table_row(table: Table) -> Column:
    return expr(f"is_data AND file_name = '{table.csv_name}'")


def validate_exports(parsed_records: DataFrame) -> DataFrame:
    """Return each export's ``verdict`` (``ok`` or the first failed check) and its ``data_records`` count."""
    null_checks = [
        _is_table_row(table) & _cast_field(table, column).isNull()
        for table in MAP_TABLES
        for column in table.required
    ]
    unique_ids = [
        when(_is_table_row(table), _cast_field(table, "id"))
        for table in MAP_TABLES
        if table.unique_id
    ]
    id_stats = parsed_records.groupBy(
        *_FILE_KEYS, coalesce(*unique_ids).alias("id")
    ).agg(
        count_if("is_data").alias("records"),
        bool_or("is_broken").alias("is_broken"),
        bool_or("lacks_column").alias("lacks_column"),
        bool_or(greatest(*null_checks)).alias("lacks_number"),
    )
    has_all_files = (
        least(*(count_if(col("file_name") == table.csv_name) for table in MAP_TABLES))
        > 0
    )
    validation_status = (
        when(~has_all_files, "missing_file")
        .when(bool_or("is_broken"), "bad_record")
        .when(bool_or("lacks_column"), "missing_column")
        .when(bool_or("lacks_number"), "missing_number")
        .when(bool_or(col("id").isNotNull() & (col("records") > 1)), "repeated_id")
        .otherwise("ok")
    )
    return id_stats.groupBy("export_id").agg(
        validation_status.alias("verdict"), F.sum("records").alias("data_records")
    )


def load_exports(records: DataFrame, output: str) -> TableStore:
    """Load every valid export from a DataFrame of CSV records. The five tables retain each row's ``export_id``.

    Each export is accepted or rejected as a whole. Rejections are published as ``rejected_exports`` in the same commit.
    """
    # Sort by file name so that reading one table's records can skip those of the other tables.
    parsed_records = materialize(
        parse_csv_records(records).sortWithinPartitions("file_name")
    )
    is_valid = col("verdict") == "ok"
    validation_results, metrics = materialize_with_metrics(
        validate_exports(parsed_records), rejected=count_if(~is_valid)
    )
    rejected = validation_results.filter(~is_valid)
    rejected_ids = broadcast_if_few_rows(
        rejected.select("export_id"), metrics["rejected"]
    )

    def build_table(table: Table) -> DataFrame:
        accepted = parsed_records.filter(_is_table_row(table)).join(
            rejected_ids, "export_id", "left_anti"
        )
        return accepted.select(
            "export_id",
            *(_cast_field(table, column).alias(column) for column in table.columns),
        )

    tables = sort_for_storage({table.name: build_table(table) for table in MAP_TABLES})
    store = TableStore(records.sparkSession, output).commit(
        {**tables, "rejected_exports": rejected}
    )
    if metrics["rejected"]:
        log.warning(
            "%d exports were rejected; see the table rejected_exports in %s",
            metrics["rejected"],
            output,
        )
    return store


def check_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending CSV export and report the reason for any failure."""
    return validate_exports(parse_csv_records(Tables(spark, data_dir)["csv_records"]))


def load_csv_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the pending CSV exports, then read back and return the union of all five tables with CSV column names."""
    store = load_exports(
        Tables(spark, data_dir)["csv_records"], output_path(spark, output, "tables")
    )
    tables = {table.name: store.read(table.name) for table in MAP_TABLES}
    for kind in ("node", "way"):
        tables[f"{kind}s"] = tables[f"{kind}s"].withColumnRenamed(
            "version_no", f"{kind}_version"
        )
    attribute_columns = [
        "id",
        "lat",
        "lon",
        "user_name",
        "uid",
        "node_version",
        "way_version",
        "changeset",
        "edited_at",
    ]
    child_columns = ["tag_key", "tag_value", "tag_type", "node_id", "member_pos"]
    columns = (
        col(column).alias(name_in_files(column))
        for column in attribute_columns + child_columns
    )
    return stack_tables(tables).select("export_id", "table_name", *columns)
