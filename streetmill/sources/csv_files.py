"""Read and write the five map tables as RFC 4180 CSV: UTF-8, header row, doubled quotes and no whitespace trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetmill.errors import LoadError
from streetmill.model import MAP_TABLES, MapTables, Table
from streetmill.operators.sizing import input_bytes
from streetmill.sources.csv_split import split_on_records
from streetmill.sources.files import run_concurrently, exists, list_files, escape_glob
from streetmill.sources.versions import current_folder

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Multiline CSV is not splittable, so keep each file small enough for a single task to read.
_ROWS_PER_FILE = 2_000_000
MAX_TASK_BYTES = 1 << 30


def write_csv_tables(tables: MapTables, folder: str) -> None:
    """Write each table to a new ``<table>.csv`` subfolder. Nulls and empty strings both become empty fields."""

    def write_table(table: Table) -> None:
        df = tables[table.name].select(*table.columns).toDF(*table.csv_header)
        df.write.options(
            **_DIALECT,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=_ROWS_PER_FILE,
        ).csv(f"{folder}/{table.csv_name}")

    run_concurrently(tables["nodes"].sparkSession, write_table, MAP_TABLES)


def read_csv_tables(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> MapTables:
    """Read the five ``<table>.csv`` files or subfolders as string columns, matched by header name.

    Extra columns are ignored, and empty fields become empty strings. Large files are first split on record boundaries
    so they can be read in parallel. Pass ``line_breaks=False`` to skip that step if no field contains a line break.
    """
    folder = current_folder(spark, path)

    def read_table(table: Table) -> DataFrame:
        return read_csv_table(
            spark, f"{folder}/{table.csv_name}", table, line_breaks, MAX_TASK_BYTES
        )

    return {
        table.name: df
        for table, df in zip(
            MAP_TABLES, run_concurrently(spark, read_table, MAP_TABLES)
        )
    }


def read_csv_table(
    spark: SparkSession,
    location: str,
    table: Table,
    line_breaks: bool = True,
    max_task_bytes: int = MAX_TASK_BYTES,
) -> DataFrame:
    """Read one table from a file or folder, splitting files over ``max_task_bytes`` first. See ``read_csv_tables``."""
    if not exists(spark, location):
        raise LoadError(f"{location} is missing")
    reader = spark.read.options(
        **_DIALECT, multiLine=line_breaks, mode="FAILFAST", enforceSchema=False
    )
    df = reader.csv(
        _split_large_files(spark, location, max_task_bytes) if line_breaks else location
    )
    if missing_columns := [name for name in table.csv_header if name not in df.columns]:
        raise LoadError(f"{location} lacks the columns {', '.join(missing_columns)}")
    return df.select(table.csv_header).toDF(*table.columns).fillna("")


def _split_large_files(
    spark: SparkSession, location: str, most_bytes: int
) -> list[str]:
    listing = list_files(spark, location)
    if input_bytes(listing) <= most_bytes:
        return [location]
    file_sizes = {escape_glob(file.path): file.length for file in listing.collect()}
    large_files = [path for path, size in file_sizes.items() if size > most_bytes]
    split_paths = dict(
        zip(
            large_files,
            run_concurrently(
                spark,
                lambda path: split_on_records(spark, path, most_bytes),
                large_files,
            ),
        )
    )
    return [split_paths.get(path, path) for path in file_sizes]
