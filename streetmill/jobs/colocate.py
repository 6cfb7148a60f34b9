"""Bucket the map tables so that joins on IDs avoid a shuffle. Intended for tables loaded once and queried often."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from streetmill.model import MAP_TABLES, MapTables, Table
from streetmill.operators.constraints import find_orphan_ids
from streetmill.operators.sizing import input_bytes
from streetmill.plans.report import full_report
from streetmill.sources.buckets import write_bucketed
from streetmill.sources.files import run_concurrently
from streetmill.sources.scratch import output_path
from streetmill.sources.tables import Tables, read_full_bucketed_table
from streetmill.sources.versions import new_version

BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 16


def write_bucketed_tables(
    tables: MapTables,
    output: str,
    buckets: int = 0,
    verify: Callable[[MapTables], None] | None = None,
    **notes: Any,
) -> Tables:
    """Publish the five tables bucketed by ``id`` with a shared bucket count, derived from their size by default.

    Members are also written bucketed by ``node_id``, so both sides of every foreign key are co-partitioned.
    ``verify`` is called on the written tables before they become visible to readers, and can raise to abort the run.
    """
    spark = tables["nodes"].sparkSession
    max_table_bytes = max(input_bytes(tables[table.name]) for table in MAP_TABLES)
    buckets = buckets or min(
        MAX_BUCKETS,
        max(spark.sparkContext.defaultParallelism, max_table_bytes // BUCKET_BYTES),
    )
    with new_version(spark, output) as version:

        def write_table(bucket_spec: tuple[Table, str]) -> None:
            table, bucket_key = bucket_spec
            # Most tag queries filter on a few keys, so sorting by tag_key enables data skipping within each file.
            sort_columns = (
                ["tag_key", bucket_key] if "tag_key" in table.columns else [bucket_key]
            )
            write_bucketed(
                tables[table.name].select(*table.columns),
                version,
                table.name,
                bucket_key,
                buckets,
                sort_columns,
            )

        run_concurrently(
            spark,
            write_table,
            [(table, key) for table in MAP_TABLES for key in {"id", *table.parents}],
        )
        if verify:
            verify(
                {
                    table.name: read_full_bucketed_table(spark, version, table.name)
                    for table in MAP_TABLES
                }
            )
        version.notes.update(notes)
    return Tables(spark, output)


def report_bucketed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 0
) -> DataFrame:
    """Bucket the map tables by ID and run the fifteen standard report queries on the bucketed copy."""
    return full_report(
        write_bucketed_tables(
            Tables(spark, data_dir), output_path(spark, output, "bucketed"), buckets
        )
    )


def check_bucketed_keys(
    spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 0
) -> DataFrame:
    """Bucket the map tables by ID and find orphaned foreign keys in tags and members without a shuffle."""
    return find_orphan_ids(
        write_bucketed_tables(
            Tables(spark, data_dir), output_path(spark, output, "bucketed"), buckets
        )
    )
