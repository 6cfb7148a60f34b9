"""Read and write hash-bucketed tables, so joins and aggregations on the bucket key avoid a shuffle.

Spark only reads bucketing metadata from a catalog. To avoid needing a metastore, the layout is stored with the
published version, and a table is registered in the session only while it is being written or opened.

One task reads a whole bucket, so a skewed key would slow down every join. Rows with skewed keys are stored separately,
in unbucketed files of any size and number. A table is therefore read as *parts* with disjoint keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from streetmill.operators.skew import heavy_keys
from streetmill.sources.files import qualify_path
from streetmill.sources.versions import Version


def write_bucketed(
    df: DataFrame,
    version: Version,
    name: str,
    key: str,
    num_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Write a bucketed copy of a table to an in-progress version: one file per bucket, sorted by ``sort_by``."""
    folder = qualify_path(df.sparkSession, f"{version.folder}/{name}/by_{key}")
    skewed_keys = heavy_keys(df, [key])
    if skewed_keys is not None:
        skewed_keys = skewed_keys.select(col(key).alias("_heavy"))
        join_condition = expr(f"{key} <=> _heavy")
        df.join(skewed_keys, join_condition, "left_semi").hint(
            "rebalance"
        ).write.parquet(f"{folder}/heavy")
        df = df.join(skewed_keys, join_condition, "left_anti")
    writer = (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(*sort_by)
    )
    with _temporary_external_table(df.sparkSession) as temp_table:
        writer.saveAsTable(temp_table, "parquet", path=f"{folder}/buckets")
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "buckets": num_buckets,
        "order": sort_by,
        "heavy": bool(skewed_keys),
    }
    version.notes.setdefault("bucketed", {})[f"{name}/by_{key}"] = layout


def read_bucketed(
    spark: SparkSession, version: Version | None, name: str, key: str
) -> list[DataFrame]:
    """Return the part of a table bucketed by ``key``, then any skewed-key part, or ``[]`` if there is no such copy."""
    layout = version and version.notes.get("bucketed", {}).get(f"{name}/by_{key}")
    if not layout:
        return []
    folder = qualify_path(spark, f"{version.folder}/{name}/by_{key}")
    with _temporary_external_table(spark) as temp_table:
        spark.sql(
            f"""CREATE TABLE {temp_table} ({layout["columns"]}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({", ".join(layout["order"])}) INTO {layout["buckets"]} BUCKETS
                LOCATION {{location}}""",
            location=f"{folder}/buckets",
        )
        bucketed = spark.table(temp_table)
    return (
        [bucketed, spark.read.schema(bucketed.schema).parquet(f"{folder}/heavy")]
        if layout["heavy"]
        else [bucketed]
    )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files in place."""
    name = f"streetmill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
