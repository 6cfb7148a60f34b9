"""Load tables by name."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streetmill.functions.cleaning import CleaningRules
from streetmill.model import MAP_TABLES, SCHEMAS, MapTables
from streetmill.sources.buckets import read_bucketed
from streetmill.sources.files import exists
from streetmill.sources.store import TableStore
from streetmill.sources.versions import Version


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


class Tables(dict[str, DataFrame]):
    """The tables in a folder, loaded lazily on first access.

    Tables published by a job are all read from the same version, even if a newer one is committed in the meantime.
    Any other table, such as a feed stored alongside them, is read from ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._store = TableStore(spark, data_dir)
        self._bucketed = {}

    def __missing__(self, name: str) -> DataFrame:
        store = self._store
        path = table_path(self._store.root, name)
        if (
            bucketed := read_full_bucketed_table(store.spark, store.version, name)
        ) is not None:
            self[name] = self._bucketed[name] = bucketed
        elif name in store or (store.version and not exists(store.spark, path)):
            self[name] = store.read(name)
        else:
            self[name] = store.spark.read.schema(SCHEMAS[name]).parquet(path)
        return self[name]

    def bucketed_parts(self, name: str, key: str) -> list[DataFrame]:
        """Return the parts of the table's copy bucketed by ``key``; empty if it has none or was overridden here."""
        is_current = self[name] is self._bucketed.get(name)
        return (
            read_bucketed(self._store.spark, self._store.version, name, key)
            if is_current
            else []
        )

    def elements(self) -> DataFrame:
        """Return the last editor, edit time and ``kind`` of each stored node and way."""
        return union_nodes_and_ways(self["nodes"], self["ways"])

    def tags(self) -> DataFrame:
        """Return all stored node and way tags with their ``kind``."""
        return union_nodes_and_ways(self["nodes_tags"], self["ways_tags"])

    def register_views(self) -> None:
        """Register the five stored tables as temporary views for ``spark.sql``."""
        for table in MAP_TABLES:
            self[table.name].createOrReplaceTempView(table.name)


def read_full_bucketed_table(
    spark: SparkSession, version: Version | None, name: str
) -> DataFrame | None:
    """Read all rows of a bucketed table, or return None if the version has no bucketed copy."""
    parts = read_bucketed(spark, version, name, "id")
    return reduce(DataFrame.union, parts) if parts else None


def table_parts_by_key(key: str, tables: MapTables, name: str) -> list[DataFrame]:
    """Return a table as parts with disjoint ``key`` values. Joining each part separately preserves any bucketing."""
    return (isinstance(tables, Tables) and tables.bucketed_parts(name, key)) or [
        tables[name]
    ]


def union_nodes_and_ways(node_rows: DataFrame, way_rows: DataFrame) -> DataFrame:
    """Union node and way rows on their common columns. Their ids overlap, so ``kind`` distinguishes them."""
    common_columns = [
        name
        for name, data_type in node_rows.dtypes
        if (name, data_type) in way_rows.dtypes
    ]
    return node_rows.select(lit("node").alias("kind"), *common_columns).union(
        way_rows.select(lit("way").alias("kind"), *common_columns)
    )


def default_name_fixes(spark: SparkSession, rules: CleaningRules) -> DataFrame:
    """Return the small set of built-in name fixes as a DataFrame."""
    fixes = dict(rules.default_name_fixes)
    table = pa.table({"old_name": list(fixes), "new_name": list(fixes.values())})
    return spark.createDataFrame(table, SCHEMAS["name_fixes"])
