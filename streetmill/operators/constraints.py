"""Key constraint checks for the five map tables. Parquet does not enforce constraints, so each check is a query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, format_string, lit, when

from streetmill.model import MAP_TABLES, MapTables, Table
from streetmill.sources.tables import table_parts_by_key


def find_orphan_ids(tables: MapTables) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the number of referencing child rows."""

    def find_orphans_in_part(
        children: DataFrame, table: Table, column: str
    ) -> DataFrame:
        # Aggregate before joining so there is one row per id, regardless of how many children it has.
        id_counts = (
            children.dropna(subset=column).groupBy(column).count().toDF("id", "num")
        )
        for parents in table_parts_by_key("id", tables, table.parents[column]):
            id_counts = id_counts.join(parents, "id", "left_anti")
        return id_counts.select(
            lit(table.name).alias("child_table"),
            lit(column).alias("child_column"),
            col("id").alias("missing_id"),
            "num",
        )

    foreign_keys = ((table, column) for table in MAP_TABLES for column in table.parents)
    orphan_dfs = (
        find_orphans_in_part(part, table, key)
        for table, key in foreign_keys
        for part in table_parts_by_key(key, tables, table.name)
    )
    return reduce(DataFrame.union, orphan_dfs)


def missing_values(tables: MapTables) -> DataFrame:
    """Count the nulls and empty strings in every column, scanning each table once."""

    def count_missing(table: Table) -> DataFrame:
        count_exprs = (
            f"""struct('{table.name}' AS table_name, '{column}' AS column_name,
                {column in table.required} AS required, count(*) AS row_count,
                count(*) - count({column}) AS null_count,
                {f"count_if({column} = '')" if data_type == "string" else "0L"} AS blank_count)"""
            for column, data_type in table.columns.items()
        )
        return tables[table.name].selectExpr(f"inline(array({', '.join(count_exprs)}))")

    return reduce(DataFrame.union, map(count_missing, MAP_TABLES))


def find_misnumbered_ways(members: DataFrame) -> DataFrame:
    """Return the ways whose member positions have gaps or duplicates, or do not start at 0."""
    positions = members.groupBy("id", "member_pos").agg(
        count("*").alias("rows"),
        (F.min("node_id") == F.max("node_id")).alias("one_node"),
    )
    way_stats = positions.groupBy("id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("position_count"),
        F.min("member_pos").alias("min_pos"),
        F.max("member_pos").alias("max_pos"),
        bool_and("one_node").alias("order_known"),
    )
    return way_stats.filter(
        "NOT (position_count = row_count AND min_pos = 0 AND max_pos = row_count - 1)"
    )


def load_blockers(tables: MapTables, only_ids: bool = False) -> DataFrame:
    """Return a ``problem`` message for each required column with nulls and each table with duplicate ids."""
    null_violations = missing_values(tables).filter(
        col("required") & (col("null_count") > 0)
    )
    if only_ids:
        null_violations = null_violations.filter(
            col("table_name").isin(
                [table.name for table in MAP_TABLES if table.unique_id]
            )
        )
    problems = null_violations.select(
        format_string(
            "%s.%s is missing in %d rows", "table_name", "column_name", "null_count"
        ).alias("problem")
    )
    for table in MAP_TABLES:
        if table.unique_id:
            duplicate_ids = (
                tables[table.name]
                .groupBy("id")
                .count()
                .filter("count > 1 AND id IS NOT NULL")
            )
            message = format_string(
                f"{table.name} repeats %d ids, such as %d", count("*"), F.min("id")
            )
            problems = problems.union(
                duplicate_ids.agg(
                    when(count("*") > 0, message).alias("problem")
                ).dropna()
            )
    return problems
