"""Transform raw elements into cleaned records and the five map tables. Shuffle-free when there are few name fixes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from streetmill.functions.cleaning import (
    STANDARD_RULES,
    CleaningRules,
    tag_key,
    tag_type,
)
from streetmill.functions.text import as_decimal, as_integer
from streetmill.model import (
    ATTRIBUTES,
    MAP_TABLES,
    NODES,
    STORED_KINDS,
    WAYS,
    MapTables,
    Table,
    name_in_files,
)
from streetmill.operators.sizing import broadcast_if_small
from streetmill.sources.scratch import materialize

# Up to this many name fixes are inlined as a literal map; larger sets use a join.
MAX_INLINE_FIXES = 1_000

_STACKED_TEXT_COLUMNS = (*ATTRIBUTES, "tag_key", "tag_value", "tag_type", "node_id")


def filter_by_kind(elements: DataFrame, *kinds: str) -> DataFrame:
    return elements.filter(col("kind").isin(*kinds))


def filter_nodes_and_ways(elements: DataFrame) -> DataFrame:
    return filter_by_kind(elements, *STORED_KINDS)


def explode_tags(elements: DataFrame, *columns: str) -> DataFrame:
    """Return one row per raw tag, with the given element columns, ``tag_pos``, ``k`` and ``v``."""
    tags = elements.select(*columns, posexplode("tags").alias("tag_pos", "tag"))
    return tags.select(*columns, "tag_pos", "tag.k", "tag.v")


def explode_members(
    elements: DataFrame, *columns: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per node reference of a way, with the given way columns, ``node_id`` and ``member_pos``."""
    members = filter_by_kind(elements, "way").select(
        *columns, posexplode("node_refs").alias("index", "node_id")
    )
    return members.select(
        *columns, "node_id", rules.member_position(col("index")).alias("member_pos")
    )


def with_fixed_name(tags: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Add ``fixed_name``: the ``new_name`` of the fix whose ``old_name`` exactly matches ``v``, otherwise ``v``."""
    joined = tags.join(
        broadcast_if_small(name_fixes), col("v") == col("old_name"), "left"
    )
    fixed_name = when(col("old_name").isNotNull(), col("new_name")).otherwise(col("v"))
    return joined.select(*tags.columns, fixed_name.alias("fixed_name"))


def clean_tag_rows(
    tags: DataFrame, name_fixes: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Filter and clean raw tag rows, replacing ``k`` and ``v`` with ``tag_key``, ``tag_value`` and ``tag_type``."""
    key, value = col("k"), col("v")
    filtered_tags = with_fixed_name(tags.filter(rules.keeps(key, value)), name_fixes)
    passthrough_columns = [
        column for column in tags.columns if column not in ("k", "v")
    ]
    return filtered_tags.select(
        *passthrough_columns, *_cleaned_fields(key, value, col("fixed_name"), rules)
    )


def with_clean_tags(
    elements: DataFrame, name_fixes: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Replace each element's raw ``tags`` array with its cleaned tags, preserving their order."""
    fixes = name_fixes.take(MAX_INLINE_FIXES + 1)
    if len(fixes) > MAX_INLINE_FIXES:
        return _with_regrouped_tags(elements, name_fixes, rules)
    old_names = lit([fix.old_name for fix in fixes]).cast("array<string>")
    new_names = lit([fix.new_name for fix in fixes]).cast("array<string>")
    lookup = map_from_arrays(old_names, new_names)

    def clean_tag(tag: Column) -> Column:
        fixed_name = when(
            array_contains(old_names, tag["v"]), lookup[tag["v"]]
        ).otherwise(tag["v"])
        return struct(*_cleaned_fields(tag["k"], tag["v"], fixed_name, rules))

    filtered_tags = F.filter("tags", lambda tag: rules.keeps(tag["k"], tag["v"]))
    return elements.withColumn(
        "tags", coalesce(transform(filtered_tags, clean_tag), array())
    )


def _with_regrouped_tags(
    elements: DataFrame, name_fixes: DataFrame, rules: CleaningRules
) -> DataFrame:
    # Positions may be null or duplicated, so add a surrogate row id and materialize it to keep it stable.
    with_row_id = materialize(
        elements.withColumn("_row", monotonically_increasing_id())
    )
    tag_rows = clean_tag_rows(explode_tags(with_row_id, "_row"), name_fixes, rules)
    # Each collected array comes from a single input row, which bounds its length.
    entry = expr("struct(tag_pos, struct(tag_key, tag_value, tag_type) AS tag)")
    tag_arrays = tag_rows.groupBy("_row").agg(
        sort_array(collect_list(entry))["tag"].alias("cleaned")
    )
    joined = with_row_id.join(tag_arrays, "_row", "left")
    return joined.withColumn("tags", coalesce("cleaned", array())).drop(
        "_row", "cleaned"
    )


def _cleaned_fields(
    key: Column, value: Column, fixed_name: Column, rules: CleaningRules
) -> list[Column]:
    return [
        tag_key(key).alias("tag_key"),
        rules.clean_value(key, value, fixed_name).alias("tag_value"),
        tag_type(key).alias("tag_type"),
    ]


def shape(
    elements: DataFrame, name_fixes: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Build one nested record per node or way, with its attributes, cleaned ``tags`` and numbered ``way_nodes``."""
    is_node = col("kind") == "node"
    members = transform(
        "node_refs",
        lambda node_id, index: struct(
            node_id.alias("node_id"), rules.member_position(index).alias("member_pos")
        ),
    )
    records = with_clean_tags(
        filter_nodes_and_ways(elements), name_fixes, rules
    ).withColumns(
        {
            "lat": when(is_node, col("lat")),
            "lon": when(is_node, col("lon")),
            "way_nodes": coalesce(when(~is_node, members), array()),
        }
    )
    return records.select("element_pos", "kind", *ATTRIBUTES, "tags", "way_nodes")


def to_tables(
    elements: DataFrame, name_fixes: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> MapTables:
    """Split raw elements into the five map tables, cleaned but not yet cast from strings. Each table rescans the input."""
    nodes = filter_by_kind(elements, "node")
    ways = filter_by_kind(elements, "way")

    def build_tag_table(parent_elements: DataFrame) -> DataFrame:
        return clean_tag_rows(
            explode_tags(parent_elements, "id").drop("tag_pos"), name_fixes, rules
        )

    return {
        "nodes": nodes.select(*NODES.columns),
        "nodes_tags": build_tag_table(nodes),
        "ways": ways.select(*WAYS.columns),
        "ways_tags": build_tag_table(ways),
        "ways_nodes": explode_members(ways, "id", rules=rules),
    }


def cast_column(table: Table, column: str, text: Column) -> Column:
    """Cast a string column to its type in the table schema. Malformed values become null; all integers are 64-bit."""
    convert = {"int": as_integer, "bigint": as_integer, "double": as_decimal}.get(
        table.columns[column]
    )
    return convert(text) if convert else text


def cast_tables(tables: MapTables) -> MapTables:
    """Cast the five map tables to their declared schemas. Numbers that overflow their type become null."""

    def cast_table(table: Table) -> DataFrame:
        df = tables[table.name]
        numeric_columns = {
            name: cast_column(table, name, col(name).cast("string")).try_cast(data_type)
            for name, data_type in table.columns.items()
            if data_type != "string"
        }
        return df.withColumns(numeric_columns)

    return {table.name: cast_table(table) for table in MAP_TABLES}


def sort_for_storage(tables: MapTables) -> MapTables:
    """Sort the tag tables by key within each partition. This enables data skipping, as most queries filter on a few keys."""
    return {
        name: (
            df.sortWithinPartitions("tag_key", "id") if "tag_key" in df.columns else df
        )
        for name, df in tables.items()
    }


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def stack_tables(tables: MapTables) -> DataFrame:
    """Union all tables into one DataFrame with a ``table_name`` column."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def to_export_format(stacked: DataFrame) -> DataFrame:
    """Format the unioned string tables for CSV: rename columns to their header names and convert empty strings to null."""
    text_exprs = (
        f"nullif({column}, '') AS `{name_in_files(column)}`"
        for column in _STACKED_TEXT_COLUMNS
    )
    return stacked.selectExpr("table_name", *text_exprs, "int(member_pos) AS position")
