"""Write a repaired copy of the stored map with referential integrity and a usable geometry for every way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, when

from streetmill.errors import StreetmillError
from streetmill.functions.geo import is_located
from streetmill.model import MAP_TABLES, WAYS_NODES, MapTables
from streetmill.operators.constraints import find_misnumbered_ways, find_orphan_ids
from streetmill.operators.ordering import with_ordinal
from streetmill.operators.shaping import sort_for_storage, stack_tables
from streetmill.operators.skew import salted_join
from streetmill.sources.files import run_concurrently
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables

_KEPT_CONDITION = "outcome = 'kept'"
_KEPT_IN_PLACE_CONDITION = f"{_KEPT_CONDITION} AND keeps_positions"


def repair_tables(tables: MapTables, output: str) -> TableStore:
    """Publish valid rows as five tables, and rejected rows with their ``outcome`` as ``<table>_quarantine``.

    A node without valid coordinates is ``unlocated``. A way is ``too_short`` if it has fewer than two points,
    ``unordered`` if two nodes share a member position, or ``incomplete`` if a node is missing or rejected. A tag or
    member is an ``orphan`` if it has no parent row, ``parent_removed`` if its parent is rejected, or a ``repeat`` if
    it is an exact duplicate. Members are renumbered from 0. Nothing is published unless the result passes the
    referential integrity and member position checks.
    """
    classified = {
        "nodes": tables["nodes"].withColumn(
            "outcome", when(is_located(), "kept").otherwise("unlocated")
        )
    }
    members = materialize(_deduplicate_with_counts(tables["ways_nodes"]))
    valid_nodes = classified["nodes"].filter(_KEPT_CONDITION)
    classified["ways"] = materialize(
        _classify_ways(
            tables["ways"], members, valid_nodes, sized_by=tables["ways_nodes"]
        )
    )
    child_tables = [table for table in MAP_TABLES if table.parents]
    deduplicated = {
        table.name: _deduplicate_with_counts(tables[table.name])
        for table in child_tables
    } | {"ways_nodes": members}
    child_dfs = [
        _classify_child_rows(
            deduplicated[table.name],
            classified[table.parents["id"]],
            sized_by=tables[table.name],
        )
        for table in child_tables
    ]
    classified |= zip(
        deduplicated, run_concurrently(members.sparkSession, materialize, child_dfs)
    )

    valid_tables, quarantine_tables = {}, {}
    for table in MAP_TABLES:
        df = classified[table.name]
        valid, rejected = (
            _split_members(df)
            if table is WAYS_NODES
            else (df.filter(_KEPT_CONDITION), _get_rejected_rows(df))
        )
        valid_tables[table.name] = valid.select(*table.columns)
        quarantine_tables[f"{table.name}_quarantine"] = rejected.select(
            *table.columns, "outcome"
        )
    return TableStore(members.sparkSession, output).commit(
        sort_for_storage(valid_tables) | quarantine_tables, _validate_integrity
    )


def repair_stored_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the stored map and return row counts by table, id and outcome."""
    store = repair_tables(
        Tables(spark, data_dir), output_path(spark, output, "repaired")
    )

    def read_outcomes(table_name: str) -> DataFrame:
        valid = store.read(table_name).selectExpr("id", "'kept' AS outcome")
        return valid.union(
            store.read(f"{table_name}_quarantine").select("id", "outcome")
        )

    all_outcomes = stack_tables(
        {table.name: read_outcomes(table.name) for table in MAP_TABLES}
    )
    return all_outcomes.groupBy("table_name", "id", "outcome").agg(
        count("*").alias("num")
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns).agg(count("*").alias("copies"))


def _classify_ways(
    ways: DataFrame, members: DataFrame, valid_nodes: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Add each way's ``outcome`` and a ``keeps_positions`` flag, true if a valid way needs no renumbering."""
    valid_node_ids = valid_nodes.selectExpr("id AS node_id", "true AS is_kept")
    flagged_members = salted_join(
        members, valid_node_ids, ["node_id"], "left", sized_by=sized_by
    )
    position_counts = flagged_members.groupBy("id", "member_pos").agg(
        count("*").alias("points"), count("is_kept").alias("found")
    )
    point_count = F.sum("points")
    outcome = (
        when(point_count < 2, "too_short")
        .when(count("member_pos") < point_count, "unordered")
        .when(F.sum("found") < point_count, "incomplete")
        .otherwise("kept")
    )
    is_contiguous = (F.min("member_pos") == 0) & (
        F.max("member_pos") == point_count - 1
    )
    way_outcomes = position_counts.groupBy("id").agg(
        outcome.alias("outcome"), is_contiguous.alias("keeps_positions")
    )
    classified = ways.join(way_outcomes, "id", "left").fillna("too_short", "outcome")
    # Duplicate way rows fan out the join with members, producing duplicate positions.
    has_unique_id = count("*").over(Window.partitionBy("id")) == 1
    return classified.withColumn(
        "keeps_positions", col("keeps_positions") & has_unique_id
    )


def _classify_child_rows(
    rows: DataFrame, parents: DataFrame, sized_by: DataFrame
) -> DataFrame:
    parent_outcomes = parents.select(
        [
            name
            for name in ("id", "outcome", "keeps_positions")
            if name in parents.columns
        ]
    )
    outcome = (
        when(col("outcome").isNull(), "orphan")
        .when(expr(_KEPT_CONDITION), "kept")
        .otherwise("parent_removed")
    )
    return salted_join(
        rows, parent_outcomes, ["id"], "left", sized_by=sized_by
    ).withColumn("outcome", outcome)


def _split_members(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split members into renumbered valid rows and rejected rows. Rows needing repair are materialized for reuse."""
    to_repair = materialize(
        classified.filter(f"copies > 1 OR NOT ({_KEPT_IN_PLACE_CONDITION})")
    )
    unchanged = classified.filter(_KEPT_IN_PLACE_CONDITION).select(*WAYS_NODES.columns)
    to_renumber = to_repair.filter(f"{_KEPT_CONDITION} AND NOT keeps_positions").select(
        *WAYS_NODES.columns
    )
    return unchanged.unionByName(_renumbered(to_renumber)), _get_rejected_rows(
        to_repair
    )


def _get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return one row per rejected input row, expanding duplicate counts back into individual rows."""
    if "copies" not in classified.columns:
        return classified.filter(f"NOT {_KEPT_CONDITION}")
    rejected_counts = classified.withColumn(
        "copies", expr(f"copies - int({_KEPT_CONDITION})")
    ).replace("kept", "repeat", "outcome")

    def explode_descending_range(start: str, stop: str, step: int) -> Column:
        return explode(expr(f"sequence({start}, {stop}, -{step})"))

    # Explode in two stages to bound the array size for heavily duplicated rows.
    batches = rejected_counts.filter("copies > 0").withColumn(
        "lot", explode_descending_range("copies", "1", 100_000)
    )
    return batches.withColumn(
        "copy", explode_descending_range("lot", "greatest(lot - 99999, 1)", 1)
    )


def _renumbered(members: DataFrame) -> DataFrame:
    """Renumber members from 0, sorting only the ways whose positions have gaps or do not start at 0."""
    misnumbered_ids = materialize(find_misnumbered_ways(members).select("id"))
    numbered = with_ordinal(
        salted_join(members, misnumbered_ids, ["id"], "left_semi"), ["id", "member_pos"]
    )
    offsets = numbered.groupBy("id").agg(F.min("ordinal").alias("origin"))
    renumbered = salted_join(numbered, offsets, ["id"]).selectExpr(
        "id", "node_id", "int(ordinal - origin) AS member_pos"
    )
    return salted_join(members, misnumbered_ids, ["id"], "left_anti").unionByName(
        renumbered
    )


def _validate_integrity(tables: MapTables) -> None:
    if (
        not find_orphan_ids(tables)
        .select("missing_id")
        .union(find_misnumbered_ways(tables["ways_nodes"]).select("id"))
        .isEmpty()
    ):
        raise StreetmillError(
            "the repaired tables still have broken references or positions"
        )
