"""Diff two snapshots of the map tables and apply the result to a replica as a patch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from streetmill.errors import PatchError
from streetmill.jobs.update import apply_edits_to_snapshot
from streetmill.model import MAP_TABLES, NODES, NODES_TAGS, MapTables, Table
from streetmill.operators.differences import (
    bag_difference,
    apply_difference,
    table_digest,
)
from streetmill.operators.shaping import stack_tables
from streetmill.sources.files import run_concurrently
from streetmill.sources.scratch import output_path
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables


def write_patch(
    old: MapTables, new: MapTables, output: str, tables: Sequence[Table] = MAP_TABLES
) -> MapTables:
    """Publish, per table, the rows whose counts differ between the snapshots, with ``num_old`` and ``num_new``.

    The patch metadata includes a digest of each old table, which ``apply_patch`` uses to verify the base snapshot.
    """
    spark = old[tables[0].name].sparkSession
    table_names = [table.name for table in tables]

    def diff_table(table: Table) -> DataFrame:
        return bag_difference(
            *(snapshot[table.name].select(*table.columns) for snapshot in (old, new))
        )

    diffs = dict(zip(table_names, run_concurrently(spark, diff_table, tables)))
    patch_store = TableStore(spark, output).commit(
        diffs, compared=table_names, made_from=_compute_table_digests(old, tables)
    )
    return {name: patch_store.read(name) for name in table_names}


def apply_patch(old: MapTables, patch_dir: str, output: str) -> TableStore:
    """Apply a patch to ``old`` and publish the updated versions of the tables it covers.

    Raises ``PatchError`` without publishing if ``old`` differs from the patch's base snapshot, even in unpatched rows.
    """
    spark = old["nodes"].sparkSession
    patch_store = TableStore(spark, patch_dir)
    if not (
        tables := [
            table
            for table in MAP_TABLES
            if table.name in patch_store.notes.get("compared", ())
        ]
    ):
        raise PatchError(f"no patch has been published under {patch_dir}")
    actual_digests = _compute_table_digests(old, tables)
    if mismatched := [
        name
        for name, digest in patch_store.notes.get("made_from", {}).items()
        if digest != actual_digests[name]
    ]:
        raise PatchError(
            f"the rows of {', '.join(mismatched)} are not those that the patch expects"
        )
    base_dfs = {table.name: old[table.name].select(*table.columns) for table in tables}
    return TableStore(spark, output).commit(
        {
            name: apply_difference(base_dfs[name], patch_store.read(name))
            for name in base_dfs
        }
    )


def _compute_table_digests(
    snapshot: MapTables, tables: Sequence[Table]
) -> dict[str, list[int]]:
    dfs = {table.name: snapshot[table.name].select(*table.columns) for table in tables}
    return dict(
        zip(
            dfs,
            run_concurrently(
                dfs[tables[0].name].sparkSession, table_digest, dfs.values()
            ),
        )
    )


def diff_map_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edit feed to the nodes and their tags, write the new snapshot, and return the row-level diff.

    An updated node yields a ``removed`` and an ``added`` row. Writes ``snapshot`` and ``patch`` under ``output``.
    """
    old = Tables(spark, data_dir)
    output = output_path(spark, output, "comparison")
    TableStore(spark, f"{output}/snapshot").commit(
        apply_edits_to_snapshot(old, old["node_edits"], old["name_fixes"])
    )
    patch = write_patch(
        old, Tables(spark, f"{output}/snapshot"), f"{output}/patch", [NODES, NODES_TAGS]
    )
    change_type = (
        when(col("num_new") > col("num_old"), "added")
        .otherwise("removed")
        .alias("change")
    )
    return stack_tables(patch).select(
        "table_name",
        change_type,
        *NODES.columns | NODES_TAGS.columns,
        "num_old",
        "num_new",
    )


def apply_map_patch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a mirror of the nodes and their tags using only a patch, and return the resulting rows.

    Writes ``mirror`` under ``output``, alongside the subfolders written by ``diff_map_snapshots``.
    """
    output = output_path(spark, output, "mirror")
    diff_map_snapshots(spark, data_dir, output)
    mirror_store = apply_patch(
        Tables(spark, data_dir), f"{output}/patch", f"{output}/mirror"
    )
    mirror_df = stack_tables(
        {table.name: mirror_store.read(table.name) for table in (NODES, NODES_TAGS)}
    )
    return mirror_df.select("table_name", *NODES.columns | NODES_TAGS.columns)
