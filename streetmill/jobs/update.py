"""Incrementally update a copy of the stored nodes and their tags from the edit feed.

Alongside ``nodes`` and ``nodes_tags``, the store holds ``applied_edits``, the last edit applied to each node.
That table retains tombstones for deleted nodes and breaks ties between edits with the same version, so updates
are idempotent and independent of edit order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from streetmill.functions.cleaning import STANDARD_RULES, CleaningRules
from streetmill.functions.times import utc_text
from streetmill.model import NODES, NODES_TAGS, MapTables
from streetmill.operators.edits import (
    EDIT_ORDER_COLUMNS,
    clean_edit_tags,
    is_delete,
    drop_stale_edits,
    get_latest_edits,
)
from streetmill.operators.sizing import broadcast_if_few_rows, filter_by_keys
from streetmill.sources.lookup import Lookup
from streetmill.sources.scratch import materialize_with_count, output_path
from streetmill.sources.store import Change, TableStore
from streetmill.sources.tables import Tables


def open_or_create_store(
    output: str, nodes: DataFrame, nodes_tags: DataFrame | None = None
) -> TableStore:
    """Open the table store at ``output``, initializing it from the given tables if it does not exist."""
    store = TableStore(nodes.sparkSession, output)
    if store.version:
        return store
    tables = {"nodes": nodes.select(*NODES.columns, lit("kept").alias("outcome"))}
    if nodes_tags is not None:
        tables["nodes_tags"] = nodes_tags.select(
            *NODES_TAGS.columns, lit(None).cast("bigint").alias("edit_id")
        )
    return store.commit(tables)


def apply_edits(
    store: TableStore,
    edits: DataFrame,
    name_fixes: DataFrame | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> TableStore:
    """Merge edits into the store in one commit, writing only affected rows. Replaying edits is a no-op."""
    changes = compute_table_changes(store, edits, name_fixes, rules)
    return store.commit(changes) if changes else store


def compute_table_changes(
    store: TableStore,
    edits: DataFrame,
    name_fixes: DataFrame | None = None,
    rules: CleaningRules = STANDARD_RULES,
    versions: Lookup | None = None,
) -> dict[str, Change]:
    """Compute the per-table changes for a batch of edits. ``name_fixes`` is required if the store contains tags.

    When processing many small batches, pass ``versions``, a lookup of node versions from any earlier snapshot,
    to avoid scanning the nodes for each batch.
    """
    applicable_edits, edit_count = materialize_with_count(
        _get_applicable_edits(store, edits, versions)
    )
    if not edit_count:
        return {}
    affected_ids = applicable_edits.select("id")
    outcome = when(col("is_stored"), "updated").otherwise("inserted").alias("outcome")
    changes = {
        "applied_edits": Change(
            applicable_edits.select("id", *EDIT_ORDER_COLUMNS, "is_stored"),
            affected_ids,
        ),
        "nodes": Change(
            _get_node_upserts(applicable_edits).select(*NODES.columns, outcome),
            affected_ids,
        ),
    }
    if "nodes_tags" in store:
        if name_fixes is None:
            raise ValueError("name fixes are needed to update a copy that holds tags")
        new_tags = clean_edit_tags(applicable_edits, name_fixes, rules)
        changes["nodes_tags"] = Change(
            new_tags.select(*NODES_TAGS.columns, "edit_id"), affected_ids
        )
    return changes


def apply_edits_to_snapshot(
    tables: MapTables,
    edits: DataFrame,
    name_fixes: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
) -> dict[str, DataFrame]:
    """Return ``nodes`` and ``nodes_tags`` with edits applied, in their stored schemas, without using a table store."""
    applicable_edits, edit_count = materialize_with_count(
        drop_stale_edits(get_latest_edits(edits), tables["nodes"])
    )
    affected_ids = broadcast_if_few_rows(applicable_edits.select("id"), edit_count)
    upserts = {
        "nodes": _get_node_upserts(applicable_edits).select(*NODES.columns),
        "nodes_tags": clean_edit_tags(applicable_edits, name_fixes, rules).select(
            *NODES_TAGS.columns
        ),
    }
    unchanged = {
        name: tables[name].join(affected_ids, "id", "left_anti") for name in upserts
    }
    return {
        name: unchanged[name].select(df.columns).union(df)
        for name, df in upserts.items()
    }


def _get_node_upserts(applicable_edits: DataFrame) -> DataFrame:
    return applicable_edits.filter(~is_delete()).withColumn(
        "edited_at", utc_text(col("edited_at"))
    )


def _get_applicable_edits(
    store: TableStore, edits: DataFrame, versions: Lookup | None
) -> DataFrame:
    """Return each node's latest edit if it supersedes the last applied edit, or the original row if none was applied."""
    latest_edits, edit_count = materialize_with_count(get_latest_edits(edits))
    nodes = (
        versions.rows_for(latest_edits)
        if versions
        else filter_by_keys(store.read("nodes"), latest_edits.select("id"), edit_count)
    )
    if "applied_edits" not in store:
        return drop_stale_edits(latest_edits, nodes)
    applied_edits = filter_by_keys(
        store.read("applied_edits"), latest_edits.select("id"), edit_count
    )
    applied_sort_keys = applied_edits.select(
        "id", struct(*EDIT_ORDER_COLUMNS).alias("rival"), "is_stored"
    )
    newer_edits = (
        latest_edits.join(applied_sort_keys, "id")
        .filter(struct(*EDIT_ORDER_COLUMNS) > col("rival"))
        .drop("rival")
    )
    return newer_edits.unionByName(
        drop_stale_edits(latest_edits.join(applied_sort_keys, "id", "left_anti"), nodes)
    )


def upsert_node_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edit feed and return the remaining nodes, each marked ``inserted``, ``updated`` or ``kept``."""
    tables = Tables(spark, data_dir)
    store = open_or_create_store(
        output_path(spark, output, "current-nodes"), tables["nodes"]
    )
    edits = tables["node_edits"]
    return apply_edits(
        store, edits, tables["name_fixes"] if "nodes_tags" in store else None
    ).read("nodes")


def upsert_node_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edit feed and return the node tags. Edited nodes get the edit's cleaned tags and its ``edit_id``."""
    tables = Tables(spark, data_dir)
    store = open_or_create_store(
        output_path(spark, output, "current-nodes"),
        tables["nodes"],
        tables["nodes_tags"],
    )
    return apply_edits(store, tables["node_edits"], tables["name_fixes"]).read(
        "nodes_tags"
    )
