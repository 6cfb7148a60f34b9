"""Streaming jobs that track the latest edit for each node.

The latest edit is a streaming aggregate, so late and duplicate edits need no special handling, and hot keys are
partially aggregated before the shuffle. Each batch emits only the nodes it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from streetmill.functions.cleaning import STANDARD_RULES, CleaningRules
from streetmill.jobs.update import compute_table_changes, open_or_create_store
from streetmill.operators.edits import (
    EDIT_ORDER_COLUMNS,
    is_delete,
    drop_stale_edits,
    get_latest_edits,
)
from streetmill.operators.sizing import filter_by_keys
from streetmill.operators.tag_queries import get_tag_values
from streetmill.plans.report import full_report
from streetmill.sources.lookup import Lookup
from streetmill.sources.scratch import materialize, materialize_with_count, output_path
from streetmill.sources.store import Change, TableStore, upsert
from streetmill.sources.tables import Tables
from streetmill.streaming.runner import commit_batches, stored_feed


def keep_latest_nodes(
    edits: DataFrame, output: str, *, follow: bool = False
) -> StreamingQuery:
    """Upsert edits into ``latest_nodes``. Deleted nodes keep a tombstone so that older edits cannot restore them."""
    node_states = edits.select(
        "id",
        "edit_id",
        "version_no",
        is_delete().alias("deleted"),
        "lat",
        "lon",
        "uid",
        "edited_at",
        "tags",
    )

    def upsert_batch(latest_edits: DataFrame, _: TableStore) -> dict[str, Change]:
        return {"latest_nodes": upsert(latest_edits, "id")}

    return commit_batches(
        get_latest_edits(node_states), output, upsert_batch, follow, mode="update"
    )


def stream_latest_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return the latest state of every edited node."""
    output = output_path(spark, output, "latest-nodes")
    keep_latest_nodes(stored_feed(spark, data_dir), output).awaitTermination()
    return TableStore(spark, output).read("latest_nodes")


def keep_amenity_counts(
    edits: DataFrame,
    nodes: DataFrame,
    nodes_tags: DataFrame,
    output: str,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Incrementally maintain ``amenity_counts``: the node count per amenity before and after the edits so far.

    A newer edit must retract the node's previous amenities from the counts. For the stored map these are indexed by
    id on the first run; for edited nodes they are tracked in the ``edited_amenities`` table.
    """
    amenities_before = get_tag_values(nodes_tags, "amenity")
    lookup_rows = nodes.select("id", "version_no").unionByName(
        amenities_before, allowMissingColumns=True
    )
    node_lookup = Lookup.open(f"{output}/_stored_nodes", lookup_rows)

    def explode_amenities(df: DataFrame) -> DataFrame:
        return df.select(explode("amenities").alias("amenity"))

    def to_deltas(amenities: DataFrame, before: int, after: int) -> DataFrame:
        return amenities.select(
            "amenity", lit(before).alias("num_before"), lit(after).alias("num_after")
        )

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy("amenity").agg(
            *(F.sum(name).alias(name) for name in ("num_before", "num_after"))
        )
        return totals.filter("num_before > 0 OR num_after > 0")

    def update_counts(
        latest_edits: DataFrame, store: TableStore
    ) -> dict[str, DataFrame | Change]:
        stored = node_lookup.rows_for(latest_edits)
        updates, num_updates = materialize_with_count(
            drop_stale_edits(latest_edits, stored.filter("amenity IS NULL"))
        )
        change = upsert(updates.select("id", "amenities"), "id")
        prev_state = (
            store.read("edited_amenities")
            if "edited_amenities" in store
            else change.rows.limit(0)
        )
        matched = filter_by_keys(prev_state, change.replaces, num_updates)
        unmatched_ids = change.replaces.join(matched, "id", "left_anti")
        retractions = explode_amenities(matched).union(
            filter_by_keys(stored, unmatched_ids, num_updates)
            .select("amenity")
            .dropna()
        )
        deltas = (
            store.read("amenity_counts")
            .union(to_deltas(retractions, 0, -1))
            .union(to_deltas(explode_amenities(updates), 0, 1))
        )
        return {"edited_amenities": change, "amenity_counts": sum_deltas(deltas)}

    initial_store = TableStore(edits.sparkSession, output)
    if not initial_store.version:
        initial_store.commit(
            {"amenity_counts": sum_deltas(to_deltas(amenities_before, 1, 1))}
        )

    amenity_tags = F.filter(
        "tags", lambda tag: (tag["k"] == "amenity") & (tag["v"] != "")
    )
    amenities = when(~is_delete(), array_distinct(amenity_tags["v"])).alias("amenities")
    return commit_batches(
        get_latest_edits(edits.select("id", *EDIT_ORDER_COLUMNS, amenities)),
        output,
        update_counts,
        follow,
        "update",
    )


def stream_amenity_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed against the stored map and return the node count per amenity before and after the edits."""
    tables = Tables(spark, data_dir)
    output = output_path(spark, output, "amenity-counts")
    keep_amenity_counts(
        stored_feed(spark, data_dir), tables["nodes"], tables["nodes_tags"], output
    ).awaitTermination()
    return TableStore(spark, output).read("amenity_counts")


def keep_map_current(
    edits: DataFrame,
    target: TableStore,
    name_fixes: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Merge each batch of edits into the node and tag tables in ``target`` (see ``open_or_create_store``)."""
    version_lookup = Lookup.open(
        f"{target.root}/_stored_nodes", target.read("nodes").select("id", "version_no")
    )

    def merge_batch(batch_df: DataFrame, store: TableStore) -> dict[str, Change]:
        return compute_table_changes(store, batch_df, name_fixes, rules, version_lookup)

    return commit_batches(edits, target.root, merge_batch, follow)


def stream_live_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into a copy of the stored map and run the fifteen standard report queries on the result."""
    tables = Tables(spark, data_dir)
    output = output_path(spark, output, "current-nodes")
    target = open_or_create_store(output, tables["nodes"], tables["nodes_tags"])
    keep_map_current(
        stored_feed(spark, data_dir), target, tables["name_fixes"]
    ).awaitTermination()
    updated_store = TableStore(spark, output)
    tables.update(
        nodes=updated_store.read("nodes"),
        nodes_tags=materialize(updated_store.read("nodes_tags")),
    )
    return full_report(tables)
