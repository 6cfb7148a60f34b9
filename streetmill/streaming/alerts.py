"""Streaming jobs that append each alert exactly once, as soon as the triggering edit arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from streetmill.functions.geo import distance_m, is_located
from streetmill.functions.times import MICROS_PER_SECOND, time_bucket
from streetmill.operators.edits import is_delete
from streetmill.operators.sizing import filter_by_keys
from streetmill.operators.skew import pairing_join, salted_join
from streetmill.operators.ways import get_located_nodes
from streetmill.sources.lookup import Lookup
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.store import Change, TableStore
from streetmill.sources.tables import Tables
from streetmill.streaming.runner import commit_batches, stored_feed

CONFLICT_SECONDS = 3600
MOVE_THRESHOLD_M = 500.0


def alert_on_conflicts(
    edits: DataFrame,
    output: str,
    within_seconds: int = CONFLICT_SECONDS,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Append to ``conflicts`` each pair of edits made to the same node by different users within an hour.

    Prior edits are stored in the ``seen_edits`` table, which is also used to detect duplicate deliveries. A
    stream-stream self-join would compare all edits of a hot node in one task, even those made by a single user.
    """

    def detect_conflicts(batch: DataFrame, store: TableStore) -> dict[str, Change]:
        prior_edits = _read_prior_edits_in_window(batch, store)
        new_edits = materialize(
            batch.distinct().join(prior_edits, "edit_id", "left_anti")
        )
        candidates = new_edits.withColumn("is_new", lit(True)).union(
            prior_edits.withColumn("is_new", lit(False))
        )
        conflicts = _find_conflicts(
            new_edits, candidates, within_seconds * MICROS_PER_SECOND
        )
        return {"seen_edits": Change(new_edits), "conflicts": Change(conflicts)}

    slot = time_bucket("edited_at", within_seconds).alias("slot")
    edits_with_slot = edits.select(
        "edit_id", "id", "uid", "version_no", unix_micros("edited_at").alias("at"), slot
    )
    return commit_batches(edits_with_slot.dropna(), output, detect_conflicts, follow)


def _read_prior_edits_in_window(batch: DataFrame, store: TableStore) -> DataFrame:
    """Read prior edits to the batch's nodes within its time range, extended by one slot on either side."""
    if "seen_edits" not in store:
        return batch.limit(0)
    count, first_slot, last_slot = batch.agg(
        F.count("*"), F.min("slot") - 1, F.max("slot") + 1
    ).first()
    in_window = store.read("seen_edits").filter(
        col("slot").between(lit(first_slot), lit(last_slot))
    )
    return materialize(
        filter_by_keys(in_window, batch.select("id").distinct(), count).select(
            batch.columns
        )
    )


def _find_conflicts(
    new_edits: DataFrame, candidates: DataFrame, within_micros: int
) -> DataFrame:
    """Join each new edit to the other users active on its node within the time window, then to their edits."""
    edit = struct("edit_id", "uid", "version_no", "at")
    nearby_slots = explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
    user_spans = candidates.groupBy("id", "slot", "uid").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    other_users = pairing_join(
        new_edits.select("id", nearby_slots, edit.alias("own")),
        user_spans,
        ["id", "slot"],
    ).filter(
        (col("uid") != col("own.uid"))
        & col("own.at").between(
            col("first") - within_micros, col("last") + within_micros
        )
    )
    other_edits = candidates.select("id", "slot", "uid", "is_new", edit.alias("other"))
    pairs = pairing_join(other_edits, other_users, ["id", "slot", "uid"]).filter(
        (F.abs(col("own.at") - col("other.at")) <= within_micros)
        & expr("NOT is_new OR own.edit_id < other.edit_id")
    )
    edit_a = least("own", "other")
    edit_b = greatest("own", "other")
    return pairs.select(
        edit_a["edit_id"].alias("edit_a"),
        edit_b["edit_id"].alias("edit_b"),
        "id",
        edit_a["uid"].alias("uid_a"),
        edit_b["uid"].alias("uid_b"),
        (edit_a["version_no"] == edit_b["version_no"]).alias("same_version"),
    )


def stream_edit_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return every pair of edits made to the same node by different users within an hour."""
    output = output_path(spark, output, "conflicts")
    alert_on_conflicts(stored_feed(spark, data_dir), output).awaitTermination()
    return TableStore(spark, output).read("conflicts")


def alert_on_moves(
    edits: DataFrame,
    nodes: DataFrame,
    output: str,
    far_m: float = MOVE_THRESHOLD_M,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Append to ``moved_nodes`` each edit that moves a node more than 500 m from its stored position.

    Edits are deduplicated against existing alerts, so the job keeps no state for the majority that raise no alert.
    On first start, positions are copied to a sorted lookup table so that a batch reads only the rows near its ids.
    """
    positions = Lookup.open(f"{output}/_stored_nodes", get_located_nodes(nodes))

    def detect_moves(batch: DataFrame, store: TableStore) -> dict[str, Change]:
        stored_positions = positions.rows_for(batch.select("id").distinct())
        joined = salted_join(
            batch, stored_positions.toDF("id", "stored_lat", "stored_lon"), ["id"]
        )
        distance = distance_m("stored_lat", "stored_lon", "lat", "lon").alias(
            "distance_m"
        )
        alerts = (
            joined.select("edit_id", "id", "uid", distance)
            .filter(col("distance_m") > far_m)
            .distinct()
        )
        if "moved_nodes" in store:
            alerts = alerts.join(store.read("moved_nodes"), "edit_id", "left_anti")
        return {"moved_nodes": Change(alerts)}

    located_edits = edits.filter(~is_delete() & is_located()).select(
        "edit_id", "id", "uid", "lat", "lon"
    )
    return commit_batches(located_edits, output, detect_moves, follow)


def stream_moved_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return the edits that move a stored node by more than 500 m."""
    output = output_path(spark, output, "moved-nodes")
    alert_on_moves(
        stored_feed(spark, data_dir), Tables(spark, data_dir)["nodes"], output
    ).awaitTermination()
    return TableStore(spark, output).read("moved_nodes")
