"""Streaming aggregations of edit activity over time, updated when late edits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from streetmill.functions.times import MICROS_PER_SECOND, time_bucket
from streetmill.operators.edits import is_delete
from streetmill.operators.sizing import filter_by_keys
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_path,
)
from streetmill.sources.store import Change, TableStore, upsert
from streetmill.streaming.runner import commit_batches, deduplicate_edits, stored_feed

LATE_AFTER_SECONDS = 600
SESSION_GAP_SECONDS = 1800

_HOUR_SECONDS = 3600
_SESSION_KEY = ["uid", "session_start"]


def keep_hourly_edits(
    edits: DataFrame, output: str, *, follow: bool = False
) -> StreamingQuery:
    """Maintain ``hourly_edits``: counts of edits, creates, deletes, users and late edits per UTC hour of event time.

    Streaming queries do not support exact distinct counts, so this aggregates by hour and user, and each
    micro-batch rolls up the affected hours.
    """
    delay = unix_micros("published_at") - unix_micros("edited_at")
    edits_with_hour = edits.filter("edited_at IS NOT NULL").select(
        "edit_id",
        "edit_op",
        time_bucket("edited_at", _HOUR_SECONDS).alias("hour"),
        # Cast to string so that anonymous edits can use '' as a regular, non-null key.
        expr("coalesce(string(uid), '') AS author"),
        (delay > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("is_late"),
    )
    metrics = {
        "edits": F.count("*"),
        "creates": count_if(col("edit_op") == "create"),
        "deletes": count_if(is_delete()),
        "users": expr("bigint(author != '')"),
        "late_edits": count_if("is_late"),
    }
    per_author = deduplicate_edits(edits_with_hour).groupBy("hour", "author")
    counts = per_author.agg(*(metric.alias(name) for name, metric in metrics.items()))
    hour_start = expr(f"timestamp_seconds(hour * {_HOUR_SECONDS}) AS hour_start")

    def update_hourly_totals(
        updated_counts: DataFrame, store: TableStore
    ) -> dict[str, Change]:
        change = upsert(updated_counts, "hour", "author")
        hours = updated_counts.select("hour").distinct()
        current = store.preview("author_hours", change)
        if "author_hours" in store:
            count, first_hour = hours.agg(F.count("*"), F.min("hour")).first()
            current = filter_by_keys(
                current.filter(col("hour") >= lit(first_hour)), hours, count
            )
        totals = current.groupBy(hour_start).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        return {
            "author_hours": change,
            "hourly_edits": Change(totals, hours.select(hour_start)),
        }

    return commit_batches(counts, output, update_hourly_totals, follow, mode="update")


def stream_hourly_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return hourly counts. An edit is late if published over ten minutes after it was made."""
    output = output_path(spark, output, "hourly-edits")
    keep_hourly_edits(stored_feed(spark, data_dir), output).awaitTermination()
    return TableStore(spark, output).read("hourly_edits")


def keep_edit_sessions(
    edits: DataFrame,
    output: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Maintain ``sessions`` by sessionizing each user's edits with an inactivity gap of ``gap_seconds``.

    Spark's session windows emit a session only after the watermark has finalized it. Here a late edit can
    still extend a session or merge two. Time is bucketed into slots the length of the gap, so all of a user's
    edits in a slot share a session, and sessions are merged from slots rather than individual edits. The
    ``seen_edits`` table is used to detect duplicate deliveries and to count the nodes of changed sessions.
    """

    def update_sessions(batch: DataFrame, store: TableStore) -> dict[str, Change]:
        new_edits = Change(materialize(_deduplicate_edits(batch, store)))
        spans, metrics = materialize_with_metrics(
            _assign_changed_sessions(
                _build_session_spans(new_edits.rows, store, gap_seconds), gap_seconds
            ),
            first_slot=F.min(time_bucket("start", gap_seconds)),
        )
        sessions = spans.groupBy(_SESSION_KEY).agg(
            F.max("end").alias("session_end"), F.sum("edits").alias("edits")
        )
        replaced_keys = (
            spans.filter("NOT is_new").select("uid", "start").toDF(*_SESSION_KEY)
        )

        recent_edits = store.preview("seen_edits", new_edits).filter(
            col("slot") >= lit(metrics["first_slot"])
        )
        slots = sequence(
            time_bucket("session_start", gap_seconds),
            time_bucket("session_end", gap_seconds),
        )
        session_edits = salted_join(
            recent_edits, sessions.withColumn("slot", explode(slots)), ["uid", "slot"]
        )
        session_stats = session_edits.groupBy(sessions.columns).agg(
            count_distinct("id").alias("node_count")
        )
        return {
            "seen_edits": new_edits,
            "sessions": Change(session_stats, replaced_keys),
        }

    edits_with_slot = edits.select(
        "edit_id",
        "uid",
        "id",
        "edited_at",
        time_bucket("edited_at", gap_seconds).alias("slot"),
    )
    return commit_batches(edits_with_slot.dropna(), output, update_sessions, follow)


def _deduplicate_edits(batch: DataFrame, store: TableStore) -> DataFrame:
    """Deduplicate edits within a batch and against earlier batches. A duplicate has the same slot as its original."""
    if "seen_edits" not in store:
        return batch.distinct()
    count, first_slot = batch.agg(F.count("*"), F.min("slot")).first()
    recent_edits = store.read("seen_edits").filter(col("slot") >= lit(first_slot))
    duplicates = filter_by_keys(recent_edits, batch.select("edit_id").distinct(), count)
    return batch.distinct().join(duplicates, "edit_id", "left_anti")


def _build_session_spans(
    new_edits: DataFrame, store: TableStore, gap_seconds: int
) -> DataFrame:
    """Aggregate new edits into one span per user and slot, and add the stored sessions they could merge with."""
    spans = (
        new_edits.groupBy("uid", "slot")
        .agg(
            F.min("edited_at").alias("start"),
            F.max("edited_at").alias("end"),
            F.count("*").alias("edits"),
        )
        .select("uid", "start", "end", "edits", lit(True).alias("is_new"))
    )
    if "sessions" not in store:
        return spans
    count, first_slot = new_edits.agg(F.count("*"), F.min("slot") - 1).first()
    recent_sessions = store.read("sessions").filter(
        time_bucket("session_end", gap_seconds) >= lit(first_slot)
    )
    candidate_sessions = filter_by_keys(
        recent_sessions, new_edits.select("uid").distinct(), count
    )
    return spans.union(
        candidate_sessions.select(*_SESSION_KEY, "session_end", "edits", lit(False))
    )


def _assign_changed_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign a ``session_start`` to each span, and keep only the sessions that contain a new span.

    A user has at most two spans per slot, so window partition size is bounded by the time range, not by edit volume.
    """
    user_window = Window.partitionBy("uid").orderBy("start", "is_new")
    prev_max_end = F.max(unix_micros("end")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = prev_max_end.isNull() | (
        unix_micros("start") - prev_max_end > gap_seconds * MICROS_PER_SECOND
    )
    return (
        spans.withColumn("opening", when(starts_session, col("start")))
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn("changed", bool_or("is_new").over(Window.partitionBy(_SESSION_KEY)))
        .filter("changed")
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return all mapping sessions. A session ends after more than 30 minutes of inactivity."""
    output = output_path(spark, output, "sessions")
    keep_edit_sessions(stored_feed(spark, data_dir), output).awaitTermination()
    return TableStore(spark, output).read("sessions")
