"""Publish final hourly edit counts per tile for tile renderers.

The stream's *watermark* is the maximum ``published_at`` seen so far. Spark's built-in windows would base it on
``edited_at``, which would let one editor with a wrong clock close future windows. Instead, edits in open windows are
stored in the ``open_edits`` state table, which each batch commits atomically with the watermark and with appends to:

- ``changed_tiles``: the counts for each window closed by the watermark, whose edits are then evicted from the state;
- ``set_aside``: edits that were published after their window closed, or have no edit timestamp;
- ``stale_deliveries``: edits that were published on time but delivered after their window was finalized. In an
  ordered feed these are duplicates, and they do not affect any count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from streetmill.functions.times import MICROS_PER_SECOND, time_bucket
from streetmill.jobs.tiles import containing_tile
from streetmill.operators.skew import salted_join
from streetmill.sources.lookup import Lookup
from streetmill.sources.scratch import materialize_with_metrics, output_path
from streetmill.sources.store import Change, TableStore
from streetmill.sources.tables import Tables
from streetmill.streaming.runner import start_foreach_batch, replay_feed

# Allowed lateness: an hourly window closes this long after its end.
GRACE_SECONDS = 600

_HOUR_SECONDS = 3600
_GROUP_KEY = ["hour_start", "tile_y", "tile_x"]
_MAX_WATERMARK = 2**63 - 1


def publish_changed_tiles(
    edits: DataFrame,
    nodes: DataFrame,
    output: str,
    grace_seconds: int = GRACE_SECONDS,
    *,
    follow: bool = False,
) -> StreamingQuery:
    """Count edits and distinct nodes per tile and UTC hour of ``edited_at``, from a feed ordered by ``published_at``.

    An edit without coordinates falls back to the tile of its stored node, if there is one.
    """
    tile_lookup = Lookup.open(
        f"{output}/_stored_nodes",
        nodes.select("id", containing_tile().alias("stored_tile")).dropna(),
    )

    def process_batch(batch_df: DataFrame, store: TableStore, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_id", -1):
            return
        stored_tiles = tile_lookup.rows_for(
            batch_df.filter("tile IS NULL").select("id").distinct()
        )
        joined = salted_join(
            batch_df.distinct(), stored_tiles, ["id"], "left", sized_by=batch_df
        )
        with_tiles = joined.withColumn("tile", coalesce("tile", "stored_tile")).select(
            "*", "tile.*"
        )
        prev_watermark = store.notes.get("watermark", -_MAX_WATERMARK)
        metric_exprs = {
            "first": F.min("published"),
            "watermark": greatest(F.max("published"), lit(prev_watermark)),
        }
        enriched, metrics = materialize_with_metrics(
            with_tiles.drop("tile", "stored_tile"), **metric_exprs
        )
        min_published = metrics["first"]
        watermark = metrics["watermark"]
        on_time = enriched.filter("outcome = 'timely'")
        rejected = enriched.filter("outcome != 'timely'")
        pending = on_time.filter(col("closes") > prev_watermark)
        if store.version:
            pending = pending.unionByName(store.read("open_edits")).distinct()
            already_rejected = store.read("set_aside").filter(
                col("published") >= lit(min_published)
            )
            rejected = rejected.join(already_rejected, "edit_id", "left_anti")
        appends = {
            "set_aside": Change(rejected),
            "stale_deliveries": Change(on_time.filter(col("closes") <= prev_watermark)),
        }
        store.commit(
            appends | _finalize_windows(pending, watermark),
            batch_id=batch_id,
            watermark=watermark,
        )

    hour_start = time_bucket("edited_at", _HOUR_SECONDS) * _HOUR_SECONDS
    published = unix_micros("published_at")
    closes_at = (hour_start + _HOUR_SECONDS + grace_seconds) * MICROS_PER_SECOND
    classified_edits = edits.select(
        "edit_id",
        "id",
        when(hour_start.isNull(), "undated")
        .when(published < closes_at, "timely")
        .otherwise("late")
        .alias("outcome"),
        timestamp_seconds(hour_start).alias("hour_start"),
        published.alias("published"),
        closes_at.alias("closes"),
        containing_tile().alias("tile"),
    )
    return start_foreach_batch(classified_edits, output, process_batch, follow)


def close_remaining_hours(spark: SparkSession, output: str) -> None:
    """Finalize all open windows. Call this only after the feed has permanently ended and its stream has stopped."""
    store = TableStore(spark, output)
    if store.notes.get("watermark", _MAX_WATERMARK) < _MAX_WATERMARK:
        changes = _finalize_windows(store.read("open_edits"), _MAX_WATERMARK)
        store.commit(
            changes, batch_id=store.notes["batch_id"], watermark=_MAX_WATERMARK
        )


def published_rows(spark: SparkSession, output: str) -> DataFrame:
    """Return the finalized ``timely`` counts, unioned with one row per ``late`` or ``undated`` edit."""
    store = TableStore(spark, output)
    counts = store.read("changed_tiles").selectExpr(
        "'timely'", *_GROUP_KEY, "NULL", "edits", "node_count"
    )
    rejected = store.read("set_aside").selectExpr(
        "outcome", *_GROUP_KEY, "edit_id", "1L AS edits", "1L AS node_count"
    )
    return counts.union(rejected).toDF(*rejected.columns)


def _finalize_windows(
    pending: DataFrame, watermark: int
) -> dict[str, DataFrame | Change]:
    is_closed = col("closes") <= watermark
    agg_exprs = count("*").alias("edits"), count_distinct("id").alias("node_count")
    final_counts = pending.filter(is_closed).groupBy(_GROUP_KEY).agg(*agg_exprs)
    return {
        "changed_tiles": Change(final_counts),
        "open_edits": pending.filter(~is_closed),
    }


def stream_changed_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Replay the feed and return the hourly counts per tile, along with the late and undated edits."""
    tables = Tables(spark, data_dir)
    output = output_path(spark, output, "changed-tiles")
    for feed in replay_feed(tables["node_edits"], f"{output}/inbox", num_batches):
        publish_changed_tiles(feed, tables["nodes"], output).awaitTermination()
    close_remaining_hours(spark, output)
    return published_rows(spark, output)
