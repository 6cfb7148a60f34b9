"""Node history queries derived from the edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from streetmill.functions.geo import distance_m, is_located
from streetmill.operators.asof import asof_join
from streetmill.operators.edits import (
    EDIT_ORDER_COLUMNS,
    is_delete,
    deduplicate_node_versions,
)
from streetmill.operators.ordering import with_next
from streetmill.operators.sizing import materialize_if_large
from streetmill.operators.skew import pairing_join, salted_join
from streetmill.operators.ways import get_way_members
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.store import publish_table
from streetmill.sources.tables import Tables


def node_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per node version with its validity interval (SCD Type 2), sequenced by version number."""
    edits = Tables(spark, data_dir)["node_edits"]
    columns = ["id", "version_no", "edit_id", "edit_op", "lat", "lon"]
    versions = deduplicate_node_versions(
        edits.select(*columns, col("edited_at").alias("valid_from"))
    )
    history = with_next(
        versions, ["id"], ["version_no"], ["valid_from"], sized_by=edits
    ).select(
        *versions.columns,
        col("next.valid_from").alias("valid_to"),
        (col("next").isNull() & ~is_delete()).alias("is_current"),
    )
    return publish_table(history, output_path(spark, output, "history"), "node_history")


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tags that each node version ``added``, ``removed`` or ``changed`` since the previous version.

    If a version has duplicate keys, the last value is used.
    """
    edits = Tables(spark, data_dir)["node_edits"]
    tags = coalesce(when(~is_delete(), col("tags")), array()).alias("tags")
    versions = deduplicate_node_versions(
        edits.select("id", "version_no", "edit_id", tags)
    )
    version_pairs = with_next(
        versions, ["id"], ["version_no"], ["version_no", "tags"], sized_by=edits
    )

    # Concatenate old and new tags; the index identifies each entry's version and orders duplicate keys.
    entries = version_pairs.filter(col("tags") != col("next.tags")).select(
        "id",
        "next.version_no",
        size("tags").alias("old_count"),
        posexplode(concat("tags", "next.tags")).alias("index", "tag"),
    )
    is_old = col("index") < col("old_count")
    values = (
        entries.filter("tag.k IS NOT NULL AND tag.v IS NOT NULL")
        .groupBy("id", "version_no", "tag.k")
        .agg(
            max_by("tag.v", when(is_old, col("index"))).alias("old_value"),
            max_by("tag.v", when(~is_old, col("index"))).alias("new_value"),
        )
    )
    old, new = col("old_value"), col("new_value")
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change")
    )
    return values.filter(~old.eqNullSafe(new)).select(
        "id", "version_no", "k", change, old, new
    )


def way_neighbours_at_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edit to its node's neighbours in any way, with their position and distance as of the edit time.

    A neighbour's state reflects all edits made up to that time, regardless of when they were published. Its position
    is null if it is unknown, deleted or out of range. Edits without a timestamp are ignored.
    """
    tables = Tables(spark, data_dir)
    members = tables["ways_nodes"]
    position = when(is_located(), struct("lat", "lon"))
    edit_position = when(~is_delete(), position).alias("position")
    timestamped_edits = tables["node_edits"].dropna(subset="edited_at")
    edits = materialize(
        timestamped_edits.select(
            "id", "edited_at", *EDIT_ORDER_COLUMNS, edit_position
        ).distinct()
    )

    edited_ids = edits.select(col("id").alias("node_id")).distinct()
    affected_members = get_way_members(
        members,
        salted_join(members, edited_ids, ["node_id"], "left_semi")
        .select("id")
        .distinct(),
    )
    links = with_next(
        affected_members,
        ["id"],
        ["member_pos", "node_id"],
        ["node_id"],
        sized_by=members,
    )
    both_directions = (
        "stack(2, node_id, next.node_id, next.node_id, node_id) AS (id, neighbour_id)"
    )
    neighbours = (
        links.filter("node_id != next.node_id")
        .selectExpr("id AS way_id", both_directions)
        .distinct()
    )
    pairs = materialize_if_large(
        pairing_join(edits, materialize_if_large(neighbours), ["id"])
    )

    history = edits.withColumnRenamed("id", "neighbour_id")
    as_of = asof_join(
        pairs,
        history,
        ["neighbour_id"],
        "edited_at",
        "winner",
        prefer=EDIT_ORDER_COLUMNS,
    )
    stored = tables["nodes"].select(
        "id", struct("version_no", position.alias("position"))
    )
    joined = salted_join(
        as_of,
        stored.toDF("neighbour_id", "stored"),
        ["neighbour_id"],
        "left",
        sized_by=pairs,
    )
    use_edit = expr("nvl(winner.version_no > stored.version_no, winner IS NOT NULL)")
    resolved = joined.withColumn(
        "there",
        when(use_edit, col("winner.position")).otherwise(col("stored.position")),
    )
    return resolved.select(
        "edit_id",
        "way_id",
        "neighbour_id",
        "id",
        when(use_edit, col("winner.edit_id")).alias("neighbour_edit_id"),
        col("there.lat").alias("neighbour_lat"),
        col("there.lon").alias("neighbour_lon"),
        distance_m("position.lat", "position.lon", "there.lat", "there.lon").alias(
            "distance_m"
        ),
    )
