"""Data quality checks for rows that satisfy key and type constraints but are implausible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    when,
)

from streetmill.functions.geo import distance_m, grid_index, is_located
from streetmill.functions.text import normalize_nfc, tokenize_words
from streetmill.operators.ordering import last_per_key
from streetmill.operators.proximity import nearest
from streetmill.operators.sizing import materialize_if_large
from streetmill.operators.skew import salted_join
from streetmill.operators.tag_queries import has_key, pivot_tags, get_tag_values
from streetmill.operators.ways import get_located_nodes, build_way_points
from streetmill.sources.scratch import materialize
from streetmill.sources.tables import Tables

_DOMINANT_CELL_DEGREES = 0.1
_AT_ORIGIN = "lat = 0 AND lon = 0"


def _changeset_centers(nodes: DataFrame) -> DataFrame:
    """For each changeset, return the center of the grid cell with the highest node count."""
    cell_center = {
        axis: (grid_index(axis, _DOMINANT_CELL_DEGREES) + 0.5) * _DOMINANT_CELL_DEGREES
        for axis in ("lat", "lon")
    }
    snapped_nodes = (
        nodes.filter(is_located())
        .filter(f"NOT ({_AT_ORIGIN})")
        .withColumns(cell_center)
    )
    dominant_cells = last_per_key(
        snapped_nodes.groupBy("changeset", *cell_center).count(),
        ["changeset"],
        ["count", *cell_center],
    )
    return dominant_cells.selectExpr("changeset", "struct(lat, lon) AS home")


def check_coordinates(
    spark: SparkSession, data_dir: str, max_distance_m: float = 50_000.0
) -> DataFrame:
    """Flag node coordinates as ``missing``, ``at_origin``, ``swapped`` or ``out_of_range`` and suggest clear fixes.

    Coordinates are considered swapped if the node is within ``max_distance_m`` of its changeset's center only after
    swapping them. A longitude that is off by a multiple of 360 degrees is corrected using the same distance check.
    """
    nodes = Tables(spark, data_dir)["nodes"].select("id", "lat", "lon", "changeset")

    def is_near_changeset_center(lat: str, lon: str) -> Column:
        is_near = is_located(lat, lon) & (
            distance_m(lat, lon, "home.lat", "home.lon") <= max_distance_m
        )
        return coalesce(is_near, lit(False))

    problem = (
        when(expr("lat IS NULL OR lon IS NULL"), "missing")
        .when(expr(_AT_ORIGIN), "at_origin")
        .when(
            is_near_changeset_center("lon", "lat")
            & ~is_near_changeset_center("lat", "lon"),
            "swapped",
        )
        .when(~is_located(), "out_of_range")
    )
    wrapped_lon = "(pmod(lon + 180, 360) - 180)"
    fixed_coords = when(expr("problem = 'swapped'"), expr("array(lon, lat)")).when(
        expr("problem = 'out_of_range'") & is_near_changeset_center("lat", wrapped_lon),
        expr(f"array(lat, {wrapped_lon})"),
    )
    return (
        salted_join(nodes, _changeset_centers(nodes), ["changeset"], "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select(
            "id",
            "lat",
            "lon",
            "problem",
            fixed_coords[0].alias("fixed_lat"),
            fixed_coords[1].alias("fixed_lon"),
        )
    )


def check_unused_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changesets with orphan nodes (untagged and not in any way), a typical sign of a broken import."""
    tables = Tables(spark, data_dir)
    used_ids = (
        tables["nodes_tags"]
        .select("id")
        .union(tables["ways_nodes"].select("node_id"))
        .distinct()
    )
    return (
        tables["nodes"]
        .join(used_ids.withColumn("is_used", lit(True)), "id", "left")
        .groupBy("changeset")
        .agg(
            expr("count(*) AS node_count"),
            expr("count_if(is_used IS NULL) AS unused_nodes"),
            expr("min(if(is_used, NULL, id)) AS example_id"),
        )
        .filter("unused_nodes > 0")
    )


def _normalize_street_name(column: str) -> Column:
    """Lowercase a street name, remove spaces and punctuation, and standardize the spelling of "Straße"."""
    compact_name = array_join(tokenize_words(normalize_nfc(col(column))), "")
    return regexp_replace(replace(compact_name, lit("ß"), lit("ss")), "str$", "strasse")


def check_address_streets(
    spark: SparkSession, data_dir: str, max_distance_m: float = 1_000.0
) -> DataFrame:
    """Validate each located address against the nearest road with the same normalized street name.

    The ``status`` is ``ok``, ``spelling`` if the road's name is spelled differently, ``far`` if the road is more
    than ``max_distance_m`` away, or ``unknown`` if no road has that name.
    """
    tables = Tables(spark, data_dir)
    named_roads = pivot_tags(
        tables["ways_tags"], highway=has_key("highway"), road_name=has_key("name")
    ).dropna()
    roads = materialize(
        named_roads.select(
            "id", "road_name", _normalize_street_name("road_name").alias("form")
        ).filter("form != ''")
    )
    points = build_way_points(tables["ways_nodes"], tables["nodes"], only=roads).filter(
        "lat IS NOT NULL"
    )
    # A point without a located successor becomes a zero-length segment.
    end_coords = (
        f"coalesce(next.{axis}, {axis}) AS end_{axis}" for axis in ("lat", "lon")
    )
    segments = salted_join(
        points.selectExpr("id", "lat", "lon", *end_coords),
        roads,
        ["id"],
        sized_by=tables["ways_nodes"],
    )

    streets = get_tag_values(tables["nodes_tags"], "street", "addr")
    located_addresses = salted_join(streets, get_located_nodes(tables["nodes"]), ["id"])
    addresses = materialize(
        located_addresses.withColumn("form", _normalize_street_name("street"))
    )
    nearest_roads = nearest(
        addresses, materialize_if_large(segments), on=["form"]
    ).withColumnRenamed("nearest_id", "road_id")
    matches = nearest_roads.join(
        roads.selectExpr("id AS road_id", "road_name"), "road_id"
    )

    status = (
        when(col("road_id").isNull(), "unknown")
        .when(col("distance_m") > max_distance_m, "far")
        .when(col("street") != col("road_name"), "spelling")
        .otherwise("ok")
    )
    addresses_with_roads = salted_join(
        addresses, matches, ["form", "lat", "lon"], "left"
    )
    return addresses_with_roads.select(
        "id", "street", "road_id", "road_name", "distance_m", status.alias("status")
    )
