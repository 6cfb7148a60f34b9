"""Export the stored map as newline-delimited GeoJSON features (RFC 7946) for map viewers and GIS tools."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    format_string,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from streetmill.functions.cleaning import build_raw_key
from streetmill.functions.geo import is_located
from streetmill.model import MapTables
from streetmill.operators.skew import salted_join
from streetmill.operators.ways import get_located_nodes
from streetmill.sources.scratch import output_path
from streetmill.sources.tables import Tables
from streetmill.sources.versions import Version, new_version

log = logging.getLogger(__name__)

# A closed way with one of these tag keys is a LineString, not a Polygon.
LINE_KEYS = ("highway", "barrier", "waterway")

_FEATURE_SCHEMA = "id string, geometry struct<type string, coordinates string>, properties map<string, string>"


def write_geojson(tables: MapTables, output: str) -> Version:
    """Publish each tagged node as a Point, and each way as a LineString or, for closed areas, a Polygon.

    Feature ids have the form ``node/1`` or ``way/1``. Polygons use counterclockwise winding order. Multiple values
    for a tag key are joined with semicolons. Tagged nodes without valid coordinates, and ways with fewer than two
    points or any unlocated point, are skipped and counted in the version's notes. The format requires all of an
    element's distinct points and tags to fit in a single row.
    """
    spark = tables["nodes"].sparkSession
    observation = Observation()
    unusable_counts = (
        expr(f"count_if(kind = '{kind}' AND geometry IS NULL) AS unusable_{kind}s")
        for kind in ("node", "way")
    )
    feature_json = format_string(
        '{"type":"Feature","id":"%s/%d","geometry":%s,"properties":%s}',
        *("kind", "id", "geometry", coalesce(to_json("properties"), lit("{}"))),
    )
    with new_version(spark, output) as version:
        features = (
            _build_node_features(tables)
            .union(_build_way_features(tables))
            .observe(observation, *unusable_counts)
        )
        features.filter("geometry IS NOT NULL").select(feature_json).write.text(
            version.folder
        )
        version.notes.update(observation.get)
    log.info(
        "%(unusable_nodes)d tagged nodes and %(unusable_ways)d ways have no usable geometry",
        version.notes,
    )
    return version


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_geojson`` output as ``kind``, ``id``, ``geometry_type``, ``coordinates`` and ``properties``."""
    nested_coordinates = expr(
        """CASE geometry.type WHEN 'Point' THEN '[[' || geometry.coordinates || ']]'
        WHEN 'LineString' THEN '[' || geometry.coordinates || ']' ELSE geometry.coordinates END"""
    )
    positions = from_json(nested_coordinates, "array<array<array<double>>>")[0]
    return spark.read.json(path, _FEATURE_SCHEMA, mode="FAILFAST").select(
        expr("split_part(id, '/', 1) AS kind"),
        expr("bigint(split_part(id, '/', 2)) AS id"),
        col("geometry.type").alias("geometry_type"),
        transform(
            positions, lambda pair: struct(pair[0].alias("lon"), pair[1].alias("lat"))
        ).alias("coordinates"),
        sort_array(
            map_entries("properties").cast("array<struct<k string, v string>>")
        ).alias("properties"),
    )


def export_geojson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored map as GeoJSON points, lines and polygons, then read back and return the features."""
    return read_geojson(
        spark,
        write_geojson(
            Tables(spark, data_dir), output_path(spark, output, "geojson")
        ).folder,
    )


def _tags_to_properties(tags: DataFrame) -> DataFrame:
    tag_pairs = tags.select(
        "id", build_raw_key(col("tag_type"), col("tag_key")).alias("k"), "tag_value"
    ).dropna()
    merged_tags = tag_pairs.groupBy("id", "k").agg(
        array_join(sort_array(collect_set("tag_value")), ";").alias("v")
    )
    entries = sort_array(collect_list(struct("k", "v")))
    return merged_tags.groupBy("id").agg(map_from_entries(entries).alias("properties"))


def _geometry_json(geometry_type: str, coordinates: Column) -> Column:
    return to_json(
        struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )


def _build_node_features(tables: MapTables) -> DataFrame:
    tagged_nodes = tables["nodes"].join(_tags_to_properties(tables["nodes_tags"]), "id")
    geometry = when(is_located(), _geometry_json("Point", array("lon", "lat")))
    return tagged_nodes.select(
        lit("node").alias("kind"), "id", geometry.alias("geometry"), "properties"
    )


def _build_way_features(tables: MapTables) -> DataFrame:
    members = tables["ways_nodes"]
    nodes = get_located_nodes(tables["nodes"], "node_id")
    member_coordinates = salted_join(
        members.distinct(), nodes, ["node_id"], "left", sized_by=members
    )
    point = struct("member_pos", "node_id", array("lon", "lat").alias("position"))
    way_points = member_coordinates.groupBy("id").agg(
        sort_array(collect_list(point)).alias("points"),
        expr("count(*) >= 2 AND count(*) = count(lat) AS usable"),
    )
    ways = (
        tables["ways"]
        .join(way_points, "id", "left")
        .join(_tags_to_properties(tables["ways_tags"]), "id", "left")
    )

    coordinates = col("points.position")
    is_closed = expr(
        "size(points) >= 4 AND points[0].node_id = element_at(points, -1).node_id"
    )
    has_line_key = arrays_overlap(
        map_keys("properties"), lit(list(LINE_KEYS))
    ).eqNullSafe(True)
    ring = when(_shoelace_sum(coordinates) < 0, reverse(coordinates)).otherwise(
        coordinates
    )
    polygon = _geometry_json("Polygon", array(ring))
    line_string = _geometry_json("LineString", coordinates)
    geometry = when(is_closed & ~has_line_key, polygon).otherwise(line_string)
    return ways.select(lit("way"), "id", when(col("usable"), geometry), "properties")


def _shoelace_sum(ring: Column) -> Column:
    """Compute the shoelace sum, which is negative for clockwise rings.

    Fixed-point arithmetic keeps the sign exact even for sliver polygons.
    """

    def to_fixed_point(degrees: Column) -> Column:
        return F.round(degrees * 1e7).cast("decimal(11, 0)")

    def cross_product(a: Column, b: Column) -> Column:
        return to_fixed_point(a[0]) * to_fixed_point(b[1]) - to_fixed_point(
            b[0]
        ) * to_fixed_point(a[1])

    terms = zip_with(
        F.slice(ring, 1, size(ring) - 1), F.slice(ring, 2, size(ring)), cross_product
    )
    return aggregate(
        terms, lit(0).cast("decimal(38, 0)"), lambda total, term: total + term
    )
