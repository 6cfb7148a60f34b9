"""Amenity and address queries: location, accessibility and spatial consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    trim,
    try_divide,
)

from streetmill.functions.geo import grid_index, is_located
from streetmill.functions.text import lower_case
from streetmill.operators.calendars import with_region
from streetmill.operators.density import cluster_by_density
from streetmill.operators.polygons import points_in_rings
from streetmill.operators.proximity import nearest, find_pairs_within_radius
from streetmill.operators.sizing import materialize_if_large
from streetmill.operators.skew import pairing_join, salted_join
from streetmill.operators.subtotals import with_subtotals
from streetmill.operators.tag_queries import (
    has_key,
    has_tag,
    pivot_tags,
    get_tag_values,
)
from streetmill.operators.ways import (
    get_located_nodes,
    measure_ways,
    get_way_members,
    build_way_points,
)
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.store import publish_table
from streetmill.sources.tables import Tables, union_nodes_and_ways

# Ordered from least to most accessible.
ACCESS_LEVELS = ("no", "limited", "yes")


def _amenity_nodes(tables: Tables) -> DataFrame:
    return tables["nodes_tags"].filter(has_key("amenity")).select("id").distinct()


def _places(tables: Tables) -> DataFrame:
    columns = {
        key: has_key(key)
        for key in ("amenity", "name", "phone", "opening_hours", "wheelchair")
    }
    columns |= {key: has_key(key, "addr") for key in ("street", "postcode")}

    def build_places(tags: DataFrame, positions: DataFrame) -> DataFrame:
        return (
            pivot_tags(tags, **columns)
            .filter(col("amenity").isNotNull())
            .join(positions, "id", "left")
        )

    amenity_ways = (
        tables["ways_tags"].filter(has_key("amenity")).select("id").distinct()
    )
    vertices = (
        get_way_members(tables["ways_nodes"], amenity_ways)
        .select("id", "node_id")
        .distinct()
    )
    located_vertices = salted_join(
        vertices,
        get_located_nodes(tables["nodes"], "node_id"),
        ["node_id"],
        sized_by=tables["ways_nodes"],
    )
    centroids = located_vertices.groupBy("id").agg(
        avg("lat").alias("lat"), avg("lon").alias("lon")
    )
    node_places = build_places(tables["nodes_tags"], get_located_nodes(tables["nodes"]))
    way_places = build_places(tables["ways_tags"], centroids)
    return union_nodes_and_ways(node_places, way_places)


def places_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one wide row per amenity node or way, with its contact details, address and coordinates.

    If a key has several values, the minimum is used. A way's coordinates are the mean of its distinct located nodes.
    """
    return publish_table(
        _places(Tables(spark, data_dir)), output_path(spark, output, "places"), "places"
    )


def place_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report place counts and tag completeness by region, postcode and amenity, with subtotals.

    ``level`` distinguishes subtotal rows from groups with a null region or postcode. All counts are additive across
    levels except ``names``, which is a distinct count.
    """
    tables = Tables(spark, data_dir)
    coverage_columns = {
        "with_hours": "opening_hours",
        "with_phone": "phone",
        "with_wheelchair": "wheelchair",
    }
    return with_subtotals(
        with_region(_places(tables), tables["calendar_regions"]),
        {"region": "region_id", "postcode": "postcode", "amenity": "amenity"},
        places=count("id"),
        **{name: count(column) for name, column in coverage_columns.items()},
        names=count_distinct("name"),
    )


def wheelchair_by_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per amenity by wheelchair access (yes, limited, no, unknown), using each place's lowest level."""
    tags = Tables(spark, data_dir).tags()
    place_key = ["kind", "id"]
    level = array_position(lit(list(ACCESS_LEVELS)), col("tag_value"))
    access = (
        tags.filter(has_tag("wheelchair", *ACCESS_LEVELS))
        .groupBy(place_key)
        .agg(F.min(level).alias("level"))
    )
    places = salted_join(
        get_tag_values(tags, "amenity", by=place_key), access, place_key, "left"
    )
    counts = {
        name: count_if(col("level") == rank)
        for rank, name in enumerate(ACCESS_LEVELS, start=1)
    }
    return places.groupBy("amenity").agg(
        count("*").alias("places"),
        *(counts[name].alias(f"num_{name}") for name in reversed(ACCESS_LEVELS)),
        count_if(col("level").isNull()).alias("num_unknown"),
        try_divide(counts["yes"], count("level")).alias("yes_share"),
    )


def top_amenities_per_postcode(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top ``limit`` amenities per postcode by node count, with their share of the postcode's total."""
    tags = Tables(spark, data_dir)["nodes_tags"]
    pairs = pairing_join(
        get_tag_values(tags, "postcode", "addr"),
        get_tag_values(tags, "amenity"),
        ["id"],
    )
    counts = pairs.groupBy("postcode", "amenity").agg(count("*").alias("num"))
    # A rank-only window lets each task shuffle just its top rows per postcode; a windowed sum would prevent that.
    rank = row_number().over(
        Window.partitionBy("postcode").orderBy(desc("num"), "amenity")
    )
    top_amenities = counts.withColumn("rank", rank).filter(col("rank") <= limit)
    totals = counts.groupBy("postcode").agg(F.sum("num").alias("total"))
    share = (col("num") / col("total")).alias("share")
    return top_amenities.join(totals, "postcode").select(
        "postcode", "rank", "amenity", "num", share
    )


def node_density_grid(
    spark: SparkSession, data_dir: str, cell_degrees: float = 0.01
) -> DataFrame:
    """Count located nodes, amenities and distinct users per grid cell, for coverage maps."""
    tables = Tables(spark, data_dir)
    amenities = _amenity_nodes(tables).withColumn("is_amenity", lit(True))
    nodes = tables["nodes"].filter(is_located()).join(amenities, "id", "left")
    cell = grid_index("lat", cell_degrees).alias("cell_y"), grid_index(
        "lon", cell_degrees
    ).alias("cell_x")
    return nodes.groupBy(*cell).agg(
        count("*").alias("node_count"),
        count("is_amenity").alias("amenity_count"),
        count_distinct("uid").alias("users"),
    )


def duplicate_places(
    spark: SparkSession, data_dir: str, radius_m: float = 50.0
) -> DataFrame:
    """Find node pairs within ``radius_m`` that have the same amenity and the same trimmed, lowercased name."""
    tables = Tables(spark, data_dir)
    tags = tables["nodes_tags"]
    normalized = tags.filter(has_key("name")).select(
        "id", lower_case(trim("tag_value")).alias("name")
    )
    names = materialize_if_large(normalized.filter("name != ''").distinct())
    # Joining a node's names to its amenities fans out, so first drop names that occur on only one node.
    shared_names = salted_join(
        names,
        names.groupBy("name").count().filter("count > 1").select("name"),
        ["name"],
        "left_semi",
    )
    candidates = pairing_join(
        shared_names, get_tag_values(tags, "amenity"), ["id"], sized_by=names
    )
    places = materialize(
        salted_join(
            candidates, get_located_nodes(tables["nodes"]), ["id"], sized_by=tags
        )
    )
    pairs = find_pairs_within_radius(
        places, places, radius_m, on=["name", "amenity"]
    ).filter("id < other_id")
    return pairs.selectExpr("id AS id_a", "other_id AS id_b", "distance_m").distinct()


def nearest_accessible_cafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest wheelchair-accessible cafe for each cafe not tagged as accessible, with no distance limit."""
    tables = Tables(spark, data_dir)
    pivoted = pivot_tags(
        tables["nodes_tags"],
        cafe=has_tag("amenity", "cafe"),
        access=has_tag("wheelchair", "yes"),
    )
    cafes = materialize(
        pivoted.filter(col("cafe").isNotNull()).join(
            get_located_nodes(tables["nodes"]), "id"
        )
    )
    origin_cafes = cafes.filter(col("access").isNull())
    matches = nearest(origin_cafes, cafes.filter(col("access").isNotNull()))
    return salted_join(origin_cafes, matches, ["lat", "lon"], "left").select(
        "id", "nearest_id", "distance_m"
    )


def place_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 50.0, min_places: int = 5
) -> DataFrame:
    """Cluster amenity nodes by density to find town centers and dining areas; label each core, border or noise."""
    tables = Tables(spark, data_dir)
    places = get_located_nodes(tables["nodes"]).join(
        _amenity_nodes(tables), "id", "left_semi"
    )
    return cluster_by_density(places, radius_m, min_places)


def _postal_area_edges(tables: Tables) -> DataFrame:
    """Return the edges of closed, fully located postal boundaries; ``ring`` is a struct of way id and ``code``."""
    pivoted = pivot_tags(
        tables["ways_tags"],
        boundary=has_tag("boundary", "postal_code"),
        code=has_key("postal_code"),
    )
    areas = pivoted.dropna()
    points = materialize(
        build_way_points(tables["ways_nodes"], tables["nodes"], only=areas)
    )
    rings = (
        measure_ways(points)
        .filter("is_closed AND missing_count = 0")
        .join(areas, "id")
        .select("id", "code")
    )
    return salted_join(points.filter("next IS NOT NULL"), rings, ["id"]).selectExpr(
        "struct(id, code) AS ring",
        "lat AS lat_a",
        "lon AS lon_a",
        "next.lat AS lat_b",
        "next.lon AS lon_b",
    )


def postcode_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each located address's postcode against the postal areas that contain it.

    The ``status`` is ``match``, ``mismatch``, or ``outside`` if no area contains the address. Only closed rings
    whose nodes are all located count as areas.
    """
    tables = Tables(spark, data_dir)
    postcodes = get_tag_values(tables["nodes_tags"], "postcode", "addr")
    addresses = materialize(
        salted_join(postcodes, get_located_nodes(tables["nodes"]), ["id"])
    )
    # Deduplicate coordinates so the point-in-polygon test runs once per position.
    contained_points = points_in_rings(
        addresses.select("lat", "lon").distinct(), _postal_area_edges(tables)
    )
    codes = contained_points.groupBy("lat", "lon").agg(
        sort_array(collect_set("ring.code")).alias("codes")
    )
    return salted_join(addresses, codes, ["lat", "lon"], "left").selectExpr(
        "id",
        "postcode",
        "coalesce(codes, array()) AS area_codes",
        "if(codes IS NULL, 'outside', if(array_contains(codes, postcode), 'match', 'mismatch')) AS status",
    )
