"""Area assembly from multipolygon and boundary relations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    min_by,
    posexplode,
    sort_array,
)

from streetmill.functions.text import as_decimal, version_rank
from streetmill.operators.ordering import last_per_key
from streetmill.operators.rings import (
    RING_KEY,
    measure_rings,
    nest_rings,
    build_ring_edges,
    assign_ways_to_rings,
)
from streetmill.operators.shaping import filter_by_kind
from streetmill.operators.skew import salted_join
from streetmill.operators.ways import get_located_nodes
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables

AREA_TYPES = ("multipolygon", "boundary")

CORNERS_PER_ROW = 1_000


def assemble_relation_areas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble the area relations in ``raw_elements`` into polygons with holes, and compute area and perimeter."""
    return _join_outlines(
        assemble_areas(
            Tables(spark, data_dir)["raw_elements"], output_path(spark, output, "areas")
        )
    )


def assemble_area_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``assemble_relation_areas``, but read ``area_elements``, the extract of woods, lakes and districts."""
    return _join_outlines(
        assemble_areas(
            Tables(spark, data_dir)["area_elements"],
            output_path(spark, output, "areas"),
        )
    )


def assemble_areas(elements: DataFrame, output: str) -> TableStore:
    """Publish the ``areas`` and ``outlines`` tables for multipolygon and boundary relations.

    An area's ``status`` is ``broken`` if it has no valid ring, ``partial`` if some ways are missing, lack nodes or
    do not form a closed ring, and ``complete`` otherwise. ``role_conflicts`` counts rings whose inner or outer role
    contradicts the geometry.

    Outlines are chunked into rows of at most 1,000 vertices (``corners``). Ordered by ``step`` and ``part``, the rows
    of a ``ring`` list each vertex once. ``polygon`` identifies the outer ring: the ring itself, or the enclosing
    ring if ``is_hole`` is true.
    """
    relations = materialize(_get_area_relations(elements))
    ways = materialize(
        salted_join(
            _get_member_ways(relations),
            _get_latest_elements(elements, "way", "node_refs"),
            ["id"],
        )
    )
    nodes = _get_latest_elements(
        elements,
        "node",
        *(as_decimal(col(axis)).alias(axis) for axis in ("lat", "lon")),
    )

    edges = materialize(
        build_ring_edges(
            assign_ways_to_rings(ways), get_located_nodes(nodes, "node_id")
        )
    )
    rings = materialize(nest_rings(materialize(measure_rings(edges)), edges))
    tables = {
        "areas": _summarize_areas(relations, rings),
        "outlines": _build_outlines(edges, rings),
    }
    return TableStore(elements.sparkSession, output).commit(tables)


def _join_outlines(store: TableStore) -> DataFrame:
    """Join areas to their outline rows. A broken area gets a single row with null geometry."""
    areas = store.read("areas")
    outlines = store.read("outlines")
    with_geometry = salted_join(outlines, areas, ["relation_id"])
    return areas.filter("status = 'broken'").unionByName(
        with_geometry, allowMissingColumns=True
    )


def _get_latest_elements(
    elements: DataFrame, kind: str, *columns: Column | str
) -> DataFrame:
    """Return the ``id`` and ``columns`` of the latest version of each element of the given kind."""
    versions = filter_by_kind(elements, kind).filter("id IS NOT NULL")
    ranked = versions.select(
        "id", version_rank(col("version_no")).alias("rank"), "element_pos", *columns
    )
    return last_per_key(ranked, ["id"], ["rank", "element_pos"]).drop(
        "rank", "element_pos"
    )


def _get_area_relations(elements: DataFrame) -> DataFrame:
    tags = (
        expr(f"get(filter(tags, tag -> tag.k = '{key}'), 0).v AS {key}")
        for key in ("type", "name")
    )
    return (
        _get_latest_elements(elements, "relation", "members", *tags)
        .filter(col("type").isin(*AREA_TYPES))
        .selectExpr(
            "id AS relation_id",
            "name",
            "filter(members, member -> member.member_kind = 'way') AS members",
        )
    )


def _get_member_ways(relations: DataFrame) -> DataFrame:
    """Return one row per relation and way ``id``, with the position and role of the way's first occurrence."""
    return (
        relations.select("relation_id", posexplode("members").alias("index", "member"))
        .groupBy("relation_id", col("member.member_ref").alias("id"))
        .agg(
            F.min("index").alias("member_pos"),
            min_by("member.member_role", "index").alias("member_role"),
        )
    )


def _summarize_areas(relations: DataFrame, rings: DataFrame) -> DataFrame:
    totals = rings.groupBy("relation_id").agg(
        expr("count_if(NOT is_hole) AS polygons"),
        expr("count_if(is_hole) AS holes"),
        expr("count_if(is_hole != marked_inner) AS role_conflicts"),
        expr("sum(ways) AS used_ways"),
        expr("sum(if(is_hole, -area_m2, area_m2)) AS area_m2"),
        expr("sum(perimeter_m) AS perimeter_m"),
    )
    count_columns = ["polygons", "holes", "role_conflicts"]
    status = "CASE WHEN polygons = 0 THEN 'broken' WHEN unused_ways > 0 THEN 'partial' ELSE 'complete' END"
    return (
        relations.join(totals, "relation_id", "left")
        .fillna(0, [*count_columns, "used_ways"])
        .withColumn(
            "unused_ways",
            expr(
                "coalesce(array_size(array_distinct(members.member_ref)), 0) - used_ways"
            ),
        )
        .selectExpr(
            "relation_id",
            "name",
            f"{status} AS status",
            *count_columns,
            "unused_ways",
            "area_m2",
            "perimeter_m",
        )
    )


def _build_outlines(edges: DataFrame, rings: DataFrame) -> DataFrame:
    vertex = expr("struct(index, struct(lon_a AS lon, lat_a AS lat) AS corner)")
    parts = edges.groupBy(
        *RING_KEY, "step", expr(f"int(index div {CORNERS_PER_ROW}) AS part")
    )
    vertex_chunks = parts.agg(
        sort_array(collect_list(vertex))["corner"].alias("corners")
    )
    outlines = salted_join(
        vertex_chunks,
        rings.select(*RING_KEY, "polygon", "is_hole"),
        RING_KEY,
        sized_by=edges,
    )
    return outlines.select(
        "relation_id", "polygon", "ring", "is_hole", "step", "part", "corners"
    )
