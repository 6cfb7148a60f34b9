"""Primary-key-style lookups of complete elements by id, without a full scan of the map.

The index stores three narrow tables per element kind, all sorted by id: attributes, tags, and links (a way's members,
or the ways that reference a node). A lookup takes three small reads per id, and following links needs no other data.
An optional spatial index of the nodes, sorted by position, maps bounding boxes to ids.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from streetmill.errors import StreetmillError
from streetmill.functions.cleaning import build_raw_key
from streetmill.model import NODES, STORED_KINDS, MapTables
from streetmill.operators.sizing import filter_by_keys
from streetmill.operators.skew import salted_join
from streetmill.sources.files import run_concurrently
from streetmill.sources.lookup import Lookup, LookupKeys
from streetmill.sources.positions import build_spatial_index_rows, nodes_in_boxes
from streetmill.sources.scratch import materialize, materialize_with_count, output_path
from streetmill.sources.tables import Tables
from streetmill.sources.versions import latest_version, new_version

# Either a DataFrame with an ``id`` column or an iterable of ids.
Ids = DataFrame | Iterable[int]

_POSITIONS_TABLE = "positions"
_INDEX_TABLES_BY_KIND = {
    kind: [f"{kind}_{part}" for part in ("attributes", "tags", "links")]
    for kind in STORED_KINDS
}
_ATTRIBUTE_TYPES = {
    name: type_
    for name, type_ in (NODES.columns | {"version_no": "string"}).items()
    if name != "id"
}


def write_index(
    tables: MapTables, output: str, *, positions: bool = False
) -> ElementIndex:
    """Publish an id index of the five tables, replacing any previous one. ``positions`` adds a spatial node index."""
    spark = tables["nodes"].sparkSession
    index_tables = {
        name: df
        for kind, names in _INDEX_TABLES_BY_KIND.items()
        for name, df in zip(names, _build_index_tables(tables, kind))
    }
    if positions:
        index_tables[_POSITIONS_TABLE] = build_spatial_index_rows(tables["nodes"])
    with new_version(spark, output) as version:
        run_concurrently(
            spark,
            lambda name: Lookup.write(index_tables[name], version, name),
            index_tables,
        )
        version.notes["repeating"] = [
            kind for kind in STORED_KINDS if _has_duplicate_ids(tables[f"{kind}s"])
        ]
    return ElementIndex(spark, output)


class ElementIndex:
    """Reader for the latest index published by ``write_index`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        version = latest_version(spark, root)
        if not version or not set(version.notes.get("lookups", ())) >= set().union(
            *_INDEX_TABLES_BY_KIND.values()
        ):
            raise StreetmillError(
                f"no index has been published under {root}, or only one in an older layout"
            )
        self._spark = spark
        self._lookups = {
            name: Lookup.of(spark, version, name) for name in version.notes["lookups"]
        }
        self._repeating = version.notes["repeating"]

    def fetch(
        self, node_ids: Ids = (), way_ids: Ids = (), *, with_their_ways: bool = False
    ) -> DataFrame:
        """Return one row per requested ``kind`` and ``id``, optionally including ways that reference the nodes.

        A ``found`` element has its stored attributes, its ``tags`` sorted by key and value, and its ordered
        ``node_ids``, including duplicates; these are null for missing elements. ``way_ids`` lists the distinct ways
        that reference a node, even if the node is missing. Null and duplicate input ids are ignored.
        """
        nodes = self._elements(
            "node", *materialize_with_count(self._as_table(node_ids).distinct())
        )
        way_ids = self._as_table(way_ids)
        if with_their_ways:
            nodes = materialize(nodes)
            way_ids = way_ids.union(nodes.select(explode("way_ids")))
        return nodes.union(
            self._elements("way", *materialize_with_count(way_ids.distinct()))
        )

    def fetch_areas(self, boxes: DataFrame) -> DataFrame:
        """Return the elements needed to render or edit each ``area_id``, in the ``fetch`` schema plus a ``reason``.

        The reason is ``inside`` for a node in one of the area's bounding boxes (see ``positions.nodes_in_boxes``),
        ``uses_node`` for a way that references such a node, and ``completes_way`` for that way's other nodes.
        Areas may overlap.
        """
        if _POSITIONS_TABLE not in self._lookups:
            raise StreetmillError("this index was written without positions")
        inside_nodes, inside_count = materialize_with_count(
            nodes_in_boxes(self._lookups[_POSITIONS_TABLE], boxes)
        )
        node_links = salted_join(
            inside_nodes,
            self._lookups["node_links"].rows_to_join(
                LookupKeys(inside_nodes, inside_count)
            ),
            ["id"],
        )
        way_requests = node_links.groupBy("area_id", col("way_id").alias("id")).agg(
            count("area_id").alias("members_inside")
        )
        ways = materialize(self._elements("way", *materialize_with_count(way_requests)))
        # Most ways are fully contained in their area; only those crossing its boundary can add nodes.
        crossing_ways = ways.filter(size("node_ids") > col("members_inside"))
        members, member_count = materialize_with_count(
            crossing_ways.selectExpr("area_id", "explode(node_ids) AS id").distinct()
        )
        outside_nodes = materialize(
            members.join(
                filter_by_keys(inside_nodes, members, member_count),
                members.columns,
                "left_anti",
            )
        )
        # Carry only node ids up to this point, so full node rows are shuffled once and never materialized.
        node_requests = _with_reason(inside_nodes, "inside").union(
            _with_reason(outside_nodes, "completes_way")
        )
        return self._elements("node", node_requests, inside_count).union(
            _with_reason(ways.drop("members_inside"), "uses_node")
        )

    def _as_table(self, ids: Ids) -> DataFrame:
        if not isinstance(ids, DataFrame):
            ids = self._spark.createDataFrame(
                pa.table({"id": pa.array(list(ids), pa.int64())})
            )
        return ids.select(col("id").cast("bigint")).dropna()

    def _elements(
        self, kind: str, requests: DataFrame, estimated_count: int
    ) -> DataFrame:
        """Join each request with a non-null ``id`` to its complete element, preserving the other request columns.

        ``requests`` should be materialized and have approximately ``estimated_count`` rows.
        """
        requests = requests.filter("id IS NOT NULL")
        lookup_keys = LookupKeys(requests, estimated_count)
        attributes, tags, links = (
            self._lookups[name] for name in _INDEX_TABLES_BY_KIND[kind]
        )
        elements = attributes.rows_to_join(lookup_keys).select(
            "id", struct(*_ATTRIBUTE_TYPES).alias("element")
        )
        if kind in self._repeating:
            elements = elements.groupBy("id").agg(F.max("element").alias("element"))
        if kind == "way":
            links_agg = sort_array(collect_list(struct("member_pos", "node_id")))[
                "node_id"
            ]
        else:
            links_agg = sort_array(collect_set("way_id"))
        lookup_dfs = [
            links.rows_for(lookup_keys).groupBy("id").agg(links_agg.alias("links")),
            tags.rows_for(lookup_keys)
            .groupBy("id")
            .agg(sort_array(collect_list(struct("k", "v"))).alias("tags")),
            elements,
        ]
        joined = requests
        for lookup_df in lookup_dfs:
            joined = salted_join(joined, lookup_df, ["id"], "left", sized_by=requests)
        found = col("element").isNotNull()
        empty_ids = array().cast("array<bigint>")
        linked_ids = coalesce("links", empty_ids)
        return joined.select(
            *requests.drop("id").columns,
            lit(kind).alias("kind"),
            "id",
            found.alias("found"),
            "element.*",
            when(found, coalesce("tags", array())).alias("tags"),
            when(found, linked_ids if kind == "way" else empty_ids).alias("node_ids"),
            (linked_ids if kind == "node" else empty_ids).alias("way_ids"),
        )


def _with_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.select(
        "area_id", lit(reason).alias("reason"), *df.drop("area_id").columns
    )


def _has_duplicate_ids(elements: DataFrame) -> bool:
    """Return whether any ``id`` is duplicated. Packs adjacent ids into 64-bit bitmaps to reduce shuffle size."""
    id_buckets = elements.selectExpr("bigint(id) AS id").groupBy(shiftright("id", 6))
    has_duplicates = expr(
        "count(id) > bit_count(bit_or(shiftleft(1L, int(id & 63)))) AS repeats"
    )
    return id_buckets.agg(has_duplicates).filter("repeats").count() > 0


def _build_index_tables(tables: MapTables, kind: str) -> list[DataFrame]:
    """Build the attributes, tags and links tables for one element kind, each keyed by element ``id``."""
    elements = tables[f"{kind}s"]
    members = tables["ways_nodes"]
    attribute_columns = (
        (col(name) if name in elements.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _ATTRIBUTE_TYPES.items()
    )
    tags = tables[f"{kind}s_tags"].dropna(subset=["tag_key", "tag_value"])
    link_exprs = (
        ("id", "member_pos", "node_id")
        if kind == "way"
        else ("node_id AS id", "id AS way_id")
    )
    return [
        elements.select("id", *attribute_columns),
        tags.select(
            "id",
            build_raw_key(col("tag_type"), col("tag_key")).alias("k"),
            col("tag_value").alias("v"),
        ),
        members.selectExpr(*link_exprs),
    ]


def fetch_elements_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the stored map, then fetch all nodes in the edit feed and the ways that reference them."""
    tables = Tables(spark, data_dir)
    index = write_index(tables, output_path(spark, output, "index"))
    return index.fetch(tables["node_edits"], with_their_ways=True)


def fetch_map_areas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the stored map by id and position, then fetch each calendar region with complete ways."""
    tables = Tables(spark, data_dir)
    index = write_index(tables, output_path(spark, output, "index"), positions=True)
    return index.fetch_areas(
        tables["calendar_regions"].withColumnRenamed("region_id", "area_id")
    )
