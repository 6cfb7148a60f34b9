"""Partition the stored map into regional tiles with complete ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from streetmill.errors import StreetmillError
from streetmill.functions.geo import grid_index, is_located
from streetmill.model import MAP_TABLES, MapTables, Table
from streetmill.operators.skew import pairing_join, salted_join
from streetmill.operators.ways import get_way_members
from streetmill.sources.files import run_concurrently, exists
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.tables import Tables
from streetmill.sources.versions import latest_version, new_version

TILE_DEGREES = 0.05

_TILE_KEYS = ["tile_y", "tile_x"]


def containing_tile(degrees: float = TILE_DEGREES) -> Column:
    """Return a row's tile as a struct of ``tile_y`` and ``tile_x``, or null if it has no valid coordinates."""
    tile = struct(
        grid_index("lat", degrees).alias("tile_y"),
        grid_index("lon", degrees).alias("tile_x"),
    )
    return when(is_located(), tile)


def assign_elements_to_tiles(
    tables: MapTables, degrees: float = TILE_DEGREES
) -> DataFrame:
    """Assign to each tile the nodes inside it, the ways that reference them, and all nodes of those ways.

    Nodes included only to complete a way are flagged as ``borrowed``.
    """
    nodes = tables["nodes"].select(
        col("id").alias("node_id"), containing_tile(degrees).alias("home")
    )
    members = get_way_members(tables["ways_nodes"], tables["ways"]).drop("member_pos")
    member_tiles = materialize(
        salted_join(members, nodes, ["node_id"], sized_by=tables["ways_nodes"])
    )
    way_tiles = member_tiles.selectExpr("id", "home AS tile").dropna().distinct()
    external_nodes = (
        pairing_join(member_tiles, way_tiles, ["id"])
        .filter("NOT tile <=> home")
        .select("tile", "node_id")
        .distinct()
    )
    return (
        way_tiles.selectExpr("tile.*", "'way' AS kind", "id", "false AS borrowed")
        .union(nodes.dropna().selectExpr("home.*", "'node'", "node_id", "false"))
        .union(external_nodes.selectExpr("tile.*", "'node'", "node_id", "true"))
    )


def write_tiles(
    tables: MapTables, output: str, degrees: float = TILE_DEGREES
) -> DataFrame:
    """Publish the five map tables partitioned into self-contained tiles and return the tile assignments."""
    assignments = materialize(assign_elements_to_tiles(tables, degrees))
    with new_version(assignments.sparkSession, output) as version:

        def write_table(table: Table) -> None:
            tiles = assignments.filter(col("kind") == table.kind).select(
                "id", *_TILE_KEYS
            )
            # Rebalance so that small tiles produce one file and large tiles are split across tasks.
            tiled_rows = salted_join(tables[table.name], tiles, ["id"]).hint(
                "rebalance", *_TILE_KEYS
            )
            tiled_rows.write.partitionBy(*_TILE_KEYS).parquet(
                f"{version.folder}/{table.name}"
            )

        run_concurrently(assignments.sparkSession, write_table, MAP_TABLES)
        schemas = {
            table.name: tables[table.name].schema.jsonValue() for table in MAP_TABLES
        }
        version.notes.update(degrees=degrees, schemas=schemas)
    return assignments


def read_tile(spark: SparkSession, output: str, tile_y: int, tile_x: int) -> MapTables:
    """Read the five map tables for one tile, scanning only its partition directories."""
    version = latest_version(spark, output)
    if version is None:
        raise StreetmillError(f"no tiles have been published under {output}")

    def read_partition(name: str, schema: StructType) -> DataFrame:
        path = f"{version.folder}/{name}/tile_y={tile_y}/tile_x={tile_x}"
        return (
            spark.read.schema(schema).parquet(path)
            if exists(spark, path)
            else spark.createDataFrame([], schema)
        )

    return {
        name: read_partition(name, StructType.fromJson(schema))
        for name, schema in version.notes["schemas"].items()
    }


def split_into_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    degrees: float = TILE_DEGREES,
) -> DataFrame:
    """Split the stored map into tiles (0.05 degrees by default) with complete ways and return the assignments."""
    return write_tiles(
        Tables(spark, data_dir), output_path(spark, output, "tiles"), degrees
    )
