"""Tests for spatial lookups: index range scans, bounding box queries and area fetches with complete ways."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streetmill.cli import main
from streetmill.functions.geo import interleave_bits
from streetmill.jobs.fetch import write_index
from streetmill.operators import sizing
from streetmill.sources import lookup
from streetmill.sources.lookup import Lookup
from streetmill.sources.positions import build_spatial_index_rows, nodes_in_boxes
from streetmill.sources.scratch import scratch_folder, scratch_scope
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables
from tests.support import assert_same_rows, settings, write_rows, write_tables
from tests.test_layouts import bytes_read

BOXES_SCHEMA = (
    "area_id bigint, min_lat double, max_lat double, min_lon double, max_lon double"
)


def stored(spark, path, schema, rows):
    write_rows(path, schema, rows)
    return spark.read.parquet(str(path))


def test_nested_and_overlapping_ranges_return_no_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "GROUP_ROWS", 10)
    index = Lookup.open(str(tmp_path / "index"), spark.range(-500, 500))
    ranges = [
        (-20, 30),
        (-5, 0),
        (10, 12),
        (25, 40),
        (40, 41),
        (300, 300),
        (90, 80),
        (None, 70),
    ]
    result = index.rows_around(
        stored(spark, tmp_path / "ranges", "first bigint, last bigint", ranges)
    )
    assert sorted(row.id for row in result.collect()) == [*range(-20, 42), 300]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_nodes_in_boxes_matches_brute_force(
    spark, tmp_path, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)

    def jitter(centre):
        return centre + rng.randint(-4, 4) * rng.choice([1e-7, 0.25, 11.0])

    points = [(jitter(45), jitter(0)) for _ in range(300)] + [(0.0, 0.0)] * 150
    points += [(90.0, 180.0), (-90.0, -180.0), (1.0, 179.9), (1.0, -179.9)]
    invalid_points = [(None, 1.0), (91.0, 0.0), (0.0, -180.5), (math.nan, 0.0)]
    boxes = [
        (i % 30, *sorted([jitter(45), jitter(45)]), *sorted([jitter(0), jitter(0)]))
        for i in range(40)
    ]
    boxes += [
        (-1, -math.inf, math.inf, -999.0, 999.0),
        (-2, 0.0, 2.0, 179.0, 181.0),
        (-2, 0.0, 2.0, -180.0, -179.0),
    ]
    boxes += [
        (-3, 0.0, 1e-9, 0.0, 1e-9),
        (-4, 50.0, 40.0, -9.0, 9.0),
        (-5, 0.0, math.nan, -9.0, 9.0),
        boxes[0],
    ]
    nodes = [(id, *point) for id, point in enumerate(points + invalid_points)]
    index_df = build_spatial_index_rows(
        stored(spark, tmp_path / "nodes", "id bigint, lat double, lon double", nodes)
    )
    boxes_df = stored(
        spark, tmp_path / "boxes", BOXES_SCHEMA, [*boxes, (-6, None, 90.0, -9.0, 9.0)]
    )
    expected = {
        (area_id, id)
        for area_id, south, north, west, east in boxes
        for id, (lat, lon) in enumerate(points)
        if south <= lat < north and west <= lon < east
    }
    assert_same_rows(
        nodes_in_boxes(Lookup.open(str(tmp_path / "index"), index_df), boxes_df),
        expected,
    )


def test_small_boxes_scan_small_fraction_of_index(spark, tmp_path):
    nodes = spark.range(2_000_000).selectExpr(
        "id", "40 + 10 * rand(1) AS lat", "10 * rand(99) - 5 AS lon"
    )
    index = Lookup.open(str(tmp_path / "index"), build_spatial_index_rows(nodes))
    boxes = stored(
        spark,
        tmp_path / "boxes",
        BOXES_SCHEMA,
        [(1, 43.9, 44.1, -4.1, -3.9), (2, 49.0, 49.2, 3.0, 3.2)],
    )
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": False}):
        bytes_before = bytes_read(spark)
        assert 1_400 < nodes_in_boxes(index, boxes).count() < 1_800
    stored_bytes = sum(
        file.stat().st_size for file in Path(index.folder).glob("rows/*.parquet")
    )
    assert 0 < bytes_read(spark) - bytes_before < 0.02 * stored_bytes


def test_area_fetch_completes_ways_non_recursively(spark, tmp_path, capsys):
    source = write_tables(
        tmp_path,
        nodes=[(1, 1.0, -1.0), (2, 2.0, -1.0), (3, 5.0, 5.0), (4, 1.5, -0.5)],
        nodes_tags=[],
        ways=[(7,), (8,)],
        ways_tags=[],
        ways_nodes=[
            (7, 1, 0),
            (7, 2, 1),
            (7, 99, 2),
            (7, 4, 3),
            (8, 2, 0),
            (8, 3, 1),
            (9, 4, 0),
            (9, 3, 1),
        ],
    )
    index_dir = str(tmp_path / "index")
    output_dir = str(tmp_path / "area")
    fetch_args = ["area", index_dir, "--box", "1", "2", "-1", "0", "--save", output_dir]
    assert main(["index", source, index_dir]) == 0 and main(fetch_args) == 1
    assert "without positions" in capsys.readouterr().err
    assert (
        main(["index", source, index_dir, "--positions"]) == 0 and main(fetch_args) == 0
    )
    expected = [
        ("node", 1, "inside", True),
        ("node", 4, "inside", True),
        ("way", 7, "uses_node", True),
    ]
    expected += [("way", 9, "uses_node", False), ("node", 2, "completes_way", True)]
    expected += [("node", 99, "completes_way", False)]
    assert_same_rows(
        TableStore(spark, output_dir)
        .read("elements")
        .select("kind", "id", "reason", "found"),
        expected,
    )


def test_z_order_codes_are_computed_without_string_conversion(spark, tmp_path, capsys):
    rng = random.Random(0)
    cells = [
        (0, 0),
        (2**31 - 1, 2**31 - 1),
        *((rng.getrandbits(31), rng.getrandbits(31)) for _ in range(500)),
    ]
    codes = stored(
        spark, tmp_path / "cells", "y bigint, x bigint", [*cells, (None, 1)]
    ).select(interleave_bits("y", "x"))
    expected = [
        (sum((2 * (y >> bit & 1) + (x >> bit & 1)) << 2 * bit for bit in range(31)),)
        for y, x in cells
    ]
    assert_same_rows(codes, [*expected, (None,)])
    codes.explain()
    assert "conv(" not in capsys.readouterr().out


def test_dense_ids_are_read_in_one_scan(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(lookup, "GROUP_ROWS", 50)
    monkeypatch.setattr(lookup, "MAX_SPANS", 1_000)
    index = Lookup.open(str(tmp_path), spark.range(100_000))
    ids = spark.range(0, 100_000, 2)
    result = index.rows_for(ids)
    result.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_same_rows(result, ids)


@pytest.mark.parametrize(
    ("broadcast_rows", "repeats"), [(0, []), (0, [(1, 1.0, 1.0, "a")]), (10_000, [])]
)
def test_overlapping_areas_return_full_nodes_without_materializing_them(
    spark, tmp_path, monkeypatch, broadcast_rows, repeats
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", broadcast_rows)
    source = write_tables(
        tmp_path,
        nodes=[
            (1, 1.0, 1.0, "b"),
            (2, 1.5, 1.0),
            (3, 9.0, 9.0),
            (4, 3.0, 1.0),
            (None, 1.0, 1.0),
            *repeats,
        ],
        nodes_tags=[(4, "name", "x", "regular"), (3, "name", "y", "regular")],
        ways=[(7,), (8,)],
        ways_tags=[],
        ways_nodes=[
            (7, 1, 0),
            (7, 2, 1),
            (7, 1, 2),
            (8, 1, 0),
            (8, 4, 1),
            (8, 1, 2),
            (8, None, 3),
            (None, 2, 0),
        ],
    )
    index = write_index(Tables(spark, source), str(tmp_path / "index"), positions=True)
    boxes = stored(
        spark,
        tmp_path / "boxes",
        BOXES_SCHEMA,
        [(1, 0.0, 2.0, 0.0, 2.0), *[(2, 0.0, 4.0, 0.0, 2.0)] * 2],
    )
    shared = [("inside", 1, "b", [], [], [7, 8]), ("inside", 2, None, [], [], [7])]
    shared += [
        ("uses_node", 7, None, [], [1, 2, 1], []),
        ("uses_node", 8, None, [], [1, 4, 1, None], []),
    ]
    node4 = (4, None, [("name", "x")], [], [8])
    expected = [(id, *row) for id in (1, 2) for row in shared] + [
        (1, "completes_way", *node4),
        (2, "inside", *node4),
    ]
    with scratch_scope(spark):
        result = index.fetch_areas(boxes).select(
            "area_id", "reason", "id", "user_name", "tags", "node_ids", "way_ids"
        )
        assert_same_rows(result, expected)
        scratch_tables = [
            pq.read_table(file)
            for file in Path(scratch_folder(spark)).glob("*/*.parquet")
        ]
    assert {
        row.get("kind") for table in scratch_tables for row in table.to_pylist()
    } == {None, "way"}
