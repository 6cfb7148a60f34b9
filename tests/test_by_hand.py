"""Query tests on small synthetic maps with manually computed expected results."""

import json
import math
from pathlib import Path

import pytest

from streetmill.catalog import discover_queries
from streetmill.operators import proximity
from streetmill.sources.store import TableStore
from streetmill.sources.versions import latest_version
from tests.support import assert_same_rows, write_tables

QUERIES = discover_queries()
DEGREE_M = 6_371_000 * math.pi / 180


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, write_tables(tmp_path / "in", **tables), *args
    )


def tags(id, namespace="regular", **values):
    return [(id, key, value, namespace) for key, value in values.items()]


def members(id, *node_ids):
    return [(id, node_id, position) for position, node_id in enumerate(node_ids)]


def test_address_distance_is_measured_to_road_segments_not_nodes(answer):
    streets = {
        11: "Lange Straße",
        12: "Lange Str.",
        13: "Lange Straße",
        14: "Kurze Straße",
    }
    addresses = [
        (11, 50.015, 8.0001),
        (12, 50.031, 8.0),
        (13, 49.9, 8.0),
        (14, 50.0, 8.0),
    ]
    result_df = answer(
        "check_address_streets",
        nodes=[(1, 50.0, 8.0), (2, 50.03, 8.0), *addresses],
        nodes_tags=[
            row
            for id, street in streets.items()
            for row in tags(id, "addr", street=street)
        ],
        ways_tags=tags(5, highway="primary", name="Lange Straße"),
        ways_nodes=members(5, 1, 2),
    )
    assert_same_rows(
        result_df.selectExpr("id", "status", "round(distance_m)"),
        [
            (11, "ok", 7.0),
            (12, "spelling", 111.0),
            (13, "far", 11_119.0),
            (14, "unknown", None),
        ],
    )


def test_check_coordinates(answer):
    coords = [
        (49.5, 8.5),
        (49.51, 8.51),
        (None, 8.5),
        (0.0, 0.0),
        (8.5, 49.5),
        (49.5, 368.5),
        (95.0, 8.5),
    ]
    result_df = answer(
        "check_coordinates",
        nodes=[(id, *pos, None, None, None, 7) for id, pos in enumerate(coords)],
    )
    assert_same_rows(
        result_df.drop("lat", "lon"),
        [
            (2, "missing", None, None),
            (3, "at_origin", None, None),
            (4, "swapped", 49.5, 8.5),
            (5, "out_of_range", 49.5, 8.5),
            (6, "out_of_range", None, None),
        ],
    )


def test_check_unused_nodes(answer):
    nodes = [{"id": id, "changeset": 7 if id < 5 else 8} for id in range(1, 6)]
    result_df = answer(
        "check_unused_nodes",
        nodes=nodes,
        nodes_tags=tags(1, a="b"),
        ways_nodes=members(9, 2, 5),
    )
    assert_same_rows(result_df, [(7, 4, 2, 3)])


def test_stream_live_report(answer):
    edits = [
        {"edit_id": 1, "edit_op": "delete", "id": 1, "version_no": 2},
        {
            "edit_id": 2,
            "edit_op": "create",
            "id": 3,
            "version_no": 1,
            "tags": [("amenity", "pub")],
        },
    ]
    tables = {
        "nodes": [(1,), (2,)],
        "nodes_tags": tags(1, amenity="cafe") + tags(2, amenity="pub"),
    }
    report_df = answer(
        "stream_live_report",
        **tables,
        ways=[],
        ways_tags=[],
        node_edits=edits,
        name_fixes=[],
    )
    counts_df = report_df.filter("section IN ('node_count', 'top_amenities')").select(
        "label", "num"
    )
    assert_same_rows(counts_df, [(None, 2), ("pub", 2)])


def test_shape_elements(answer):
    raw_tags = [
        ("addr:street:name", "A"),
        ("url", "a.b"),
        ("name", "Old"),
        ("fax", "0621/123456"),
        (None, "x"),
    ]
    elements = [
        {"kind": kind, "lat": "1", "tags": raw_tags, "node_refs": ["7", "7"]}
        for kind in ("way", "relation")
    ]
    df = answer("shape_elements", raw_elements=elements, name_fixes=[("Old", "New")])
    cleaned = [
        ("street:name", "A", "addr"),
        ("name", "New", "regular"),
        ("fax", "(+49) 621 123456", "regular"),
    ]
    assert_same_rows(
        df.select("kind", "lat", "tags", "way_nodes"),
        [("way", None, cleaned, [("7", 0), ("7", 1)])],
    )


def test_validation_and_primary_keys(answer):
    metadata = ("u", "3", "1", "4", "t")
    elements = [
        (1, "node", "7", "1.5", "east", *metadata),
        (2, "way", "7", None, None, *metadata, [("a", None)], ["1", "1.0"]),
        (3, "node", "007", "1", "2", *metadata),
        (4, "way", None, None, None, *metadata),
    ]
    assert_same_rows(
        answer("validate_elements", raw_elements=elements).drop("kind", "id"),
        [
            (1, "lon", -1, "not_decimal", "east"),
            (2, "ref", 1, "not_integer", "1.0"),
            (2, "v", 0, "missing", None),
            (4, "id", -1, "missing", None),
        ],
    )
    violations = [("node", 7, "repeated", 2, 1, 3), ("way", None, "unusable", 1, 4, 4)]
    assert_same_rows(answer("check_primary_keys", raw_elements=elements), violations)


def test_foreign_keys_search_and_top_keys(answer):
    accessible_tags = tags(1, amenity="cafe") + tags(1, "toilets", wheelchair="yes")
    other_tags = tags(2, amenity="cafe", wheelchair="Yes") + tags(
        None, wheelchair="yes"
    )
    tables = {
        "nodes": [(1,)],
        "ways": [(2,)],
        "nodes_tags": accessible_tags + other_tags,
        "ways_tags": tags(1, a="b"),
    }
    assert_same_rows(
        answer("check_foreign_keys", **tables, ways_nodes=members(2, 1, 9)),
        [
            ("nodes_tags", "id", 2, 2),
            ("ways_tags", "id", 1, 1),
            ("ways_nodes", "node_id", 9, 1),
        ],
    )
    assert_same_rows(
        answer("search_tags").select("id", "tag_key", "tag_value", "tag_type"),
        accessible_tags,
    )
    assert answer("top_keys").collect() == [("wheelchair", 3), ("amenity", 2)]


def test_same_name_places_of_different_kinds_are_not_duplicate_candidates(
    answer, monkeypatch
):
    candidates, real_join = [], proximity.pairing_join
    monkeypatch.setattr(
        proximity,
        "pairing_join",
        lambda *args: candidates.append(real_join(*args)) or candidates[-1],
    )
    rows = [
        row
        for id in range(10_000)
        for row in tags(id, name="Same", amenity=f"kind {id}")
    ]
    assert (
        answer(
            "duplicate_places",
            nodes=[(id, 50.0, 8.0) for id in range(10_000)],
            nodes_tags=rows,
        ).collect()
        == []
    )
    assert candidates[0].filter("id != other_id").isEmpty()


def test_repair_rejects_invalid_rows_and_is_idempotent(spark, answer, tmp_path):
    output_dir = str(tmp_path / "repaired")
    result_df = answer(
        "repair_stored_tables",
        output_dir,
        nodes=[(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 91.0, 0.0)],
        nodes_tags=tags(1, a=None) * 3 + tags(3, a="b") * 2 + tags(None, a="b"),
        ways=[(id,) for id in range(1, 5)],
        ways_tags=tags(9, a="b"),
        ways_nodes=[
            (1, 2, 4),
            (1, 1, 9),
            (1, 1, 9),
            *members(2, 1) * 2,
            (3, 1, 1),
            (3, 2, 1),
            *members(4, 1, 3),
        ],
    )
    expected = {
        "nodes": [(1, "kept", 1), (2, "kept", 1), (3, "unlocated", 1)],
        "nodes_tags": [
            (1, "kept", 1),
            (1, "repeat", 2),
            (3, "parent_removed", 2),
            (None, "orphan", 1),
        ],
        "ways": [
            (1, "kept", 1),
            (2, "too_short", 1),
            (3, "unordered", 1),
            (4, "incomplete", 1),
        ],
        "ways_tags": [(9, "orphan", 1)],
        "ways_nodes": [
            (1, "kept", 2),
            (1, "repeat", 1),
            *((id, "parent_removed", 2) for id in (2, 3, 4)),
        ],
    }
    assert_same_rows(
        result_df, [(name, *row) for name, rows in expected.items() for row in rows]
    )
    assert_same_rows(TableStore(spark, output_dir).read("ways_nodes"), members(1, 2, 1))
    assert_same_rows(
        QUERIES["repair_stored_tables"](spark, output_dir),
        result_df.filter("outcome = 'kept'"),
    )


def test_geojson_export_is_valid_json_with_counterclockwise_polygons(
    spark, answer, tmp_path
):
    answer(
        "export_geojson",
        str(tmp_path / "out"),
        nodes=[(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 1e-7), (4, None, None)],
        nodes_tags=tags(1, "addr", street='b"\n')
        + tags(1, **{"addr:street": "a"})
        + tags(4, a="b"),
        ways=[(1,), (2,), (3,)],
        ways_tags=tags(2, barrier="wall"),
        ways_nodes=members(1, 1, 2, 3, 1) + members(2, 1, 2, 3, 1) + members(3, 1, 4),
    )
    export = latest_version(spark, str(tmp_path / "out"))
    lines = [
        line
        for part in Path(export.folder).glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    clockwise = [[0, 0], [0, 1], [1e-7, 0], [0, 0]]
    assert {
        f["id"]: (f["type"], *f["geometry"].values(), f["properties"])
        for f in map(json.loads, lines)
    } == {
        "node/1": ("Feature", "Point", [0, 0], {"addr:street": 'a;b"\n'}),
        "way/1": ("Feature", "Polygon", [clockwise[::-1]], {}),
        "way/2": ("Feature", "LineString", clockwise, {"barrier": "wall"}),
    }
    assert export.notes == {"unusable_nodes": 1, "unusable_ways": 1}


def test_routing_graph_splits_roads_at_junctions_and_respects_oneway(
    spark, answer, tmp_path
):
    edges_df = answer(
        "build_routing_graph",
        str(tmp_path / "out"),
        nodes=[(id, 0.0, float(id)) for id in range(1, 5)],
        ways=[(1,), (2,), (3,)],
        ways_tags=tags(1, highway="a", maxspeed="30 mph", oneway="-1")
        + tags(2, highway="b")
        + tags(3, highway="c"),
        ways_nodes=members(1, 1, 2, 3, 4) + members(2, 3, 9) + members(3, 2),
    )
    assert_same_rows(
        edges_df,
        [
            (1, 0, False, 3, 1, 2 * DEGREE_M, "a", 48),
            (1, 1, False, 4, 3, DEGREE_M, "a", 48),
            (2, 0, True, 3, 9, None, "b", None),
            (2, 0, False, 9, 3, None, "b", None),
        ],
    )
    vertices_df = TableStore(spark, str(tmp_path / "out")).read("vertices")
    assert_same_rows(
        vertices_df, [(1, 0.0, 1.0), (3, 0.0, 3.0), (4, 0.0, 4.0), (9, None, None)]
    )
