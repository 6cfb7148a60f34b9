"""Tests for assembling relation areas."""

import math
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from streetmill.operators.rings import stitch_rings
from streetmill.plans.areas import assemble_area_extract, assemble_relation_areas
from tests.support import write_tables

STEP = 0.001
SQUARE_M2 = (6_371_000 * math.radians(STEP)) ** 2


@given(
    st.lists(st.lists(st.integers(0, 6), min_size=2, max_size=6), max_size=4),
    st.randoms(),
)
def test_stitch_rings_builds_closed_rings_from_all_ways_in_closed_walks(walks, rng):
    endpoints = [
        rng.sample(pair, 2) for walk in walks for pair in pairwise([*walk, walk[0]])
    ]
    ways = [(way_id, *pair) for way_id, pair in enumerate([*endpoints, (0, 7), (8, 7)])]
    rings = list(stitch_rings(rng.sample(ways, len(ways))))
    assert sorted(way_id for ring in rings for way_id, _ in ring) == list(
        range(len(endpoints))
    )
    for ring in rings:
        edges = [
            endpoints[way_id][:: -1 if is_reversed else 1]
            for way_id, is_reversed in ring
        ]
        assert all(
            edge[1] == next_edge[0] for edge, next_edge in pairwise([*edges, edges[0]])
        )


def test_relation_areas_handle_holes_islands_and_unclosed_rings(spark, tmp_path):
    ways = {
        "south": ["0 0", "0 9"],
        "west and north": ["0 0", "9 0", "9 9"],
        "east": ["9 9", "0 9"],
        "lake": ["0 0", "1 6", "6 6", "6 1", "0 0"],
        "island": ["3 3", "3 4", "4 4", "4 3", "3 3"],
        "spur": ["9 9", "8 8"],
        "unplaced": ["1 1", "1 2", "gone", "1 1"],
    }
    relations = {
        "park": {
            "east": "outer",
            "lake": "inner",
            "south": "outer",
            "island": "outer",
            "west and north": "outer",
        },
        "mislabelled": {"island": "inner"},
        "frayed": {
            "spur": "outer",
            "south": "",
            "east": "",
            "west and north": None,
            "absent": "inner",
        },
        "open": {"south": "outer", "east": "outer", "unplaced": "outer"},
    }
    elements = [
        {
            "kind": "node",
            "id": f"{y} {x}",
            "lat": f"{y * STEP:.3f}",
            "lon": f"{x * STEP:.3f}",
            "version_no": "2",
        }
        for y in range(10)
        for x in range(10)
    ]
    elements += [
        {"kind": "node", "id": "9 9", "lat": "50", "lon": "50", "version_no": "1"}
    ]
    elements += [
        {"kind": "way", "id": name, "node_refs": refs} for name, refs in ways.items()
    ] * 2
    for name, roles in relations.items():
        members = [("way", way, role) for way, role in roles.items()] * 2 + [
            ("node", "0 0", "label")
        ]
        elements += [
            {
                "kind": "relation",
                "id": name,
                "members": members,
                "tags": [("type", "multipolygon")],
            }
        ]
    elements += [
        {
            "kind": "relation",
            "id": "bus",
            "members": [("way", "lake", "")],
            "tags": [("type", "route")],
        }
    ]
    data_dir = write_tables(
        tmp_path,
        raw_elements=[{"element_pos": pos, **row} for pos, row in enumerate(elements)],
    )

    rows = assemble_relation_areas(spark, data_dir).collect()
    areas = {row.relation_id: row for row in rows}
    assert {name: row[2:7] for name, row in areas.items()} == {
        "park": ("complete", 2, 1, 0, 0),
        "mislabelled": ("complete", 1, 0, 1, 0),
        "frayed": ("partial", 1, 0, 0, 2),
        "open": ("broken", 0, 0, 0, 3),
    }
    assert areas["park"].area_m2 == pytest.approx((81 - 30 + 1) * SQUARE_M2)
    assert areas["frayed"].perimeter_m == pytest.approx(36 * math.sqrt(SQUARE_M2))
    assert areas["open"].area_m2 is None and areas["open"].corners is None
    rings = {
        (row.polygon, row.ring, row.is_hole)
        for row in rows
        if row.relation_id == "park"
    }
    assert rings == {(0, 0, False), (0, 1, True), (3, 3, False)}
    assert areas["mislabelled"].corners == [
        (0.003, 0.003),
        (0.004, 0.003),
        (0.004, 0.004),
        (0.003, 0.004),
    ]


def test_large_ring_is_split_into_bounded_rows_without_losing_vertices(spark, tmp_path):
    angles = [2 * math.pi * i / 200_001 for i in range(200_001)]
    vertices = [
        (round(math.cos(angle), 7), round(math.sin(angle), 7)) for angle in angles
    ]
    elements = [
        (id, "node", str(id), f"{lat:.7f}", f"{lon:.7f}")
        for id, (lon, lat) in enumerate(vertices)
    ]
    elements += [
        {"kind": "way", "id": "1", "node_refs": [*map(str, range(len(vertices))), "0"]},
        {
            "kind": "relation",
            "id": "1",
            "members": [("way", "1", "outer")],
            "tags": [("type", "boundary")],
        },
    ]
    result_df = assemble_area_extract(
        spark, write_tables(tmp_path, area_elements=elements)
    )
    rows = result_df.orderBy("step", "part").toArrow().to_pylist()
    assert [
        tuple(vertex.values()) for row in rows for vertex in row["corners"]
    ] == vertices
    assert {row["status"] for row in rows} == {"complete"} and max(
        len(row["corners"]) for row in rows
    ) == 1_000
