"""Tests comparing as-of joins, segment crossings and subtotals with brute-force and manually computed results."""

import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations

import pytest

from streetmill.operators import crossings
from streetmill.operators.asof import asof_join
from streetmill.operators.crossings import find_segment_crossings
from streetmill.operators.ordering import with_group_index
from streetmill.plans.history import way_neighbours_at_edit
from streetmill.plans.places import place_coverage_report
from streetmill.plans.roads import check_road_crossings
from tests.support import (
    assert_same_rows,
    distance_m,
    max_partition_share,
    write_tables,
)


@pytest.mark.parametrize(("prefer", "large"), [((), False), (("version",), True)])
def test_asof_join_matches_brute_force(spark, request, prefer, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)

    def generate_rows(count):
        keys = [1] * 20 + [None] * 5 + list(range(30))
        times = [None, *range(25)]
        return [
            (rng.choice(keys), rng.choice(times), rng.randrange(40))
            for _ in range(count)
        ]

    def get_state_asof(key, time):
        matches = [
            row
            for row in right_rows
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return max((row[:0:-1] if prefer else row[1:] for row in matches), default=None)

    left_rows = generate_rows(400) * 2
    right_rows = generate_rows(150)
    left_df = spark.createDataFrame(left_rows, "key int, time int, asks int")
    right_df = spark.createDataFrame(right_rows, "key int, time int, version int")
    joined_df = asof_join(left_df, right_df, ["key"], "time", "state", prefer)
    assert_same_rows(joined_df, [(*row, get_state_asof(*row[:2])) for row in left_rows])


def test_asof_join_spreads_skewed_key_across_partitions(lopsided):
    joined_df = asof_join(
        lopsided, lopsided.filter("step % 9000 = 0"), ["key"], "step", "then"
    ).filter("key = -1")
    assert (
        joined_df.filter("then.step = step - step % 9000").count() == 10_000
        and max_partition_share(joined_df) < 0.4
    )


def test_group_index_spreads_skewed_key_across_partitions(lopsided):
    df = with_group_index(lopsided, ["key"], ["step"], "index")
    assert (
        df.filter("key = -1 AND index = step div 3").count() == 10_000
        and max_partition_share(df) < 0.25
    )


def test_neighbour_position_is_resolved_as_of_edit_time(spark, tmp_path):
    def edit(edit_id, id, version, minute, lat, operation="modify"):
        edited_at = (
            None
            if minute is None
            else datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)
        )
        return edit_id, operation, id, lat, 0.0, None, None, version, None, edited_at

    node2_edits = [
        edit(20, 2, 5, 1, 9.0),
        edit(21, 2, 7, 10, 3.0),
        edit(22, 2, 6, 15, 9.0),
        edit(23, 2, 9, None, 9.0),
    ]
    node2_edits.append(edit(24, 2, 8, 30, 4.0, "delete"))
    node1_edits = [
        edit(edit_id, 1, 1, minute, 0.5)
        for edit_id, minute in enumerate([5, 10, 20, 30], 10)
    ] * 2
    data_dir = write_tables(
        tmp_path,
        nodes=[(1, 0.0, 0.0, None, None, 1), (2, 1.0, 0.0, None, None, 5)],
        ways_nodes=[(7, 1, 0), (7, 1, 1), (7, 2, 2), (7, 1, 3), (8, 1, 0)],
        node_edits=node1_edits + node2_edits,
    )
    expected = [
        (10, 2, 1, None, 0.5, 1.0),
        (11, 2, 1, 21, 0.5, 3.0),
        (12, 2, 1, 21, 0.5, 3.0),
    ]
    expected += [
        (20, 1, 2, None, 9.0, 0.0),
        (21, 1, 2, None, 3.0, 0.0),
        (22, 1, 2, None, 9.0, 0.0),
    ]
    rows = [
        (id, 7, *rest, lat, 0.0, distance_m((edit_lat, 0), (lat, 0)))
        for id, *rest, edit_lat, lat in expected
    ]
    null_distance_rows = [
        (13, 7, 2, 1, 24, None, None, None),
        (24, 7, 1, 2, None, 0.0, 0.0, None),
    ]
    assert_same_rows(way_neighbours_at_edit(spark, data_dir), rows + null_distance_rows)


def brute_force_crossings(segments):
    def orient(point, start, end):
        return (end[0] - start[0]) * (point[1] - start[1]) - (end[1] - start[1]) * (
            point[0] - start[0]
        )

    for (way_a, segment_no_a, *a), (way_b, segment_no_b, *b) in combinations(
        sorted(segments), 2
    ):
        if (
            way_a != way_b
            and orient(a[0], *b) * orient(a[1], *b) < 0
            and orient(b[0], *a) * orient(b[1], *a) < 0
        ):
            fraction = Fraction(orient(a[0], *b), orient(a[0], *b) - orient(a[1], *b))
            intersection = (
                float(start + fraction * (end - start)) / 1e7 for start, end in zip(*a)
            )
            yield way_a, segment_no_a, way_b, segment_no_b, *intersection


def segment_table(spark, segments):
    rows = [
        (way, segment_no, a[0] / 1e7, a[1] / 1e7, (b[0] / 1e7, b[1] / 1e7))
        for way, segment_no, a, b in segments
    ]
    point_schema = "lat double, lon double"
    return spark.createDataFrame(
        rows, f"id bigint, segment_no int, {point_schema}, next struct<{point_schema}>"
    )


@pytest.mark.parametrize("cell_segments", [6, 1_000])
def test_segment_crossings_match_brute_force(spark, monkeypatch, cell_segments):
    monkeypatch.setattr(crossings, "CELL_SEGMENTS", cell_segments)
    # This point is a cell corner at every grid level, so many crossings fall exactly on cell boundaries.
    rng = random.Random(0)
    corner = 2**31 - 1_800_000_000

    def sample_point(scale):
        if scale:
            return tuple(corner + scale * rng.randint(-4, 4) for _ in range(2))
        return tuple(
            rng.choice([-bound, bound, 0, rng.randint(-bound, bound)])
            for bound in (9 * 10**8, 18 * 10**8)
        )

    endpoint_scales = [
        (1, 1),
        (16, 16),
        (2_048, 1),
        (30_001, 30_001),
        (1, None),
        (None, None),
    ] * 50
    segments = [
        (rng.randrange(60), i, *map(sample_point, scales))
        for i, scales in enumerate(endpoint_scales)
    ]
    segments += [
        (100 + way, 0, (corner, corner), sample_point(30_001)) for way in range(40)
    ]
    segments += [
        (rng.randrange(60), -i, *rng.choice(segments)[:1:-1]) for i in range(1, 80)
    ]
    assert_same_rows(
        find_segment_crossings(segment_table(spark, segments)),
        brute_force_crossings(segments),
    )


def test_segments_sharing_an_endpoint_are_not_compared_pairwise(spark):
    # Checking every pair would take 45 billion comparisons.
    star_df = spark.range(300_000).selectExpr(
        "id", "0 AS segment_no", "0D AS lat", "0D AS lon", "id / 1e5 AS east"
    )
    star_df = star_df.selectExpr(
        "* EXCEPT (east)", "struct(2D AS lat, east AS lon) AS next"
    )
    crossing_df = segment_table(spark, [(-1, 0, (10**7, -25), (10**7, 475))])
    result_df = find_segment_crossings(star_df.union(crossing_df))
    assert_same_rows(result_df, [(-1, 0, way, 0, 1.0, way / 2e5) for way in range(10)])


def test_identical_segments_are_deduplicated_before_comparison(spark):
    base_df = spark.range(400_000).selectExpr(
        "id div 4 AS id", "int(id % 4) AS segment_no", "double(id % 2) AS lat"
    )
    roads_df = base_df.selectExpr(
        "*",
        "double(segment_no) AS lon",
        "struct(1 - lat AS lat, lon + 1 AS lon) AS next",
    )
    crossing_df = segment_table(spark, [(-1, 0, (5_000_000, 0), (5_000_000, 10**7))])
    result_df = (
        find_segment_crossings(roads_df.union(crossing_df))
        .groupBy("way_a", "segment_b", "lat", "lon")
        .count()
    )
    assert_same_rows(result_df, [(-1, 0, 0.5, 0.5, 100_000)])


def test_road_crossings_exclude_grade_separated_roads_and_geometry_gaps(
    spark, tmp_path
):
    coords = {
        1: (0.0, 0.0),
        2: (0.0, 4.0),
        3: (-1.0, 1.0),
        4: (1.0, 2.0),
        5: (0.0, 3.0),
        6: (95.0, 0.0),
    }
    nodes_by_way = {
        1: [9, 1, 2],
        2: [3, 4],
        3: [3, 4],
        4: [3, 4],
        5: [3, 6, 4],
        6: [4, 5],
        7: [4, 3],
    }
    tags = [(way, "highway", "", "regular") for way in range(1, 7)] + [
        (7, "highway", "path", "old")
    ]
    tags += [
        (3, "bridge", "yes", "regular"),
        (4, "tunnel", "no", "regular"),
        (2, "bridge", "yes", "old"),
    ]
    members = [
        (way, node, 2 * pos)
        for way, nodes in nodes_by_way.items()
        for pos, node in enumerate(nodes)
    ]
    nodes = [(id, *point) for id, point in coords.items()]
    data_dir = write_tables(
        tmp_path, nodes=nodes, ways_tags=tags, ways_nodes=members * 2
    )
    assert_same_rows(
        check_road_crossings(spark, data_dir),
        [(1, 1, 2, 0, 0.0, 1.5), (1, 1, 4, 0, 0.0, 1.5)],
    )


def test_subtotals_are_distinct_from_null_region_and_postcode_groups(spark, tmp_path):
    tags = [(id, "amenity", "cafe", "regular") for id in (1, 2, 3)] + [
        (id, "name", "Eck", "regular") for id in (1, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        nodes=[(1, 0.5, 0.5), (2, 0.5, 0.5), (3, 2.0, 0.5)],
        nodes_tags=[
            *tags,
            (1, "postcode", "01067", "addr"),
            (2, "phone", "1", "regular"),
        ],
        ways_tags=[],
        ways_nodes=[],
        calendar_regions=[(1, 0.0, 2.0, 0.0, 2.0), (2, 0.0, 1.0, 0.0, 1.0)],
    )
    groups = [
        (2, "01067", 1, 0, 0, 0, 1),
        (2, None, 1, 0, 1, 0, 0),
        (None, None, 1, 0, 0, 0, 1),
    ]
    expected = [("amenity", *group[:2], "cafe", *group[2:]) for group in groups]
    expected += [("postcode", *group[:2], None, *group[2:]) for group in groups]
    expected += [
        ("region", 2, None, None, 2, 0, 1, 0, 1),
        ("region", None, None, None, 1, 0, 0, 0, 1),
    ]
    assert_same_rows(
        place_coverage_report(spark, data_dir),
        [*expected, ("total", None, None, None, 3, 0, 1, 0, 1)],
    )
