"""Tests for the spatial operators against brute-force pairwise reference implementations."""

import math
import random
from fractions import Fraction
from itertools import pairwise

from streetmill.operators.density import cluster_by_density
from streetmill.operators.polygons import points_in_rings
from streetmill.operators.proximity import nearest, find_pairs_within_radius
from streetmill.plans.places import place_clusters
from tests.support import (
    assert_same_rows,
    components,
    distance_m,
    located_nodes,
    tag_values,
)

POINTS_SCHEMA = "id bigint, lat double, lon double"


def scatter(rng, count, lat, lon, spread_deg):
    def jitter(centre):
        return centre + rng.uniform(-spread_deg, spread_deg)

    return [
        (max(-90.0, min(90.0, jitter(lat))), (jitter(lon) + 180) % 360 - 180)
        for _ in range(count)
    ]


def random_global_points(seed, count):
    """Generate points near a pole, on the antimeridian, in a dense cluster, at one coordinate, and widely scattered."""
    rng = random.Random(seed)
    areas = [(90, 0, 0.002), (-20, 180, 0.002), (44, 1, 0.0001), (0, 0, 0), (0, 0, 90)]
    coords = [
        coord for area in areas for coord in scatter(rng, count // len(areas), *area)
    ]
    return dict(zip(rng.sample(range(10**6), count), coords))


def table(spark, points):
    return spark.createDataFrame(
        [(id, *coord) for id, coord in points.items()], POINTS_SCHEMA
    )


def dbscan(points, radius_m=50, min_points=5):
    def are_neighbours(coord_a, coord_b):
        return (
            abs(coord_a[0] - coord_b[0]) < 0.001
            and distance_m(coord_a, coord_b) <= radius_m
        )

    neighbours = {
        id: [
            other_id
            for other_id in points
            if are_neighbours(points[id], points[other_id])
        ]
        for id in points
    }
    core_ids = {id for id in points if len(neighbours[id]) >= min_points}
    cluster_by_id = components(
        (id, other_id)
        for id in core_ids
        for other_id in neighbours[id]
        if other_id in core_ids
    )
    for id in points:
        reachable_clusters = [
            cluster_by_id[other_id]
            for other_id in neighbours[id]
            if other_id in core_ids
        ]
        yield id, (
            "core" if id in core_ids else "border" if reachable_clusters else "noise"
        ), min(reachable_clusters, default=None)


def test_radius_join_matches_brute_force_globally(spark):
    left = random_global_points(1, 200)
    right = random_global_points(2, 200)
    expected = [
        (a, b) for a in left for b in right if distance_m(left[a], right[b]) <= 80
    ]
    assert_same_rows(
        find_pairs_within_radius(table(spark, left), table(spark, right), 80).select(
            "id", "other_id"
        ),
        expected,
    )


def test_nearest_searches_multiple_levels_and_breaks_ties_by_id(spark):
    points = random_global_points(3, 150)
    targets = random_global_points(4, 7000)

    def find_nearest_target(coord):
        distances = {
            id: distance_m(coord, target_coord) for id, target_coord in targets.items()
        }
        min_distance = min(distances.values())
        return min(
            (id, distance)
            for id, distance in distances.items()
            if distance <= min_distance + 1e-6
        )

    expected = [(*coord, *find_nearest_target(coord)) for coord in set(points.values())]
    assert_same_rows(nearest(table(spark, points), table(spark, targets)), expected)


def test_place_clusters_match_reference_dbscan(spark, data_dir):
    amenities = tag_values(data_dir, "nodes_tags", "amenity")
    places = {
        id: coord
        for id, coord in located_nodes(data_dir).items()
        if any(amenities.get(id, ()))
    }
    assert_same_rows(place_clusters(spark, data_dir), dbscan(places))


def test_dense_cells_merge_iff_they_have_neighbouring_points(spark):
    rng, coords, lat = random.Random(5), [], 10.0
    # Dense groups about 13 m wide, spaced so that at most their closest points are within the radius.
    for gap_m in range(44, 76, 2):
        lat += gap_m / 111_195
        coords += scatter(rng, 60, lat, 20, 0.00006)
    coords += scatter(rng, 60, 10.004, 20, 0.004) + [(0.0, 0.0)] * 200
    points = dict(zip(rng.sample(range(10**6), len(coords)), coords))
    expected = list(dbscan(points))
    assert 3 < len({cluster_id for *_, cluster_id in expected}) < 16
    assert_same_rows(
        cluster_by_density(table(spark, points), 50, 5, crowd_spots=4), expected
    )


def contains(ring, point):
    y, x = map(Fraction, point)
    crossings = 0
    for a, b in pairwise(ring):
        if min(a[0], b[0]) <= point[0] <= max(a[0], b[0]):
            y1, x1, y2, x2 = map(Fraction, (*a, *b))
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return True
            crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (
                y2 - y1
            )
    return crossings % 2 == 1


def test_points_in_rings_handles_simple_self_intersecting_and_degenerate_rings(spark):
    rng = random.Random(6)
    polar_vertices = [(rng.uniform(1, 4), 2 * math.pi * i / 400) for i in range(400)]
    shapes = {
        "square": [(0, 0), (0, 4), (4, 4), (4, 0)],
        "bow tie": [(0, 0), (6, 6), (6, 0), (0, 6)],
        "flat": [(2, -3), (2, 5), (2, 1)],
        "upright": [(-3, 2), (5, 2), (1, 2)],
        "dot": [(3, 3), (3, 3), (3, 3)],
        "sliver": [(-80, -160), (5, 10), (5.25, 10)],
        "star": [
            (3 + radius * math.sin(angle), 3 + radius * math.cos(angle))
            for radius, angle in polar_vertices
        ],
    }
    rings = {
        name: [tuple(map(float, vertex)) for vertex in [*ring, ring[0]]]
        for name, ring in shapes.items()
    }
    grid = [(lat / 2, lon / 2) for lat in range(-2, 14) for lon in range(-2, 22)]
    points = dict(enumerate([*grid, *scatter(rng, 300, 3, 3, 5), *rings["star"][:20]]))
    edges = [(name, *a, *b) for name, ring in rings.items() for a, b in pairwise(ring)]
    edges_df = spark.createDataFrame(
        edges, "ring string, lat_a double, lon_a double, lat_b double, lon_b double"
    )
    expected = [
        (id, name)
        for id, coord in points.items()
        for name, ring in rings.items()
        if contains(ring, coord)
    ]
    assert_same_rows(
        points_in_rings(table(spark, points), edges_df).select("id", "ring"), expected
    )
