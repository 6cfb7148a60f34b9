import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetmill.errors import StreetmillError
from streetmill.llm import clustering, queries
from streetmill.llm.clustering import ClusteringResult, cluster_vectors
from streetmill.llm.walsh import nearest_centroids, walsh_transform
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows, read_table, write_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
# Values below and above the limits for exact summation in float64 and int64.
MAGNITUDES = [1, 100, 2**18, 2**21, 2**24, 2**27, 2**50]


def nearest(point, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(vectors, k=8, scale=1024, iterations=10):
    points = {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    ids_by_hash = sorted(
        points, key=lambda vec_id: hashlib.sha256(f"3:{vec_id}".encode()).hexdigest()
    )
    centroids = [points[vec_id] for vec_id in ids_by_hash[:k]]
    for _ in range(iterations):
        assignments = [nearest(point, centroids)[0] for point in points.values()]
        for cluster_id in set(assignments):
            cluster_points = [
                point
                for point, assigned_id in zip(points.values(), assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(cluster_points) for column in zip(*cluster_points)
            ]
    members = [(vec_id, *nearest(point, centroids)) for vec_id, point in points.items()]
    distances_by_cluster = [
        [distance for _, assigned_id, distance in members if assigned_id == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    return members, [
        (cluster_id, centroids[cluster_id], len(distances), sum(distances))
        for cluster_id, distances in enumerate(distances_by_cluster)
    ]


@pytest.mark.parametrize("width", [1, 2, 8, 64])
def test_walsh_transform_is_sequency_ordered_and_invertible(width):
    basis = walsh_transform(np.eye(width, dtype=np.int64))
    assert np.count_nonzero(np.diff(basis, axis=0), axis=0).tolist() == list(
        range(width)
    )
    assert np.array_equal(walsh_transform(basis), width * np.eye(width))


@settings(deadline=None)
@given(
    st.sampled_from([1, 4, 16, 64]),
    st.sampled_from(MAGNITUDES),
    st.integers(1, 9),
    st.integers(0),
)
def test_nearest_centroids_is_exact_with_ties_and_large_values(
    width, magnitude, k, seed
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-magnitude, magnitude + 1, (20, width))
    centroids = points[rng.integers(0, 6, k)]
    result = zip(
        *(
            array.tolist()
            for array in nearest_centroids(
                walsh_transform(points), walsh_transform(centroids)
            )
        )
    )
    assert list(result) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


@pytest.mark.parametrize("reach", MAGNITUDES[1:])
def test_nearest_centroids_is_exact_when_most_centroids_are_pruned_early(reach):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-reach, reach, (40, 64))[[*range(40), 3]]
    points = centroids + rng.integers(-3, 4, centroids.shape)
    result = zip(
        *(
            array.tolist()
            for array in nearest_centroids(
                walsh_transform(points), walsh_transform(centroids)
            )
        )
    )
    assert list(result) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_handles_mixed_integer_widths_in_one_batch(spark):
    boundary_values = [
        127,
        128,
        -128,
        -129,
        32_767,
        32_768,
        1,
        2,
        -(2**31),
        2**31,
        5,
        2**31 + 9,
    ]
    vectors = {vec_id: [float(value)] for vec_id, value in enumerate(boundary_values)}
    result = cluster_vectors(
        table(spark, VECTORS_SCHEMA, vectors.items()), 3, dimension=1, scale=1
    )
    assert_same_rows(result.members, reference_kmeans(vectors, 3, scale=1)[0])
    packed = pa.concat_arrays(
        [
            clustering._pack_coefficients(np.array([[value, 0]]))
            for value in boundary_values
        ]
    )
    assert {len(row) for row in packed.to_pylist()} == {2, 4, 8, 16}
    assert clustering._unpack_coefficients(packed[1:], 2).tolist() == [
        [value, 0] for value in boundary_values[1:]
    ]


def test_total_inertia_is_null_on_null_cluster_inertia_or_overflow(spark):
    def total_inertia(*cluster_inertias):
        return ClusteringResult(
            None,
            table(spark, "inertia bigint", [(value,) for value in cluster_inertias]),
        ).inertia()

    assert [
        total_inertia(3, 4),
        total_inertia(),
        total_inertia(3, None),
        total_inertia(2**62, 2**62),
    ] == [7, 0, None, None]


def test_handles_invalid_rows_ties_and_empty_clusters(spark):
    rng = random.Random(0)
    valid_vectors = {
        vec_id: [rng.choice([-1.5, -0.0, 0.3]) for _ in range(3)]
        for vec_id in range(-5, 15)
    }
    valid_vectors |= {vec_id: [7.0, 7.0, 7.0] for vec_id in range(15, 90)}
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 100),
        (3, valid_vectors[3]),
        (4, None),
        (None, [1.0, 1.0, 1.0]),
    ]
    result = cluster_vectors(
        with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows)),
        dimension=3,
        scale=2,
    )
    members, clusters = reference_kmeans(valid_vectors, scale=2)
    assert 0 in [size for _, _, size, _ in clusters]
    assert_same_rows(result.members, members)
    assert_same_rows(result.clusters, clusters)


def test_fewer_vectors_than_clusters(spark):
    result = cluster_vectors(
        table(spark, VECTORS_SCHEMA, [(1, [0.5]), (2, [-0.0001])]), dimension=1
    )
    assert_same_rows(result.clusters, reference_kmeans({1: [0.5], 2: [-0.0001]})[1])


def test_large_components_are_exact_until_overflow(spark):
    vectors = {1: [1e6, -1e6], 2: [-1e6, 1e6], 3: [0.1, 0.2]}
    result = cluster_vectors(
        table(spark, VECTORS_SCHEMA, vectors.items()), 1, dimension=2
    )
    assert_same_rows(result.members, reference_kmeans(vectors, 1)[0])
    distant_vectors = table(
        spark, VECTORS_SCHEMA, [(1, [1e12]), (2, [-1e12]), (3, [0.0])]
    )
    result = cluster_vectors(distant_vectors, 1, dimension=1)
    assert_same_rows(result.members, [(1, 0, None), (2, 0, None), (3, 0, 0)])
    assert_same_rows(result.clusters, [(0, [0], 3, None)])
    with pytest.raises(StreetmillError, match="vector 1 is too large"):
        cluster_vectors(distant_vectors, dimension=1, scale=1e9)


def test_empty_input(spark, tmp_path):
    write_rows(tmp_path / "embeddings.parquet", VECTORS_SCHEMA, [])
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_on_sample(spark, sample_dir):
    members, clusters = reference_kmeans(
        {
            row["vec_id"]: row["embedding"]
            for row in read_table(sample_dir, "embeddings")
        }
    )
    inertia = sum(distance for _, _, distance in members)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for _, centroid, _, _ in clusters
    ]
    result = queries.embedding_clusters(spark, sample_dir)
    assert [data_type for _, data_type in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(
        result,
        [(*row, clusters[row[1]][3], inertia, digests[row[1]]) for row in members],
    )
