import math

import numpy as np
import pytest

from streetmill.llm import queries
from streetmill.llm.neighbours import nearest_neighbours
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows, read_table, settings

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine(a, b):
    return math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(
        math.fsum(x * x for x in a) * math.fsum(y * y for y in b)
    )


def brute_force(query_ids, vectors, k=5):
    for query_id in query_ids:
        nearest = sorted(
            (-cosine(vectors[query_id], vectors[other_id]), other_id)
            for other_id in vectors.keys() - {query_id}
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


def assert_recall(actual, query_ids, vectors):
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force(query_ids, vectors)
    }
    assert sorted((row.query_id, row.rank) for row in actual) == [
        (q, r) for q in sorted(query_ids) for r in range(1, 6)
    ]
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            cosine(vectors[row.query_id], vectors[row.vec_id]), abs=1e-14
        )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)


def test_recall_holds_for_unsampled_queries_and_skewed_buckets(spark, as_if_large):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            rng.normal(size=(800, 20)),
            1 + 0.01 * rng.normal(size=(200, 20)),
            np.ones((500, 20)),
        ]
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 333}):
        options = {"bucket_rows": 8, "block_rows": 30, "sample_queries": 40}
        actual = nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, **options
        ).collect()
    assert_recall(actual, range(0, 1500, 10), vectors)
    duplicate_neighbour_ids = [
        row.vec_id for row in sorted(actual) if row.query_id in (1000, 1490)
    ]
    assert duplicate_neighbour_ids == [*range(1001, 1006), *range(1000, 1005)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0, 0.0],
        1: [-1.0, 0.0, 0.0],
        2: [0.0, 2.0],
        3: [0.0, 1.0, 0.0],
        4: [4.0],
    }
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
    ]
    invalid_rows += [(10, [-math.inf]), (None, [1.0])]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [
                *(valid_vectors | {4: [2.0**1000]}).items(),
                (0, valid_vectors[0]),
                *invalid_rows,
            ],
        )
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df, tables=1, bucket_rows=1, target_recall=0
    )
    assert_same_rows(actual, brute_force(valid_vectors, valid_vectors))


def test_empty_tables(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, empty_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_similar_embeddings_query_recall(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(large_dir, "embeddings")
    }
    actual = queries.similar_embeddings(spark, large_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_recall(
        actual.collect(), [vec_id for vec_id in vectors if vec_id % 50 == 0], vectors
    )
