import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetmill.llm import principal_axes, queries, queries_sql
from streetmill.llm.embedding_dedup import (
    remove_similar_vectors,
    group_similar_vectors,
    find_candidate_tile_pairs,
)
from streetmill.llm.principal_axes import CosineMatcher, PrincipalAxes
from tests.llm.corpora import run_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, components, read_table, write_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, threshold):
    ids, points, labels = map(np.array, zip(*rows))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    is_linked = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = components(ids[np.argwhere(is_linked)].tolist())
    return [
        (vec_id, n_matches - 1, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, n_matches in zip(ids.tolist(), is_linked.sum(1).tolist())
    ]


def make_near_duplicate_rows():
    """Build singletons, pairs above and below the threshold, a long chain, two near-duplicate clusters and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 40)) * np.linspace(3, 0.3, 40)
    noisy_copies = 5 * base_vectors[:150] + rng.normal(size=(150, 40)) * 1.85
    chain = [
        [0] * 38 + [math.cos(0.19 * step), math.sin(0.19 * step)] for step in range(25)
    ]
    clusters = [
        centre + spread * rng.normal(size=(200, 40))
        for centre, spread in ((1, 0.14), (-1, 0.01))
    ]
    points = np.vstack(
        [
            base_vectors,
            noisy_copies,
            chain,
            *clusters,
            clusters[1][:50],
            np.ones((450, 40)),
        ]
    )
    labels = np.where(rng.random(len(points)) < 0.9, 1, 2)
    return list(
        zip(
            (rng.permutation(len(points)) - 50).tolist(),
            points.tolist(),
            labels.tolist(),
        )
    )


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.98, 8_192), (0.98, 30), (0.6, 200)]
)
def test_links_and_components_match_brute_force(
    spark, request, monkeypatch, threshold, tile_rows
):
    if tile_rows == 30:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(principal_axes, "BLOCK_ROWS", 17)
    rows = make_near_duplicate_rows()
    result = group_similar_vectors(
        table(spark, VECTORS_SCHEMA, rows), threshold=threshold, tile_rows=tile_rows
    )
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(result, brute_force(rows, threshold))


def test_invalid_vectors_are_not_linked_even_to_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (vec_id, embedding, 1) for vec_id, embedding in enumerate(invalid_vectors, 20)
    ]
    rows += [
        (1, [1.0, 1.0], 1),
        (2, [2.0**1000, 2.0**1000], 1),
        (3, [1e-310, 1e-310], 1),
        (4, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0], 2),
        (8, [-1.0, -1.0], 1),
    ]
    rows += [(9, [0.0] * 3_000 + [1.0], 1), (10, [1e-3] * 3_000 + [1.0], 1)]
    vectors = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*rows, rows[-1], (7, [1.0, 1.0], 1), (None, [1.0, 1.0], 1)],
        )
    )
    expected = {vec_id: (0, vec_id) for vec_id, _, _ in rows} | {
        1: (2, 1),
        2: (2, 1),
        3: (2, 1),
        9: (1, 9),
        10: (1, 9),
    }
    assert_same_rows(
        group_similar_vectors(vectors).drop("kept"),
        [(vec_id, *values) for vec_id, values in expected.items()],
    )

    deduplicated = remove_similar_vectors(vectors, label=None)
    assert deduplicated.columns == vectors.columns
    assert sorted(row.vec_id for row in deduplicated.collect()) == sorted(
        expected.keys() - {2, 3, 5, 6, 7, 10}
    )


def test_threshold_is_applied_in_double_precision():
    cosines = [1, 0.98 + 1e-12, 0.98 - 1e-12]
    points = [
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in zip(cosines, (0, 1, -1))
    ]
    [(a, b, is_linked)] = CosineMatcher(
        pa.array(points), PrincipalAxes(np.eye(16)), 0.98
    ).links(range(3), range(3))
    assert [(a[row], b[column]) for row, column in np.argwhere(is_linked)] == [(0, 1)]


@settings(deadline=None)
@given(
    st.integers(2, 90),
    st.sampled_from([16, 40, 64]),
    st.sampled_from([-0.5, 0.6, 0.98]),
    st.integers(0),
)
def test_pruning_preserves_all_links_even_with_fewer_axes_than_dimensions(
    dimension, axis_count, threshold, seed
):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(6, dimension))[
        rng.integers(0, 6, 50)
    ] + 0.14 * rng.normal(size=(50, dimension))
    axes = PrincipalAxes(np.linalg.qr(rng.normal(size=(axis_count, axis_count))).Q)
    matcher = CosineMatcher(pa.array(points.tolist()), axes, threshold)
    tiles = (range(20), range(20, 50))
    blocks = [
        block
        for a, b in [(0, 0), (0, 1), (1, 1)]
        for block in matcher.links(tiles[a], tiles[b])
    ]
    links = sorted(
        [a[row], b[column]]
        for a, b, is_linked in blocks
        for row, column in np.argwhere(is_linked)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        links
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()
    )


def test_empty_input(spark):
    assert group_similar_vectors(table(spark, VECTORS_SCHEMA, [])).collect() == []


def test_principal_axes_prune_most_comparisons_after_first_band(spark):
    points = np.random.default_rng(0).normal(size=(600, 256)) * np.geomspace(
        1e-4, 1, 256
    )
    fitted_axes = PrincipalAxes.fit(
        table(spark, "embedding array<double>", zip(points.tolist())), 256
    )
    relative_costs = []
    for axes in (fitted_axes, PrincipalAxes(np.eye(256))):
        matcher = CosineMatcher(pa.array(points.tolist()), axes, 0.98)
        assert not list(matcher.links(range(300), range(300, 600)))
        relative_costs.append(matcher.multiplications / (300 * 300 * 256))
    assert relative_costs[0] < 0.07 and relative_costs[1] == 1


def test_only_tiles_within_distance_threshold_are_paired(spark):
    # Tiles are spaced 0.15 apart on a line. Cosine similarity 0.98 corresponds to Euclidean distance 0.2.
    tiled = spark.range(300).selectExpr(
        "0 AS group", "id AS tile", "array(0.15D * id) || array_repeat(0D, 15) AS lead"
    )
    expected = [(0, a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert_same_rows(
        find_candidate_tile_pairs(tiled, 300, 0.98).select("group", "a", "b"), expected
    )


def test_query_matches_sql_on_sample_with_noisy_copies(spark, sample_dir, tmp_path):
    rng = np.random.default_rng(0)
    rows = read_table(sample_dir, "embeddings")
    for i, row in enumerate(rows[:60] * 3, 1):
        rows.append(
            row
            | {
                "vec_id": -i,
                "embedding": (row["embedding"] + 0.02 * rng.normal(size=64)).tolist(),
            }
        )
    write_rows(
        tmp_path / "embeddings.parquet",
        "vec_id bigint, embedding array<float>, label int",
        rows,
    )
    expected = run_sql(
        queries_sql.EMBEDDING_COMPONENTS,
        embeddings=pq.read_table(tmp_path / "embeddings.parquet"),
    )
    assert set(expected["n_links"].to_pylist()) == {0, 1, 2, 3}
    assert_same_rows(queries.embedding_components(spark, str(tmp_path)), expected)
