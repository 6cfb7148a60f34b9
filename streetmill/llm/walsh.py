"""Exact nearest-centroid search with coarse-to-fine pruning on Walsh-Hadamard coefficients.

The transform only adds and subtracts, so integers stay integers, and it scales every squared distance by the
dimension. Summing squared differences over the leading coefficients therefore gives a lower bound on the scaled
distance, and summing over all coefficients gives its exact value.
"""

from __future__ import annotations

import numpy as np

_BAND_SIZE = 8
_BLOCK_CELLS = 1 << 16
# Approximate cost of evaluating one candidate pair by indexing, relative to one pair in a matrix multiplication.
_PAIR_COST = 6


def walsh_transform(rows: np.ndarray) -> np.ndarray:
    """Return each row's coefficients in sequency order. Applying the transform twice scales a row by its dimension."""
    num_rows, dimension = rows.shape
    order = np.zeros(1, np.int64)
    while len(order) < dimension:
        left, right = np.moveaxis(
            rows.reshape(num_rows, len(order), 2, dimension // (2 * len(order))), 2, 0
        )
        rows = np.stack([left + right, left - right], axis=2)
        order = np.concatenate([2 * order, 2 * order[::-1] + 1])
    return rows.reshape(num_rows, dimension)[:, order]


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and its squared distance, breaking ties by lowest index.

    Both inputs must be Walsh-Hadamard coefficients. Sums use the fastest type that represents them exactly: doubles,
    64-bit integers or arbitrary-precision Python integers.
    """
    dimension = vectors.shape[1]
    max_sum = dimension * (max_abs(vectors) + max_abs(centroids)) ** 2
    int_dtype = np.int64 if max_sum < 2**63 else object
    exact_dtype = np.float64 if max_sum < 2**53 else int_dtype
    centroids, block_size = centroids.astype(exact_dtype), max(
        1, _BLOCK_CELLS // max(centroids.shape)
    )
    blocks = (
        vectors[start : start + block_size].astype(exact_dtype)
        for start in range(0, len(vectors), block_size)
    )
    nearest, distances = map(
        np.concatenate, zip(*(_search_centroids(block, centroids) for block in blocks))
    )
    return nearest, distances.astype(int_dtype) // dimension


def max_abs(values: np.ndarray) -> int:
    """Return the largest absolute value, or 0 for an empty array."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _search_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sums = _pairwise_squared_distances(
        vectors[:, :_BAND_SIZE], centroids[:, :_BAND_SIZE]
    )
    # The full distance to the nearest centroid in the coarsest band is the upper bound for pruning.
    upper_bounds = _squared_norms(vectors - centroids[partial_sums.argmin(axis=1)])[
        :, None
    ]
    for band in (
        slice(start, start + _BAND_SIZE)
        for start in range(_BAND_SIZE, vectors.shape[1], _BAND_SIZE)
    ):
        is_candidate = partial_sums <= upper_bounds
        if _PAIR_COST * np.count_nonzero(is_candidate) > partial_sums.size:
            partial_sums += is_candidate * _pairwise_squared_distances(
                vectors[:, band], centroids[:, band]
            )
        else:
            rows, centroid_indices = np.nonzero(is_candidate)
            partial_sums[rows, centroid_indices] += _squared_norms(
                vectors[rows, band] - centroids[centroid_indices, band]
            )
    # Pruned sums already exceed the upper bound, so the minimum is always a fully computed distance.
    return partial_sums.argmin(axis=1), partial_sums.min(axis=1)


def _pairwise_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return (
        _squared_norms(vectors)[:, None]
        + _squared_norms(centroids)
        - vectors @ (2 * centroids.T)
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("vd,vd->v", rows, rows)
