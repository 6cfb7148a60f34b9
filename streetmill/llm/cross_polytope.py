"""Multi-probe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
_BEAM_CELLS = 1 << 21


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    num_rows = len(matrix)
    for step in range(num_rows.bit_length() - 1):
        upper, lower = matrix.reshape(1 << step, 2, -1).swapaxes(0, 1)
        matrix = np.stack([upper + lower, upper - lower], axis=1).reshape(num_rows, -1)
    return matrix / num_rows**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets each. ``dimension`` must be a power of two.

    Each hash applies a pseudo-random rotation and returns the nearest signed axis. A bucket ID concatenates the table
    index with enough hashes to fill ``bits``; the last hash uses fewer axes if the bits do not divide evenly.
    """

    dimension: int
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` nearest buckets per table for each unit vector, starting with its own bucket."""
        probes = min(probes, 1 << self.bits)
        batch_size = max(
            1, _BEAM_CELLS // max(16 * self.dimension, probes * probes.bit_length())
        )
        bucket_ids = np.empty((len(vectors), self.tables, probes), np.int64)
        for start in range(0, len(vectors), batch_size):
            columns = np.ascontiguousarray(
                vectors[start : start + batch_size].T, np.float32
            )
            for table in range(self.tables):
                bucket_ids[start : start + batch_size, table] = self._nearest(
                    columns, table, probes
                )
        return bucket_ids.reshape(len(vectors), self.tables * probes)

    def _nearest(self, columns: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Find the nearest buckets by beam search. Hash scores are additive, so top buckets extend top prefixes."""
        num_vectors = columns.shape[1]
        buckets = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for rotated in self._rotations(columns, table):
            axis_scores = np.vstack([rotated, -rotated]).T
            top_axes = _top_k_indices(axis_scores, probes)
            # Prune candidates: i * j - 1 other buckets outrank the i-th best prefix with the j-th best axis.
            ranks = np.arange(1, buckets.shape[1] + 1)[:, None] * np.arange(
                1, top_axes.shape[1] + 1
            )
            prefix_indices, axis_indices = np.nonzero(ranks <= probes)
            scores = (
                scores[:, prefix_indices]
                + np.take_along_axis(axis_scores, top_axes, 1)[:, axis_indices]
            )
            buckets = (
                buckets[:, prefix_indices] * axis_scores.shape[1]
                + top_axes[:, axis_indices]
            )
            top_indices = _top_k_indices(scores, probes)
            buckets = np.take_along_axis(buckets, top_indices, 1)
            scores = np.take_along_axis(scores, top_indices, 1)
        return buckets

    def _rotations(self, columns: np.ndarray, table: int) -> Iterator[np.ndarray]:
        rng = np.random.RandomState([self.seed, table])
        hash_bits = self.dimension.bit_length()
        for remaining_bits in range(self.bits, 0, -hash_bits):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_STEPS, self.dimension, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            yield rotated[: 1 << (min(remaining_bits, hash_bits) - 1)]


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's ``count`` largest values, largest first, breaking ties by lowest index."""
    if count == 1:
        return values.argmax(1)[:, None]
    # Sorting integers that pack the value and column index is several times faster than a stable argsort.
    width = values.shape[1]
    return (
        np.sort((values * -(2.0**30)).astype(np.int64) * width + np.arange(width))[
            :, :count
        ]
        % width
    )
