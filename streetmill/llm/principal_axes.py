"""Compare unit vectors along their principal axes, largest eigenvalue first, pruning pairs as early as possible.

Rotating onto the principal axes preserves cosine similarity and concentrates magnitude in the leading coordinates. The
remaining coordinates add at most the product of their norms to a dot product (Cauchy-Schwarz), so most pairs can be
pruned after a few coordinates. The axes affect only how early pairs are pruned, never which pairs match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetmill.llm.vectors import Vectors

# Dimensions beyond this limit are not rotated and count towards the residual. This caps the matrix at 8 MB.
MAX_AXES = 1_024
FIRST_BAND_SIZE = 16
BLOCK_ROWS = 512

# Bounds are computed in single precision. This tolerance far exceeds their worst-case accumulated rounding error.
TOLERANCE = 5e-4


@dataclass(frozen=True)
class PrincipalAxes:
    """Orthonormal basis with one axis per column of ``matrix``, by descending share of the vectors' squared norm."""

    matrix: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dimension: int) -> PrincipalAxes:
        """Fit axes to the second moments of the normalised ``embedding`` column, with one partial sum per task."""
        size = min(max(dimension, FIRST_BAND_SIZE), MAX_AXES)

        def sum_second_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((size, size))
            for batch in batches:
                prefixes = _normalised_prefixes(batch["embedding"], size)
                moments += prefixes.T @ prefixes
            cells = np.flatnonzero(np.tril(moments))
            yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})

        partial_sums = vectors.select("embedding").mapInArrow(
            sum_second_moments, "cell bigint, moment double"
        )
        totals = partial_sums.groupBy("cell").agg(F.sum("moment")).toArrow()
        lower_triangle = np.zeros((size, size))
        lower_triangle.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(
            np.ascontiguousarray(np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1])
        )

    def coordinates(self, embeddings: pa.Array, count: int | None = None) -> np.ndarray:
        """Project each normalised embedding onto the first ``count`` axes, or onto all axes by default."""
        return (
            _normalised_prefixes(embeddings, len(self.matrix)) @ self.matrix[:, :count]
        )


def _normalised_prefixes(embeddings: pa.Array, size: int) -> np.ndarray:
    """Normalise each embedding to unit length, then truncate or zero-pad it to ``size`` dimensions."""
    prefixes = np.zeros((len(embeddings), size))
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        prefixes[rows, :length] = Vectors.of(embeddings.take(rows), length).units()[
            :, :size
        ]
    return prefixes


class CosineMatcher:
    """Find pairs with cosine similarity at or above ``threshold`` among embeddings of the same dimension."""

    def __init__(self, embeddings: pa.Array, axes: PrincipalAxes, threshold: float):
        self._vectors = Vectors.of(embeddings, len(embeddings[0]))
        self._threshold = threshold
        rotated = axes.coordinates(embeddings)
        band_offsets = [0, FIRST_BAND_SIZE]
        while band_offsets[-1] < rotated.shape[1]:
            band_offsets.append(2 * band_offsets[-1])
        # Append the norm of the remaining coordinates to each band as an extra column. One matrix product then gives
        # the band's contribution to the cosine plus an upper bound on the residual's contribution.
        self._bands = []
        squared_residuals = np.ones(len(rotated))
        for band in (rotated[:, start:end] for start, end in pairwise(band_offsets)):
            squared_residuals = np.maximum(
                squared_residuals - np.einsum("vd,vd->v", band, band), 0
            )
            self._bands.append(
                np.column_stack([band, np.sqrt(squared_residuals)]).astype(np.float32)
            )
        self.multiplications = 0

    def all_linked(self) -> bool:
        """Return whether the vectors are close enough to their centroid to guarantee that every pair matches."""
        unit_vectors = self._vectors.units()
        squared_radius = (
            np.square(unit_vectors - unit_vectors.mean(axis=0)).sum(axis=1).max()
        )
        return 1 - 2 * squared_radius >= self._threshold + TOLERANCE

    def links(
        self, rows: range, other_rows: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, later row indices, match matrix) per block. The ranges must be equal or disjoint."""
        for start_a in rows[::BLOCK_ROWS]:
            rows_a = np.arange(start_a, min(start_a + BLOCK_ROWS, rows.stop))
            for start_b in range(
                max(start_a, other_rows.start), other_rows.stop, BLOCK_ROWS
            ):
                if block := self._links_in(
                    rows_a,
                    np.arange(start_b, min(start_b + BLOCK_ROWS, other_rows.stop)),
                ):
                    yield block

    def _links_in(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Find the matches in a block, pruning rows and columns with no candidate pairs after each band."""
        dot_products = (
            np.where(a[:, None] < b, np.float32(0), -np.inf) if a[0] == b[0] else None
        )
        for band in self._bands:
            self.multiplications += len(a) * len(b) * (band.shape[1] - 1)
            upper_bounds = band[a] @ band[b].T
            if dot_products is not None:
                upper_bounds += dot_products
            row_mask = upper_bounds.max(axis=1) >= self._threshold - TOLERANCE
            if not row_mask.any():
                return None
            column_mask = upper_bounds.max(axis=0) >= self._threshold - TOLERANCE
            if not (row_mask.all() and column_mask.all()):
                a = a[row_mask]
                b = b[column_mask]
                upper_bounds = upper_bounds[row_mask][:, column_mask]
            residuals = np.outer(band[a, -1], band[b, -1])
            dot_products = np.subtract(upper_bounds, residuals, out=upper_bounds)

        # Recompute pairs near the threshold from the original vectors in double precision.
        is_match = dot_products >= self._threshold
        idx_a, idx_b = np.nonzero(
            np.abs(dot_products - self._threshold) <= residuals + TOLERANCE
        )
        for batch in (
            slice(start, start + BLOCK_ROWS)
            for start in range(0, len(idx_a), BLOCK_ROWS)
        ):
            cosines = self._vectors[a[idx_a[batch]]].paired_cosines(
                self._vectors[b[idx_b[batch]]]
            )
            is_match[idx_a[batch], idx_b[batch]] = cosines >= self._threshold
        return a, b, is_match
