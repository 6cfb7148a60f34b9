"""Embedding validation and double-precision cosine similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall


def is_valid_embedding(embedding_col: str) -> Column:
    """Check that an embedding is not null, empty or all zeros, and has no null or non-finite components."""
    is_finite = forall(
        embedding_col, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(embedding_col, lambda value: value != 0)


@dataclass(frozen=True)
class Vectors:
    """A matrix of doubles with one embedding per row.

    Each row is scaled by a power of two, which avoids overflow without affecting cosine similarity.
    """

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array, dimension: int) -> Vectors:
        values = np.zeros((len(embeddings), dimension))
        values[
            np.arange(dimension) < embeddings.value_lengths().to_numpy()[:, None]
        ] = embeddings.flatten().to_numpy()
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt(np.einsum("vd,vd->v", values, values)))

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(self, other: Vectors) -> np.ndarray:
        """Return the cosine similarity matrix, with a row per vector in ``self`` and a column per vector in ``other``.

        Unlike matrix multiplication, ``einsum`` rounds identically for any block size.
        """
        return np.einsum("qd,vd->qv", self.values, other.values) / np.outer(
            self.norms, other.norms
        )

    def paired_cosines(self, other: Vectors) -> np.ndarray:
        """Return the row-wise cosine similarity with ``other``."""
        return np.einsum("vd,vd->v", self.values, other.values) / (
            self.norms * other.norms
        )

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.values[rows], self.norms[rows])
