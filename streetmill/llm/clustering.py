"""k-means in exact integer arithmetic, so results do not depend on partitioning or summation order.

Vectors are quantized and Walsh-Hadamard transformed once (``walsh``), then stored as bytes that are opaque to the JVM.
Each iteration assigns them to their nearest centroids and shuffles only one partial sum per task, centroid and
coefficient. The transform is linear, so its inverse recovers the vector sums. Only centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, try_sum, when

from streetmill.errors import StreetmillError
from streetmill.llm.corpus import deduplicate_by_key
from streetmill.llm.texts import ByteBatch, binary_array
from streetmill.llm.walsh import max_abs, nearest_centroids, walsh_transform
from streetmill.sources.scratch import materialize, materialize_with_metrics

MAX_CENTROID_BYTES = 256 << 20

_LONG_LIMIT = 2**63


class ClusteringResult(NamedTuple):
    """``members`` has one row per ``vec_id``, with its ``cluster`` and squared ``distance`` to the centroid.

    ``clusters`` has one row per ``cluster``, with its integer ``centroid``, ``size`` and ``inertia`` (summed ``distance``).
    """

    members: DataFrame
    clusters: DataFrame

    def inertia(self) -> int | None:
        """Return the total inertia of all clusters, or None if it overflows a 64-bit integer."""
        total, null_count = self.clusters.selectExpr(
            "sum(inertia::decimal(19))", "count_if(inertia IS NULL)"
        ).first()
        return None if null_count or (total or 0) >= _LONG_LIMIT else int(total or 0)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    *,
    dimension: int = 64,
    scale: float = 1_024,
    rounds: int = 10,
    seed: int = 3,
) -> ClusteringResult:
    """Cluster the ``embedding`` vectors of length ``dimension`` into ``k`` clusters.

    Each component x is quantized to floor(``scale`` * x). The initial centroids are the vectors with the smallest
    SHA-256 of ``seed`` and ``vec_id``. Each iteration assigns every vector to its nearest centroid, breaking ties by
    lowest index, and updates each centroid to the floor of its vectors' mean; empty clusters keep their centroid.
    A final assignment step follows.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. With fewer
    than ``k`` vectors there are as many clusters as vectors, so empty input produces none. Rows are deduplicated by
    ``corpus.deduplicate_by_key``; identical vectors with different ids are all kept. Other columns are ignored. A
    distance or inertia that overflows 64 bits is reported as null, but comparisons remain exact. A component whose
    coefficients would overflow 64 bits raises an error.
    """
    width = 1 << (dimension - 1).bit_length()
    if not 0 < 8 * k * width <= MAX_CENTROID_BYTES:
        raise ValueError(
            f"k must be positive, and the centroids must fit in {MAX_CENTROID_BYTES} bytes"
        )
    coefficients_df = _materialize_coefficients(vectors, dimension, width, scale)
    sample_key = sha2(concat_ws(":", lit(seed), "vec_id"), 256).alias("draw")
    sample = (
        coefficients_df.select(sample_key, "coefficients")
        .orderBy("draw")
        .limit(k)
        .toArrow()
    )
    centroids = _inverse_walsh_transform(
        _unpack_coefficients(sample["coefficients"].combine_chunks(), width)
    ).astype(np.int64)
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(coefficients_df, centroids)
        if np.array_equal(prev_centroids, centroids):
            break

    members = materialize(_assign_clusters(coefficients_df, centroids))
    return ClusteringResult(
        members, materialize(_summarize_clusters(members, centroids[:, :dimension]))
    )


def _materialize_coefficients(
    vectors: DataFrame, dimension: int, width: int, scale: float
) -> DataFrame:
    deduplicated = deduplicate_by_key(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), "vec_id", "embedding"
    )
    transform = partial(
        _compute_coefficients, dimension=dimension, width=width, scale=scale
    )
    coefficients_df, metrics = materialize_with_metrics(
        deduplicated.mapInArrow(transform, "vec_id bigint, coefficients binary"),
        too_large=F.min(when(col("coefficients").isNull(), col("vec_id"))),
    )
    if metrics["too_large"] is not None:
        raise StreetmillError(
            f"vector {metrics['too_large']} is too large for the scale {scale}"
        )
    return coefficients_df


def _assign_clusters(coefficients_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    assign = partial(
        _assign_batches,
        centroids=coefficients_df.sparkSession.sparkContext.broadcast(
            walsh_transform(centroids)
        ),
    )
    return coefficients_df.mapInArrow(
        assign, "vec_id bigint, cluster int, distance bigint"
    )


def _compute_coefficients(
    batches: Iterator[pa.RecordBatch], dimension: int, width: int, scale: float
) -> Iterator[pa.RecordBatch]:
    """Zero-pad each valid vector to ``width`` and compute its Walsh coefficients, or null if they could overflow."""
    for batch in batches:
        batch = batch.filter(pc.equal(batch["embedding"].value_lengths(), dimension))
        values = np.asarray(batch["embedding"].flatten(), np.float64).reshape(
            -1, dimension
        )
        is_finite = np.isfinite(values).all(axis=1)
        may_overflow = np.abs(values[is_finite]).max(axis=1) >= _LONG_LIMIT / (
            2 * width * scale
        )
        quantized = np.floor(
            scale * (values[is_finite] * ~may_overflow[:, None])
        ).astype(np.int64)
        packed = _pack_coefficients(
            walsh_transform(np.pad(quantized, [(0, 0), (0, width - dimension)]))
        )
        coefficients = pc.if_else(may_overflow, None, packed)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"].filter(is_finite), "coefficients": coefficients}
        )


def _pack_coefficients(coefficients: np.ndarray) -> pa.Array:
    """Pack each row as the narrowest little-endian integers that fit the batch. Byte length implies the item size."""
    item_size = np.min_scalar_type(-max_abs(coefficients) - 1).itemsize
    data = coefficients.astype(f"<i{item_size}", order="C").ravel().view(np.uint8)
    return binary_array(
        data, item_size * coefficients.shape[1] * np.arange(len(coefficients) + 1)
    ).cast(pa.binary())


def _unpack_coefficients(packed: pa.Array, width: int) -> np.ndarray:
    raw = ByteBatch.of(packed)
    item_sizes = np.diff(raw.bounds) // width
    runs = pairwise(np.flatnonzero(np.diff(item_sizes, prepend=0, append=0)))
    parts = [
        raw.data[raw.bounds[start] : raw.bounds[end]].view(f"<i{item_sizes[start]}")
        for start, end in runs
    ]
    return np.concatenate([np.empty(0, np.int8), *parts]).reshape(-1, width)


def _inverse_walsh_transform(coefficients: np.ndarray) -> np.ndarray:
    return walsh_transform(coefficients.astype(object)) // coefficients.shape[1]


def _update_centroids(coefficients_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    centroids_bc = coefficients_df.sparkSession.sparkContext.broadcast(
        walsh_transform(centroids)
    )
    partial_sums = coefficients_df.drop("vec_id").mapInArrow(
        partial(_sum_by_cluster, centroids=centroids_bc), "cell long, sum decimal(38)"
    )
    cell_sums = partial_sums.groupBy("cell").agg(F.sum("sum")).toArrow()
    centroids_bc.destroy()
    totals = _init_cluster_totals(centroids)
    totals.flat[cell_sums[0].to_numpy()] = list(map(int, cell_sums[1].to_pylist()))
    sums = _inverse_walsh_transform(totals[:, :-1])
    counts = totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _init_cluster_totals(centroids: np.ndarray) -> np.ndarray:
    """Allocate arbitrary-precision accumulators for each cluster: its coefficient sums, then its vector count."""
    return np.zeros((len(centroids), centroids.shape[1] + 1), object)


def _sum_by_cluster(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    totals = _init_cluster_totals(centroids.value)
    for batch in filter(len, batches):
        vectors = _unpack_coefficients(batch["coefficients"], centroids.value.shape[1])
        assignments, _ = nearest_centroids(vectors, centroids.value)
        order = np.argsort(assignments)
        clusters, group_starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        sum_dtype = (
            np.int64 if len(vectors) * max_abs(vectors) < _LONG_LIMIT else object
        )
        totals[clusters] += np.column_stack(
            [np.add.reduceat(vectors[order], group_starts, dtype=sum_dtype), counts]
        )
    cells = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": cells, "sum": pa.array(totals.flat[cells].tolist(), pa.decimal128(38))}
    )


def _assign_batches(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = _unpack_coefficients(batch["coefficients"], centroids.value.shape[1])
        assignments, distances = nearest_centroids(vectors, centroids.value)
        fits_int64 = distances < _LONG_LIMIT
        nullable_distances = pa.array(
            (distances * fits_int64).astype(np.int64), mask=~fits_int64
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": assignments.astype(np.int32),
                "distance": nullable_distances,
            }
        )


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    columns = {
        "cluster": np.arange(len(centroids)),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
    }
    clusters = members.sparkSession.createDataFrame(
        pa.table(columns), "cluster int, centroid array<bigint>"
    )
    inertia = when(count("distance") == count("*"), try_sum("distance"))
    totals = members.groupBy("cluster").agg(
        count("*").alias("size"), inertia.alias("inertia")
    )
    summary = clusters.join(totals, "cluster", "left")
    return summary.selectExpr(
        "cluster",
        "centroid",
        "nvl(size, 0) AS size",
        "nvl2(size, inertia, 0) AS inertia",
    )
