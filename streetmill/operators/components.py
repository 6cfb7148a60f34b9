"""Connected components by iterative graph contraction.

Each task computes the local components of its edge partition. A vertex that gets different labels in several
partitions yields edges between those labels, which form the next, smaller graph. Local components are labelled
with a pseudo-random member, which shrinks any graph by a constant factor per iteration in expectation, regardless
of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, size, sort_array

from streetmill.operators.sizing import task_count
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_TASK_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each ``vertex`` with its ``component`` and the component's ``size``.

    ``edges`` holds undirected edges as two bigint columns. A component is identified by its smallest vertex.
    A self-loop only adds its vertex to the graph.
    """
    distinct_edges = (
        edges.toDF("a", "b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, edge_count = materialize_with_count(distinct_edges)
    label_mappings = []
    while edge_count or not label_mappings:
        num_partitions = task_count(edges.sparkSession, 2 * edge_count, max_task_edges)
        # Range partitioning co-locates a vertex's edges and nearby ids, but can still split a high-degree vertex.
        partitioned_edges = edges.union(edges.select("b", "a")).repartitionByRange(
            num_partitions, "a", "b"
        )
        local_labels = partitioned_edges.mapInArrow(
            partial(_label_partition_components, seed=len(label_mappings)),
            "vertex bigint, label bigint",
        )
        # A vertex has at most one label per partition. Keep the smallest and add edges from it to the others.
        per_vertex = local_labels.groupBy("vertex").agg(
            sort_array(collect_set("label")).alias("labels")
        )
        labelled, metrics = materialize_with_metrics(
            per_vertex, links=F.sum(size("labels") - 1)
        )
        label_mappings.append(labelled.selectExpr("vertex", "labels[0] AS label"))
        edges = labelled.selectExpr("labels[0] AS a", "explode(labels) AS b").filter(
            "a != b"
        )
        edge_count = metrics["links"]

    roots = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = salted_join(mapping, roots.toDF("label", "root"), ["label"], "left")
        roots = resolved.select("vertex", coalesce("root", "label").alias("label"))
    roots = materialize(roots) if label_mappings else roots
    component_stats = roots.groupBy("label").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return salted_join(roots, component_stats, ["label"]).drop("label")


def _label_partition_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each vertex in a partition with the lowest-hash vertex of its local component."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    vertices, inverse = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    hash_order = np.argsort(_hash_vertices(vertices, seed))
    a, b = np.argsort(hash_order)[inverse].reshape(-1, 2).T
    parent = merge_components(np.arange(len(vertices)), a, b)
    vertices = vertices[hash_order]
    yield pa.record_batch({"vertex": vertices, "label": vertices[parent]})


def merge_components(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components in ``parent`` along edges ``(a, b)`` and return each vertex's smallest connected vertex."""
    parent, a, b = parent.copy(), parent[a], parent[b]
    # Vectorized union-find: each iteration attaches roots to their smallest neighbour, then compresses all paths.
    while (roots_differ := a != b).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _hash_vertices(vertices: np.ndarray, seed: int) -> np.ndarray:
    """Hash vertices with the bijective SplitMix64 mixer, so all tasks in an iteration rank them consistently."""
    bits = vertices.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return bits
