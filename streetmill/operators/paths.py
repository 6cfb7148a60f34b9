"""Multi-source shortest paths on a large graph.

Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead, the edges are split
once into bounded-size partitions (the ``district`` column), each stored as one row with its current distances.
Partitions share *boundary nodes* (``is_gate``). When one partition finds a shorter distance to a boundary node, the
others receive it as an update (``offers``) and relax their edges again. The number of iterations is therefore the
number of partitions a path crosses. Later iterations read only partitions with pending updates and shuffle only the updates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, sort_array, struct

from streetmill.operators.sizing import broadcast_if_few_rows, task_count
from streetmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_PARTITION_EDGES = 500_000

_LABELS_TYPE = (
    "array<struct<node_id: bigint, is_gate: boolean, distance: double, source: bigint>>"
)


def find_nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    partition_cols: Sequence[str],
    max_district_links: int = MAX_PARTITION_EDGES,
) -> DataFrame:
    """Return each reachable ``node_id`` with a nearest ``source`` and the shortest ``distance`` to it.

    ``edges`` are undirected and connect ``node_id`` to ``next_id`` with a non-negative ``length``. ``sources`` has a
    ``node_id`` column. Edges are range-partitioned by ``partition_cols``, which should co-locate neighbouring edges;
    poor locality adds iterations but never changes a distance.
    """
    edges, edge_count = materialize_with_count(edges)
    num_partitions = task_count(edges.sparkSession, edge_count, max_district_links)
    repartitioned = edges.repartitionByRange(num_partitions, *partition_cols)
    partitioned_edges = materialize(
        repartitioned.selectExpr(
            "spark_partition_id() AS district", "node_id", "next_id", "length"
        )
    )
    relaxed = _relax_partitions(
        _partition_graph(partitioned_edges, sources, num_partitions)
    )

    # Pair each materialized table with the ids of the partitions whose latest state it holds.
    tables = [(relaxed, set(range(num_partitions)))]
    boundary_labels = _explode_labels(relaxed).filter("is_gate")
    while True:
        boundary_labels, stale_ids, update_count = _compare_boundary_labels(
            boundary_labels
        )
        if not stale_ids:
            return _min_distance_labels(
                _explode_labels(_union_tables(tables)).filter(
                    "distance < double('inf')"
                ),
                "node_id",
            )
        update = struct("node_id", "best.distance", "best.source")
        updates = (
            boundary_labels.filter("best.distance < distance")
            .groupBy("district")
            .agg(collect_list(update).alias("offers"))
        )
        stale_partitions = _union_tables(
            [(table, partition_ids & stale_ids) for table, partition_ids in tables]
        )
        relaxed = _relax_partitions(
            stale_partitions.join(
                broadcast_if_few_rows(updates, update_count), "district"
            )
        )
        tables = [
            (table, partition_ids - stale_ids)
            for table, partition_ids in tables
            if partition_ids - stale_ids
        ]
        tables.append((relaxed, stale_ids))
        boundary_labels = boundary_labels.unionByName(
            _explode_labels(relaxed).filter("is_gate"), allowMissingColumns=True
        )


def _partition_graph(edges: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Build one row per partition with its edges (``links``), node ``labels`` at infinite distance and sources (``offers``)."""
    node_partitions = edges.selectExpr(
        "explode(array(node_id, next_id)) AS node_id", "district"
    ).distinct()
    nodes = node_partitions.withColumn(
        "is_gate", F.count("*").over(Window.partitionBy("node_id")) > 1
    )
    source_nodes = (
        sources.select("node_id").distinct().withColumn("source", col("node_id"))
    )
    node_states = nodes.join(source_nodes, "node_id", "left").selectExpr(
        "district",
        "struct(node_id, is_gate, double('inf'), 0L) AS label",
        "nvl2(source, struct(node_id, 0D AS distance, source), NULL) AS offer",
    )
    nodes_and_edges = node_states.unionByName(
        edges.selectExpr("district", "struct(node_id, next_id, length) AS link"), True
    )
    return (
        nodes_and_edges.repartitionById(count, "district")
        .groupBy("district")
        .agg(
            collect_list("link").alias("links"),
            sort_array(collect_list("label")).cast(_LABELS_TYPE).alias("labels"),
            collect_list("offer").alias("offers"),
        )
    )


def _relax_partitions(partitions: DataFrame) -> DataFrame:
    return materialize(
        partitions.mapInArrow(_relax_batches, partitions.drop("offers").schema)
    )


def _union_tables(tables: list[tuple[DataFrame, set[int]]]) -> DataFrame:
    filtered_dfs = (
        table.filter(f"district IN ({', '.join(map(str, partition_ids))})")
        for table, partition_ids in tables
        if partition_ids
    )
    return reduce(DataFrame.union, filtered_dfs)


def _explode_labels(partitions: DataFrame) -> DataFrame:
    return partitions.select("district", inline("labels"))


def _min_distance_labels(labels: DataFrame, *keys: str) -> DataFrame:
    return (
        labels.groupBy(*keys)
        .agg(expr("min(struct(distance, source)) AS label"))
        .select(*keys, "label.*")
    )


def _compare_boundary_labels(
    boundary_labels: DataFrame,
) -> tuple[DataFrame, set[int], int]:
    """Add each boundary node's ``best`` label. Also return the ids of partitions with stale labels and the stale label count."""
    best_label = F.min(struct("distance", "source")).over(Window.partitionBy("node_id"))
    boundary_labels, metrics = materialize_with_metrics(
        _min_distance_labels(boundary_labels, "node_id", "district").withColumn(
            "best", best_label
        ),
        behind=expr("collect_set(if(best.distance < distance, district, NULL))"),
        offers=expr("count_if(best.distance < distance)"),
    )
    return boundary_labels, set(metrics["behind"]), metrics["offers"]


def _relax_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partition in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        edges, (nodes, is_boundary, distances, sources), updates = (
            list(map(np.array, partition[name].flatten().flatten()))
            for name in ("links", "labels", "offers")
        )
        _propagate_distances(nodes, distances, sources, edges, updates)
        label_type = partition["labels"].type
        labels = pa.StructArray.from_arrays(
            [nodes, is_boundary, distances, sources], type=label_type.value_type
        )
        label_list = pa.ListArray.from_arrays([0, len(nodes)], labels, label_type)
        yield partition.select(["district", "links"]).append_column(
            "labels", label_list
        )


def _propagate_distances(
    nodes: np.ndarray,
    distances: np.ndarray,
    sources: np.ndarray,
    edges: list[np.ndarray],
    updates: list[np.ndarray],
) -> None:
    """Update ``distances`` and ``sources`` in place. Each iteration relaxes the edges of nodes whose distance just improved."""
    tails = np.searchsorted(nodes, np.concatenate(edges[:2]))
    tail_order = np.argsort(tails, kind="stable")
    edge_offsets = np.searchsorted(tails[tail_order], np.arange(len(nodes) + 1))
    heads = np.roll(tails, len(edges[0]))[tail_order]
    lengths = np.tile(edges[2], 2)[tail_order]

    targets, candidate_distances, candidate_sources = (
        np.searchsorted(nodes, updates[0]),
        *updates[1:],
    )
    while len(improved := np.flatnonzero(candidate_distances < distances[targets])):
        improved = improved[
            np.lexsort([candidate_sources[improved], candidate_distances[improved]])
        ]
        frontier, best_indices = np.unique(targets[improved], return_index=True)
        distances[frontier], sources[frontier] = (
            candidate_distances[improved[best_indices]],
            candidate_sources[improved[best_indices]],
        )
        degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
        active_tails = np.repeat(frontier, degrees)
        edge_indices = (
            edge_offsets[active_tails]
            + np.arange(len(active_tails))
            - np.repeat(np.cumsum(degrees) - degrees, degrees)
        )
        targets = heads[edge_indices]
        candidate_distances = distances[active_tails] + lengths[edge_indices]
        candidate_sources = sources[active_tails]
