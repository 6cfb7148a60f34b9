"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH with exact reranking.

Vectors are partitioned into shards, each holding its part of every hash table, and each task probes one shard with one
block of queries. All collisions between a query and a vector therefore occur in the same task, which scores the pair
once, and embeddings are not shuffled per table or per probe. Hot buckets are spread across all shards like any other.

Both inputs have ``vec_id`` and ``embedding`` columns. Embeddings that are null, empty or zero, or that contain a null
or non-finite component, are excluded. Shorter embeddings are zero-padded. Rows are deduplicated as described in
``corpus.deduplicate_by_key``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from streetmill.llm import arrays
from streetmill.llm.corpus import deduplicate_by_key
from streetmill.llm.cross_polytope import CrossPolytopeLSH
from streetmill.llm.vectors import Vectors, is_valid_embedding
from streetmill.operators.sizing import spread
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_SCORES = 1 << 20
_MAX_TASKS = 100_000
_CACHED_COMPONENTS = 1 << 16
# Maximum probes or components per query block, and the minimum and maximum number of vectors per shard.
_BLOCK_CELLS = 1 << 22
_SHARD_ROWS = (1_000, 2_000_000)
# LSH tuning: extra hash bits to try above the minimum, the vector sample size, and a probe's cost in cosine evaluations.
_EXTRA_BITS = (0, 2, 4)
_SAMPLE_VECTORS = 2_048
_PROBE_COST = 3

_Scores = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    *,
    tables: int = 16,
    bucket_rows: int = 64,
    block_rows: int = 65_536,
    target_recall: float = 0.97,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding the vector with the query's own id.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the double-precision cosine similarity as
    ``score``. Ties are broken by the smaller id. The index is tuned on at most ``sample_queries`` queries: among
    several bucket sizes from ``bucket_rows`` down, it selects the size and probe count that reach ``target_recall``
    at the lowest cost. Queries with too few candidates are retried with more probes. Each task holds at most
    ``block_rows`` queries.

    Other columns are ignored. If either input is empty, the result is empty.
    """
    metrics = {
        "count": F.count("*"),
        "dimension": coalesce(F.max(F.size("embedding")), lit(1)),
    }
    # Only the first k + 1 copies of a vector can appear in any result, and duplicate queries are searched only once.
    copy_no = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = (
        _filter_valid_vectors(vectors)
        .withColumn("copy_no", copy_no)
        .filter(col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    candidates, index_stats = materialize_with_metrics(candidates, **metrics)
    queries = _filter_valid_vectors(queries)
    unique_queries, query_stats = materialize_with_metrics(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")), **metrics
    )

    dimension = (
        1 << (max(index_stats["dimension"], query_stats["dimension"]) - 1).bit_length()
    )
    bits = max(
        1, (min(index_stats["count"], max(_SHARD_ROWS)) // bucket_rows).bit_length()
    )
    lsh_options = [
        CrossPolytopeLSH(dimension, tables, bits + extra, seed) for extra in _EXTRA_BITS
    ]
    sample = _sample_vectors(unique_queries, sample_queries, seed)
    hashes, probes = _tune_lsh_params(
        lsh_options, sample, candidates, index_stats["count"], k, target_recall
    )
    index = materialize(spread(candidates).withColumn("buckets", _buckets(hashes)))

    results = None
    pending = unique_queries
    pending_count = query_stats["count"]
    while results is None or pending_count:
        blocks = math.ceil(
            pending_count
            / max(1, min(block_rows, _BLOCK_CELLS // max(tables * probes, dimension)))
        )
        shards = _shard_count(index, index_stats["count"], blocks)
        nearest = _rank_top_k(
            _search_index(
                pending, index, hashes, probes, k + 1, max(1, blocks), shards
            ),
            k + 1,
        )
        neighbour_lists = nearest.groupBy("query_id").agg(
            collect_list(struct("rank", "vec_id", "score")).alias("nearest")
        )
        is_complete = F.size("nearest") >= min(k + 1, index_stats["count"])
        completed, completed_count = materialize_with_count(
            neighbour_lists.filter(is_complete).toDF("vec_id", "nearest")
        )
        results = completed if results is None else results.union(completed)
        pending = pending.join(completed, "vec_id", "left_anti")
        pending_count = (pending_count - completed_count) * (probes < 1 << hashes.bits)
        probes = 4 * probes

    query_results = salted_join(
        queries,
        materialize(unique_queries.join(results, "vec_id").drop("vec_id")),
        ["embedding"],
    )
    neighbours = F.slice(
        F.filter(
            sort_array("nearest"), lambda neighbour: neighbour.vec_id != col("vec_id")
        ),
        1,
        k,
    )
    ranked = query_results.select(
        col("vec_id").alias("query_id"), posexplode(neighbours)
    )
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduped = deduplicate_by_key(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), "vec_id", "embedding"
    )
    return deduped.filter(is_valid_embedding("embedding"))


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    return (
        vectors.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(max_rows)
        .toArrow()
        .sort_by("vec_id")
    )


def _buckets(hashes: CrossPolytopeLSH) -> Column:
    def hash_batch(embeddings: pa.Array) -> pa.Array:
        buckets = hashes.buckets(Vectors.of(embeddings, hashes.dimension).units())
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1, dtype=np.int32) * hashes.tables, buckets.ravel()
        )

    return arrow_udf(hash_batch, "array<bigint>")("embedding")


class _ProbeIndex:
    """Sorted inverted index from each bucket to the queries that probe it."""

    def __init__(self, hashes: CrossPolytopeLSH, queries: Vectors, probes: int):
        probed = hashes.buckets(queries.units(), probes)
        self._entries, self._per_query, self._query_count = (
            np.argsort(probed, axis=None),
            *probed.shape[::-1],
        )
        self._buckets, self._per_table = (
            probed.ravel()[self._entries],
            self._per_query // hashes.tables,
        )

    def meetings(
        self, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row, query and probe indices of each bucket collision, in chunks that never split a vector."""
        starts, ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        counts = (ends - starts).sum(axis=1)
        chunk_starts = np.flatnonzero(
            arrays.run_start_mask(arrays.lengths_to_offsets(counts)[:-1] // _MAX_SCORES)
        )
        for start, end in pairwise([*chunk_starts, len(buckets)]):
            entries = self._entries[
                arrays.ranges(starts[start:end].ravel(), ends[start:end].ravel())
            ]
            rows = np.repeat(np.arange(start, end), counts[start:end])
            yield rows, entries // self._per_query, entries % self._per_table

    def candidates(
        self, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and query indices of each distinct pair that collides in any table."""
        for rows, query_idx, _ in self.meetings(buckets):
            pairs = np.sort(rows * self._query_count + query_idx)
            yield np.divmod(pairs[arrays.run_start_mask(pairs)], self._query_count)


def _tune_lsh_params(
    lsh_options: list[CrossPolytopeLSH],
    sample: pa.Table,
    vectors: DataFrame,
    count: int,
    k: int,
    target_recall: float,
) -> tuple[CrossPolytopeLSH, int]:
    """Select the hashes and probes per table that reach ``target_recall`` on the sample.

    The ground truth comes from a single brute-force scan.
    """

    def to_vectors(rows: pa.Table | pa.RecordBatch) -> Vectors:
        return Vectors.of(
            pa.chunked_array(rows["embedding"]).combine_chunks(),
            lsh_options[0].dimension,
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Scores]:
        for batch in (batch.sort_by("vec_id") for batch in batches if len(batch)):
            yield from _score_block(
                query_ids, queries, batch["vec_id"].to_numpy(), to_vectors(batch), k + 1
            )

    if not len(sample) or count < 2:
        return lsh_options[0], 1
    query_ids = sample["vec_id"].to_numpy()
    queries = to_vectors(sample)
    scored = vectors.mapInArrow(
        lambda batches: _prune_to_top_k(score_batches(batches), k + 1), _SCORE_SCHEMA
    )
    ground_truth = vectors.join(
        broadcast(materialize(_rank_top_k(scored.filter("query_id != vec_id"), k))),
        "vec_id",
    ).toArrow()
    true_query_idx = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
    neighbours = to_vectors(ground_truth).units()
    vector_sample = to_vectors(
        _sample_vectors(vectors, _SAMPLE_VECTORS, lsh_options[0].seed + 1)
    ).units()

    def estimate_cost(hashes: CrossPolytopeLSH) -> tuple[float, int]:
        true_buckets = hashes.buckets(neighbours)
        probe_limit = 8
        min_probes = math.inf
        while min_probes == math.inf:
            probe_limit = 4 * probe_limit
            first_hits = np.full(len(true_buckets), math.inf)
            for rows, query_idx, probe_nos in _ProbeIndex(
                hashes, queries, probe_limit
            ).meetings(true_buckets):
                np.minimum.at(
                    first_hits,
                    rows[query_idx == true_query_idx[rows]],
                    probe_nos[query_idx == true_query_idx[rows]],
                )
            min_probes = 1 + np.quantile(first_hits, target_recall, method="higher")
        candidates = _ProbeIndex(hashes, queries, int(min_probes)).candidates(
            hashes.buckets(vector_sample)
        )
        selectivity = sum(len(rows) for rows, _ in candidates) / (
            len(sample) * len(vector_sample)
        )
        log.info(
            "%d bits need %d probes per table and meet %.1f%% of the vectors",
            hashes.bits,
            min_probes,
            100 * selectivity,
        )
        return selectivity * count / _shard_count(
            vectors, count, 1
        ) + _PROBE_COST * hashes.tables * min_probes, int(min_probes)

    best_lsh, (min_cost, probes) = lsh_options[0], estimate_cost(lsh_options[0])
    for lsh in lsh_options[1:]:
        if (estimate := estimate_cost(lsh))[0] >= min_cost:
            break
        best_lsh, (min_cost, probes) = lsh, estimate
    return best_lsh, probes


def _shard_count(vectors: DataFrame, vector_count: int, blocks: int) -> int:
    """Return a shard count that caps shard size and gives every core a task, unless shards would be too small."""
    cores, (min_rows, max_rows) = (
        vectors.sparkSession.sparkContext.defaultParallelism,
        _SHARD_ROWS,
    )
    return max(
        1,
        math.ceil(vector_count / max_rows),
        min(cores // max(1, blocks), vector_count // min_rows),
    )


def _search_index(
    queries: DataFrame,
    index: DataFrame,
    hashes: CrossPolytopeLSH,
    probes: int,
    count: int,
    blocks: int,
    shards: int,
) -> DataFrame:
    """Return scored pairs that include each query's top ``count`` vectors from the buckets it probes."""

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_partitions))

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    query_df = queries.withColumn("block", hash_partition_id(blocks)).withColumn(
        "shard", explode_partition_ids(shards)
    )
    index_df = index.withColumn("shard", hash_partition_id(shards)).withColumn(
        "block", explode_partition_ids(blocks)
    )
    combined = query_df.unionByName(index_df, allowMissingColumns=True).withColumn(
        "task", expr(f"block * {shards} + shard")
    )
    partitioned = combined.repartitionById(
        min(blocks * shards, _MAX_TASKS), (col("task") % _MAX_TASKS).cast("int")
    )
    sorted_df = partitioned.sortWithinPartitions("task", col("buckets").isNotNull())
    return sorted_df.mapInArrow(
        partial(_rerank, hashes=hashes, probes=probes, count=count), _SCORE_SCHEMA
    )


def _rerank(
    batches: Iterator[pa.RecordBatch], hashes: CrossPolytopeLSH, probes: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Score each task's candidates by buffering its queries, which arrive first, and streaming its shard's vectors."""

    def iter_runs() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            tasks = batch["task"].to_numpy()
            is_query = np.asarray(batch["buckets"].is_null())
            for start, end in pairwise(
                [*np.flatnonzero(arrays.run_start_mask(tasks, is_query)), len(batch)]
            ):
                yield (tasks[start], is_query[start]), batch[start:end]

    def score_tasks() -> Iterator[_Scores]:
        query_buffer = {}
        for (task, is_query), runs in groupby(iter_runs(), lambda run: run[0]):
            chunks = (chunk for _, chunk in runs)
            if is_query:
                query_buffer = {task: pa.concat_batches(chunks)}
            elif task in query_buffer:
                yield _score_candidates(
                    query_buffer[task], chunks, hashes, probes, count
                )

    return _prune_to_top_k(score_tasks(), count)


def _score_candidates(
    block: pa.RecordBatch,
    shard: Iterable[pa.RecordBatch],
    hashes: CrossPolytopeLSH,
    probes: int,
    count: int,
) -> _Scores:
    """Return each query's top ``count`` scores among the shard's vectors in the buckets it probes."""
    queries = Vectors.of(block["embedding"], hashes.dimension)
    probe_index = _ProbeIndex(hashes, queries, probes)
    chunk_size = max(1, _CACHED_COMPONENTS // hashes.dimension)
    top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    thresholds = np.full(len(block), -np.inf)
    for batch in shard:
        vectors = Vectors.of(batch["embedding"], hashes.dimension)
        buckets = batch["buckets"].flatten().to_numpy()
        for rows, query_idx in probe_index.candidates(
            buckets.reshape(-1, hashes.tables)
        ):
            scores = np.empty(len(rows))
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                scores[chunk] = queries[query_idx[chunk]].paired_cosines(
                    vectors[rows[chunk]]
                )
            keep_mask = scores >= thresholds[query_idx]
            top_k = _best(
                [
                    top_k,
                    (
                        query_idx[keep_mask],
                        batch["vec_id"].to_numpy()[rows[keep_mask]],
                        scores[keep_mask],
                    ),
                ],
                count,
            )
            is_kth = (
                np.arange(len(top_k[0])) - np.searchsorted(top_k[0], top_k[0])
                == count - 1
            )
            thresholds[top_k[0][is_kth]] = top_k[2][is_kth]
    return block["vec_id"].to_numpy()[top_k[0]], *top_k[1:]


def _score_block(
    query_ids: np.ndarray,
    queries: Vectors,
    block_ids: np.ndarray,
    block: Vectors,
    count: int,
) -> Iterator[_Scores]:
    """Yield each query's top ``count`` scores against a block of vectors, which must be sorted by id."""
    chunk_size = max(1, _MAX_SCORES // len(block_ids))
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_ids), chunk_size)
    ):
        scores = queries[chunk].cosines(block)
        top_idx = np.argsort(-scores, kind="stable")[:, :count]
        repeated_query_ids = np.repeat(query_ids[chunk], top_idx.shape[1])
        yield repeated_query_ids, block_ids[top_idx].ravel(), np.take_along_axis(
            scores, top_idx, 1
        ).ravel()


def _best(chunks: list[_Scores], count: int) -> _Scores:
    """Merge score chunks into the top ``count`` per query, sorted by query and then by descending score."""
    query_ids, vec_ids, scores = map(np.concatenate, zip(*chunks))
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
        < count
    ]
    return query_ids[order], vec_ids[order], scores[order]


def _prune_to_top_k(chunks: Iterable[_Scores], count: int) -> Iterator[pa.RecordBatch]:
    """Prune a task's scores to the top ``count`` per query before the shuffle, one bounded buffer at a time."""
    buffer = []
    size = 0
    column_names = ["query_id", "vec_id", "score"]
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= _MAX_SCORES:
            yield pa.record_batch(list(_best(buffer, count)), column_names)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(_best(buffer, count)), column_names)


def _rank_top_k(scored: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= count)
