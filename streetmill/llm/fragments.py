"""Partition a corpus to co-locate identical windows, so that small independent indexes can find all duplicates.

A window's *anchor* is its substring with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Identical windows have the same anchor, and adjacent windows usually do. A *fragment* is the text covered by a run
of windows with the same anchor. Each window therefore belongs to exactly one fragment, and all its occurrences are
in fragments with the same anchor. Hashes only select candidates, so collisions affect runtime but not correctness.

Text whose anchor is unique in the corpus cannot be duplicated and is never copied into a fragment. An anchor shared
by too many distinct fragments is replaced by longer anchors, up to the full window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lag,
    lead,
    lit,
    struct,
    xxhash64,
)

from streetmill.llm import arrays
from streetmill.llm import texts as text_arrays
from streetmill.llm.corpus import materialize_and_clean_shuffles
from streetmill.llm.texts import ByteBatch, WordBatch, range_hashes
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.sources.scratch import materialize_with_count

Unit = type[ByteBatch] | type[WordBatch]

MAX_VARIANTS = 1_024
SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"

_ANCHOR_SCHEMA = "doc_id bigint, start int, offset int, length int, anchor bigint, periodic boolean, lane int"
_FRAGMENT_SCHEMA = (
    "doc_id bigint, start int, length int, anchor bigint, periodic boolean, content binary, "
    "has_copy boolean, is_copy boolean"
)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_BATCH_BYTES = 128 << 10


def find_shared_fragments(
    texts: DataFrame,
    unit: Unit,
    window: int,
    anchor_length: int,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Return fragments covering every repeated window of ``window`` bytes or words in (doc_id, text).

    Each has ``doc_id``, ``start``, ``length``, ``anchor`` and ``content``. An anchor has at most ``max_variants``
    distinct contents. ``periodic`` fragments may contain internal repeats. Identical fragments extracted by one task
    are flagged ``has_copy``, and all but the first ``is_copy``, to avoid shuffling large numbers of duplicates.
    """
    chunks = _chunk_documents(texts, unit, window).withColumn("has_copy", lit(False))
    results = []
    for length in sorted(
        {anchor_length, window - (window - anchor_length) // 6, window}
    ):
        fragments = _extract_shared_fragments(chunks, unit, window, length)
        anchor_stats = compute_anchor_stats(fragments.filter("NOT is_copy"))
        skewed_anchors, count = materialize_with_count(
            anchor_stats.filter(col("variants") > max_variants).select("anchor")
        )
        if not count or length == window:
            return reduce(DataFrame.unionByName, results, fragments)
        skewed_anchors = broadcast_if_few_rows(skewed_anchors, count)
        originals = fragments.filter("NOT is_copy")
        results += [
            fragments.filter("is_copy"),
            originals.join(skewed_anchors, "anchor", "left_anti"),
        ]
        chunks = originals.join(skewed_anchors, "anchor", "left_semi").select(
            chunks.columns
        )


def compute_anchor_stats(fragments: DataFrame) -> DataFrame:
    """Compute each anchor's fragment count (``uses``), number of distinct ``variants`` and their total ``length``."""
    variants = fragments.groupBy("anchor", "length", xxhash64("content")).count()
    return variants.groupBy("anchor").agg(
        F.sum("count").alias("uses"),
        F.count("*").alias("variants"),
        F.sum("length").alias("length"),
    )


def find_spans_by_shard(
    fragments: DataFrame,
    find_spans: Callable[[pa.RecordBatch], pa.RecordBatch],
    shard_length: int,
) -> DataFrame:
    """Apply ``find_spans`` to shards of about ``shard_length`` and return ``SPAN_SCHEMA`` rows.

    An anchor is never split across shards. A shard contains only the first corpus occurrence of each content, flagged
    ``has_copy`` if it has duplicates. The duplicates match in full, so they are emitted directly as spans.
    """
    window_spec = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    equals_previous, equals_next = (
        offset_fn("content").over(window_spec).eqNullSafe(col("content"))
        for offset_fn in (lag, lead)
    )
    flagged = fragments.filter("NOT is_copy").withColumns(
        {"is_copy": equals_previous, "has_copy": col("has_copy") | equals_next}
    )
    scan = partial(_scan_shards, find_spans=find_spans, shard_length=shard_length)
    duplicate_spans = fragments.filter("is_copy").selectExpr(
        "doc_id", "start", "start + length AS end"
    )
    return (
        flagged.sortWithinPartitions("anchor")
        .mapInArrow(scan, SPAN_SCHEMA)
        .union(duplicate_spans)
    )


def to_document_spans(
    fragments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge fragment-relative spans and convert them to document-relative ``SPAN_SCHEMA`` rows."""
    rows, starts, ends = arrays.merge_spans(rows, starts, ends)
    offsets = fragments["start"].to_numpy().astype(np.int64)[rows]
    return pa.record_batch(
        {
            "doc_id": fragments["doc_id"].take(rows),
            "start": offsets + starts,
            "end": offsets + ends,
        }
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's ``spans`` as an array, or null if it has none. The text length bounds the array size."""
    spans_by_doc = materialize_and_clean_shuffles(
        spans.groupBy("doc_id").agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return texts.join(spans_by_doc, "doc_id", "left")


def maximal_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the span arrays from ``with_spans`` and return the row, start and end of each maximal span."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return arrays.merge_spans(
        rows, *(field.to_numpy() for field in spans.flatten().flatten())
    )


def _chunk_documents(texts: DataFrame, unit: Unit, window: int) -> DataFrame:
    """Return (doc_id, start, content) rows, splitting long documents into chunks that overlap by ``window - 1``."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            for start, chunk in unit.pieces(doc["content"][0].as_py(), window - 1):
                yield pa.record_batch([doc["doc_id"], [start], [chunk]], doc.schema)

    docs = texts.selectExpr("doc_id", "0 AS start", "CAST(text AS BINARY) AS content")
    is_long = F.length("content") > text_arrays.PIECE_BYTES
    chunks, count = materialize_with_count(
        docs.filter(is_long).mapInArrow(split_into_chunks, docs.schema)
    )
    return docs.filter(~is_long).union(chunks) if count else docs


def _extract_shared_fragments(
    chunks: DataFrame, unit: Unit, window: int, anchor_length: int
) -> DataFrame:
    """Find repeated anchors by shuffling them without their text, then join back to extract only their fragments."""
    anchors = chunks.mapInArrow(
        partial(_list_anchors, unit=unit, window=window, anchor_length=anchor_length),
        _ANCHOR_SCHEMA,
    )
    window_spec = Window.partitionBy("anchor", greatest("lane", lit(1)))
    shared_anchors = anchors.withColumn("met", F.count("*").over(window_spec)).filter(
        "lane > 0 OR met > 1"
    )
    slices = collect_list(struct("offset", "length", "anchor", "periodic")).alias(
        "cuts"
    )
    slices_by_chunk = materialize_and_clean_shuffles(
        shared_anchors.groupBy("doc_id", "start").agg(slices)
    )
    return materialize_and_clean_shuffles(
        chunks.join(slices_by_chunk, ["doc_id", "start"]).mapInArrow(
            partial(_extract_fragments, unit=unit), _FRAGMENT_SCHEMA
        )
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], unit: Unit, window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per fragment, with a salt (``lane``) that prevents frequent anchors from causing skew.

    Salt 0 marks an anchor seen once in its batch. Any other anchor is known to repeat: its first row gets salt 1 and
    is grouped with salt 0 rows from other batches, while its remaining rows need no grouping and get distinct salts.
    """
    for batch in filter(len, batches):
        sub_batches = arrays.split_batches_by_size(
            [batch], "content", _HASH_BATCH_BYTES
        )
        anchors = pa.concat_batches(
            [
                _compute_anchors(chunks, unit, window, anchor_length)
                for chunks in sub_batches
            ]
        )
        _, first_indices, counts = np.unique(
            anchors["anchor"].to_numpy(), return_index=True, return_counts=True
        )
        is_known_repeat = np.asarray(pc.or_(anchors["periodic"], anchors["has_copy"]))
        salts = np.arange(2, len(anchors) + 2, dtype=np.int32)
        salts[first_indices] = (counts > 1) | is_known_repeat[first_indices]
        yield anchors.drop_columns("has_copy").append_column("lane", pa.array(salts))


def _compute_anchors(
    chunks: pa.RecordBatch, unit: Unit, window: int, anchor_length: int
) -> pa.RecordBatch:
    texts = unit.of(chunks["content"])
    codes = texts.codes()
    runs = [
        _anchor_runs(
            codes[start : start + _HASH_BATCH_BYTES + window - 1],
            start,
            window,
            anchor_length,
        )
        for start in range(0, len(codes) + 1, _HASH_BATCH_BYTES)
    ]
    run_starts, anchor_positions, run_anchors = map(np.concatenate, zip(*runs))
    is_new = arrays.run_start_mask(anchor_positions)
    run_starts = run_starts[is_new]
    run_anchors = run_anchors[is_new]

    # Runs cover the concatenated texts. Split them at text boundaries and drop windows that cross a boundary.
    starts = np.union1d(run_starts, texts.bounds[:-1][np.diff(texts.bounds) >= window])
    rows = arrays.find_segment_indices(texts.bounds, starts)
    limits = texts.bounds[rows + 1] - window + 1
    starts, rows, limits = (
        values[starts < limits] for values in (starts, rows, limits)
    )
    anchors = run_anchors[arrays.find_segment_indices(run_starts, starts)]
    offsets = starts - texts.bounds[rows]

    # In periodic text the same anchor recurs every few symbols. Merge these runs into groups of about one window.
    group_starts = np.flatnonzero(
        arrays.run_start_mask(rows, anchors, offsets // window)
    )
    ends = np.minimum(
        np.append(starts[group_starts], len(codes))[1:], limits[group_starts]
    )
    anchor_columns = {
        "offset": offsets[group_starts].astype(np.int32),
        "length": (ends - starts[group_starts] + window - 1).astype(np.int32),
        "anchor": anchors[group_starts].view(np.int64),
        "periodic": np.diff(group_starts, append=len(starts)) > 1,
    }
    return pa.record_batch(
        {
            name: chunks[name].take(rows[group_starts])
            for name in ("doc_id", "start", "has_copy")
        }
        | anchor_columns
    )


def _anchor_runs(
    codes: np.ndarray, base_offset: int, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor position and anchor hash of each run of windows that share an anchor."""
    if len(codes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = range_hashes(
        codes, slice(None, -anchor_length), slice(anchor_length, None)
    )
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    num_candidates = window - anchor_length + 1
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    run_starts = np.flatnonzero(arrays.run_start_mask(minima))
    anchor_positions = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
    return (
        base_offset + run_starts,
        base_offset + anchor_positions,
        hashes[anchor_positions],
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], unit: Unit
) -> Iterator[pa.RecordBatch]:
    """Extract the requested fragments and flag duplicates. Duplicated fragments are also compared with the next batch."""
    carryover = []
    for chunks in arrays.split_batches_by_size(batches, "content"):
        current = _slice_fragments(chunks, unit)
        combined = pa.concat_batches([current, *carryover])
        order = np.lexsort([combined["start"], combined["doc_id"]])
        combined = combined.take(order)
        # Dictionary encoding assigns IDs in order of first occurrence.
        variant_ids = combined["content"].dictionary_encode().indices.to_numpy()
        has_copy = np.bincount(variant_ids)[variant_ids] > 1
        is_copy = ~arrays.run_start_mask(np.maximum.accumulate(variant_ids))
        carryover = [combined.filter(has_copy & ~is_copy)]
        flagged = combined.drop_columns("has_copy").append_column(
            "has_copy", pc.or_(combined["has_copy"], has_copy)
        )
        yield flagged.append_column("is_copy", pa.array(is_copy)).filter(
            order < len(current)
        )


def _slice_fragments(chunks: pa.RecordBatch, unit: Unit) -> pa.RecordBatch:
    texts = unit.of(chunks["content"])
    slices = pa.RecordBatch.from_struct_array(chunks["cuts"].flatten())
    rows = np.repeat(np.arange(len(chunks)), chunks["cuts"].value_lengths().to_numpy())
    starts = texts.bounds[rows] + slices["offset"].to_numpy()
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].take(rows),
            "start": pc.add(chunks["start"].take(rows), slices["offset"]),
            **{name: slices[name] for name in ("length", "anchor", "periodic")},
            "content": texts.cut(starts, starts + slices["length"].to_numpy()).cast(
                pa.binary()
            ),
            "has_copy": chunks["has_copy"].take(rows),
        }
    )


def _scan_shards(
    batches: Iterator[pa.RecordBatch],
    find_spans: Callable[[pa.RecordBatch], pa.RecordBatch],
    shard_length: int,
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        duplicates = batch.filter(batch["is_copy"])
        yield to_document_spans(
            duplicates,
            np.arange(len(duplicates)),
            np.zeros(len(duplicates), np.int64),
            duplicates["length"].to_numpy(),
        )
        originals = pa.concat_batches(
            [*pending, batch.filter(pc.invert(batch["is_copy"]))]
        )
        anchor_starts = np.flatnonzero(
            arrays.run_start_mask(originals["anchor"].to_numpy())
        )
        shard_ids = (
            arrays.lengths_to_offsets(originals["length"].to_numpy())[anchor_starts]
            // shard_length
        )
        start = 0
        for end in anchor_starts[arrays.run_start_mask(shard_ids)][1:].tolist():
            yield find_spans(originals[start:end])
            start = end
        pending = [originals[start:]]
    yield from map(find_spans, filter(len, pending))
