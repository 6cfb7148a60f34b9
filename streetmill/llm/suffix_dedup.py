"""Exact substring deduplication using suffix arrays and longest common prefix (LCP) arrays.

The corpus is split into fragments so that equal substrings land in the same shard (see ``fragments``). Each shard is a
collection of short strings whose Burrows-Wheeler transform, suffix array and LCP array are built column by column
(see ``bwt``). Only the first occurrence of each long byte string is kept.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetmill.llm import arrays, bwt
from streetmill.llm.corpus import deduplicate_by_key
from streetmill.llm.fragments import (
    MAX_VARIANTS,
    maximal_spans,
    find_shared_fragments,
    find_spans_by_shard,
    to_document_spans,
    with_spans,
)
from streetmill.llm.texts import ByteBatch, range_hashes
from streetmill.sources.scratch import shared_folder

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 20,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset, and may overlap. The result has ``doc_id``, ``n_bytes``,
    the maximal removed ``spans``, and the ``kept`` bytes, which may end inside a UTF-8 character. Null text is treated
    as empty. See ``corpus.deduplicate_by_key`` for how document ids are handled.

    Long texts are processed in chunks, without truncation. Other columns are ignored, and empty input yields no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
    shared_fragments = find_shared_fragments(
        texts, ByteBatch, min_bytes, max(1, min_bytes // 3), max_variants
    )
    find_spans = partial(
        _find_duplicate_spans,
        min_bytes=min_bytes,
        new_file=_make_temp_file_factory(docs.sparkSession),
    )
    return with_spans(
        texts, find_spans_by_shard(shared_fragments, find_spans, shard_bytes)
    ).mapInArrow(_cut, _RESULT_SCHEMA)


def _make_temp_file_factory(spark: SparkSession) -> Callable[[], BinaryIO]:
    """Return a factory for anonymous temporary files in the shared folder, which are deleted when the task ends.

    If that folder is not on a mounted filesystem, Python cannot open files in it. The indexing passes then fall back
    to in-memory buffers, which use four times the shard size.
    """
    folder_url = urlsplit(shared_folder(spark))
    scheme = (
        folder_url.scheme
        or urlsplit(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )
    return (
        partial(tempfile.TemporaryFile, dir=folder_url.path)
        if scheme == "file"
        else io.BytesIO
    )


def _find_duplicate_spans(
    shard: pa.RecordBatch, min_bytes: int, new_file: Callable[[], BinaryIO]
) -> pa.RecordBatch:
    is_anchor_start = arrays.run_start_mask(shard["anchor"].to_numpy())
    is_singleton = (
        is_anchor_start & np.roll(is_anchor_start, -1) & ~np.asarray(shard["periodic"])
    )
    # Sort so that positions in the collection follow corpus order.
    shard = shard.filter(~is_singleton).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    contents = ByteBatch.of(shard["content"])
    rows, starts, ends = _trim_unique_ends(contents, min_bytes)
    trimmed = contents.cut(starts, ends).dictionary_encode()
    starts = starts - contents.bounds[rows]
    ends = ends - contents.bounds[rows]
    # Index only the first occurrence of each trimmed fragment. Later occurrences are duplicates in their entirety.
    is_first = arrays.run_start_mask(np.maximum.accumulate(trimmed.indices.to_numpy()))
    distinct_fragments = ByteBatch.of(trimmed.dictionary)

    index = bwt.index_collection(distinct_fragments, new_file)
    is_run_start = index.common < min_bytes
    first_positions = np.minimum.reduceat(index.suffixes, np.flatnonzero(is_run_start))
    duplicate_positions = np.sort(
        index.suffixes[index.suffixes != first_positions[np.cumsum(is_run_start) - 1]]
    )
    fragment_indices = arrays.find_segment_indices(
        distinct_fragments.bounds, duplicate_positions
    )
    span_starts = (
        duplicate_positions
        + (starts[is_first] - distinct_fragments.bounds[:-1])[fragment_indices]
    )
    spans = [rows[is_first][fragment_indices], span_starts, span_starts + min_bytes]
    return to_document_spans(
        shard,
        *np.hstack([spans, [rows[~is_first], starts[~is_first], ends[~is_first]]]),
    )


def _trim_unique_ends(
    contents: ByteBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trim fragment ends that cannot be duplicates and return the row, start and end of each non-empty remainder.

    A window cannot be a duplicate if either of its halves occurs only once in the shard. Indexing time is quadratic
    in string length, so it pays to trim first.
    """
    half_size = (min_bytes + 1) // 2
    half_starts = arrays.ranges(
        contents.bounds[:-1], contents.bounds[1:] - half_size + 1
    )
    hash_ids = (
        pa.array(range_hashes(contents.data, half_starts, half_starts + half_size))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_shared = np.zeros(len(contents.data), bool)
    is_shared[half_starts] = np.bincount(hash_ids)[hash_ids] > 1
    window_starts = arrays.ranges(
        contents.bounds[:-1], contents.bounds[1:] - min_bytes + 1
    )
    window_starts = window_starts[
        is_shared[window_starts] & is_shared[window_starts + min_bytes - half_size]
    ]
    bounds = np.searchsorted(window_starts, contents.bounds)
    rows = np.flatnonzero(np.diff(bounds))
    return (
        rows,
        window_starts[bounds[rows]],
        window_starts[bounds[rows + 1] - 1] + min_bytes,
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in arrays.split_batches_by_size(batches, "text"):
        texts = ByteBatch.of(docs["text"])
        rows, starts, ends = maximal_spans(docs["spans"])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "spans": arrays.build_span_array(len(docs), rows, starts, ends),
                "kept": texts.without(
                    rows, texts.bounds[rows] + starts, texts.bounds[rows] + ends
                ).cast(pa.binary()),
            }
        )
