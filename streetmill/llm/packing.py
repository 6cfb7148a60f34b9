"""Pack tokenised documents into fixed-length sequences using first-fit decreasing bin packing (Johnson, 1974).

A document is split only if it exceeds the sequence length. Documents are randomly assigned to groups of bounded size,
and each group is packed independently, which costs at most one half-empty sequence per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from streetmill.llm import arrays
from streetmill.llm.corpus import deduplicate_by_key
from streetmill.llm.texts import binary_array
from streetmill.llm.tokens import ID_TYPE, get_encoder, broadcast_vocabulary

DEFAULT_SEQUENCE_LENGTH = 2_048

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_GROUP_SHIFT = 32


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 1,
    **pack_options: int,
) -> DataFrame:
    """Run ``chunk_documents``, then assign each chunk a ``sequence_id`` and ``offset`` with ``pack_chunks``."""
    chunks = chunk_documents(docs, vocabulary, capacity=capacity, end_id=end_id)
    return pack_chunks(chunks, docs.count(), capacity=capacity, **pack_options)


def chunk_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, its token offset ``start``, its ``length``, the document's token count ``doc_tokens``
    and its ``ids`` as little-endian uint32 values. A null or empty text produces one chunk containing only the end
    id. Invalid UTF-8 is decoded as U+FFFD. See ``corpus.deduplicate_by_key`` for how document ids are handled.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
    vocab_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)
    return texts.mapInArrow(
        partial(_chunk_batches, vocabulary=vocab_bc, capacity=capacity, end_id=end_id),
        _CHUNK_SCHEMA,
    )


def pack_chunks(
    pieces: DataFrame,
    doc_count: int,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    group_docs: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the chunks of about ``doc_count`` documents, preserving other columns.

    Chunks are contiguous within a sequence, starting at offset 0. Ties in length are broken by ``doc_id`` and
    ``start``, so the result does not depend on partitioning. Sequence ids are not consecutive.
    """
    num_groups = max(1, -(-doc_count // group_docs))
    group_id = pmod(xxhash64("doc_id", lit(seed)), lit(num_groups))
    grouped = pieces.drop("sequence_id", "offset").withColumn(
        "sequence_id", shiftleft(group_id, _GROUP_SHIFT)
    )
    # Groups are evenly sized, so round-robin assignment balances partitions better than hashing them again.
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = grouped.repartitionById(num_partitions, group_id.cast("int"))
    ordered = partitioned.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "start"
    )
    return ordered.mapInArrow(
        partial(_place, capacity=capacity),
        StructType([*grouped.schema]).add("offset", "long"),
    )


def to_sequences(
    placed: DataFrame, *, capacity: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with ``sequence_id``, ``n_tokens``, ``pieces`` and ``ids``.

    The concatenated ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk.ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = rpad(
        ids, ID_TYPE.itemsize * padded_length, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    chunk_metadata = transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return sequences.withColumns({"ids": padded_ids, "pieces": chunk_metadata})


class TournamentTree:
    """Binary tree whose leaves are bins and whose nodes store the maximum free capacity in their subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the first bin it fits in, in logarithmic time. Return the bin index and offset."""
        if length > self._capacity:
            raise ValueError(
                f"a piece of {length} tokens exceeds the capacity of {self._capacity}"
            )
        if self._room[1] < length:
            self._double()
        max_free = self._room
        num_bins = len(self._room) // 2
        node = 1
        while node < num_bins:
            node = 2 * node + (max_free[2 * node] < length)
        placement = node - num_bins, self._capacity - max_free[node]
        max_free[node] -= length
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        return placement

    def _double(self) -> None:
        num_bins = len(self._room) // 2
        max_free = self._room = (
            [0] * (2 * num_bins) + self._room[num_bins:] + [self._capacity] * num_bins
        )
        for node in range(2 * num_bins - 1, 0, -1):
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.split_batches_by_size(batches, "text"):
        ids, offsets = get_encoder(vocabulary).encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
        starts = capacity * arrays.ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": binary_array(
                    ids, ID_TYPE.itemsize * arrays.lengths_to_offsets(lengths)
                ).cast(pa.binary()),
            }
        )


def _place(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of chunks sorted by group and descending length, tracking only the current group's free space."""
    current_group, bins = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        for row, (group, length) in enumerate(
            zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
        ):
            if group != current_group:
                current_group = group
                bins = TournamentTree(capacity)
            bin_index, offset = bins.place(length)
            placements[:, row] = group + bin_index, offset
        yield pa.record_batch(
            [*batch.columns[:-1], *placements], [*batch.column_names, "offset"]
        )
