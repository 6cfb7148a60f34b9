"""Detect and remove training documents that contain benchmark text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it for every
suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast and searched block by block,
so the corpus is read and indexed once; extra passes are needed only if the benchmark is too large to broadcast.
Shard size scales with benchmark size to keep search cost proportional to indexing cost.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Null and empty texts
produce no words in either input. Words are compared as bytes, so texts need not be valid UTF-8. Documents are
deduplicated with ``corpus.deduplicate_by_key``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
)

from streetmill.llm import arrays
from streetmill.llm.corpus import deduplicate_by_key, exclude_documents
from streetmill.llm.suffix_array import SENTINEL, SuffixArray, SuffixSearch
from streetmill.llm.texts import WordBatch, is_long, make_translation_table
from streetmill.sources.scratch import materialize

# Shard size defaults to the benchmark size, clamped to these bounds. A shard's index takes 25 times its size.
SHARD_BYTES = (4 << 20, 16 << 20)
BLOCK_BYTES = 4 << 20
BLOCKS_PER_PASS = 16

_WORD_RULE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
_HIT_SCHEMA = (
    "doc_id bigint, n_words bigint, spans array<struct<start bigint, end bigint>>, item_ids array<string>, "
    "longest_match bigint, longest_start bigint"
)
_MATCH_SCHEMA = (
    "item_id string, item_start bigint, length bigint, doc_id bigint, doc_start bigint"
)

_Block = list[tuple[str | None, bytes]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The result has ``doc_id``,
    ``n_words``, the word ``spans`` covered by matching windows, the number of covered words ``n_hit``, the sorted
    ``item_ids`` of those windows as strings, and ``contaminated``, which is true if ``n_hit`` is positive and at least
    ``min_percent`` percent of ``n_words``. Item IDs are deduplicated; items with a null ID match but are not listed.
    ``longest_match`` is the word count of the longest match with a single item, at least one window long, and
    ``longest_start`` is the word offset of the first such match. They are 0 and null if nothing matches.

    Long texts are processed in chunks without truncation. Other columns are ignored. An empty corpus returns no rows,
    and an empty benchmark matches nothing.
    """
    hits = _search_corpus(
        docs,
        benchmark,
        partial(_find_window_hits, window=window),
        _HIT_SCHEMA,
        shard_bytes,
        block_bytes,
    )
    per_document = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        sort_array(flatten(collect_list("spans"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        F.max("longest_match").alias("longest_match"),
        F.min(struct(-col("longest_match"), "longest_start"))["longest_start"].alias(
            "longest_start"
        ),
    )
    with_hit_counts = per_document.withColumn("n_hit", _covered_length(col("spans")))
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return with_hit_counts.withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    return exclude_documents(deduplicate_by_key(docs), contaminated.select("doc_id"))


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shard_bytes: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item.

    The result has ``item_id``, ``item_start``, ``length`` and the match's first occurrence: ``doc_id`` and
    ``doc_start``. Lengths and zero-based offsets are in words. Words absent from the corpus produce no row.
    """

    def select_longest(matches: DataFrame) -> DataFrame:
        sort_key = struct((-col("length")).alias("shortness"), "doc_id", "doc_start")
        longest = matches.groupBy("item_id", "item_start").agg(
            F.min(sort_key).alias("best")
        )
        return longest.selectExpr(
            "item_id",
            "item_start",
            "-best.shortness AS length",
            "best.doc_id",
            "best.doc_start",
        )

    return select_longest(
        _search_corpus(
            docs,
            benchmark,
            _find_suffix_matches,
            _MATCH_SCHEMA,
            shard_bytes,
            block_bytes,
            select_longest,
        )
    )


def _covered_length(spans: Column) -> Column:
    """Return the total length of the union of ``spans``, which must be sorted by start."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(total.alias("total"), max_end.alias("reach"))

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.total + max_end - greatest(acc.reach, span.start), max_end
        )

    zero = lit(0).cast("bigint")
    return aggregate(spans, make_state(zero, zero), add_span).total


class _TokenizedBlock:
    """A benchmark block encoded as word IDs. ``room`` holds the length of each suffix in words."""

    def __init__(self, block: _Block):
        self.ids = pa.array([item_id for item_id, _ in block], pa.string())
        words = WordBatch.of(
            pa.array([text for _, text in block], pa.binary()), _WORD_RULE
        )
        encoded = words.column().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy()
        self.bounds = words.bounds
        self.item_of = np.repeat(
            np.arange(len(block), dtype=np.int32), np.diff(self.bounds)
        )
        self.room = (
            self.bounds[self.item_of + 1] - np.arange(len(self.symbols))
        ).astype(np.int32)


class _CorpusShard:
    """Documents, or chunks starting at offsets ``first_words``, sorted by ID and indexed with a suffix array."""

    def __init__(self, docs: pa.RecordBatch):
        docs = docs.sort_by([("doc_id", "ascending"), ("first_word", "ascending")])
        words = WordBatch.of(docs["text"], _WORD_RULE)
        encoded = words.column().dictionary_encode()
        self.doc_ids = docs["doc_id"]
        self.first_words = docs["first_word"].to_numpy()
        self.vocabulary = encoded.dictionary
        self.word_counts = np.diff(words.bounds)
        self.symbols = np.insert(encoded.indices.to_numpy(), words.bounds[1:], SENTINEL)
        self.bounds, self.index = arrays.lengths_to_offsets(
            self.word_counts + 1
        ), SuffixArray(self.symbols)

    def spelled(self, items: _TokenizedBlock) -> np.ndarray:
        """Encode ``items`` with this shard's vocabulary. All out-of-vocabulary words map to one extra symbol."""
        return (
            pc.index_in(items.vocabulary, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()[items.symbols]
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to row indices and word offsets within the original documents."""
        rows = arrays.find_segment_indices(self.bounds, positions)
        return rows, positions - self.bounds[rows] + self.first_words[rows]


_ReportFn = Callable[[_CorpusShard, _TokenizedBlock], pa.RecordBatch]


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    report: _ReportFn,
    schema: str,
    shard_bytes: int | None,
    block_bytes: int,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``report`` to each (corpus shard, benchmark block) pair and ``combine`` to the results of each pass."""
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
    results = []
    blocks = _split_benchmark(benchmark, block_bytes)
    while pass_blocks := list(islice(blocks, BLOCKS_PER_PASS)):
        broadcast_blocks = docs.sparkSession.sparkContext.broadcast(pass_blocks)
        target_bytes = shard_bytes or np.clip(
            sum(len(text) for block in pass_blocks for _, text in block), *SHARD_BYTES
        )
        scan = partial(
            _scan_shards,
            blocks=broadcast_blocks,
            report=report,
            shard_bytes=target_bytes,
        )
        results.append(materialize(combine(texts.mapInArrow(scan, schema))))
        broadcast_blocks.destroy()
    return reduce(DataFrame.unionByName, results)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[_Block]:
    """Yield at least one block of benchmark items. Only a single-item block can exceed ``block_bytes``."""
    items = (
        benchmark.filter("text IS NOT NULL")
        .selectExpr("string(item_id)", "binary(text)")
        .distinct()
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(str(item_id).encode()) + len(text)
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_bytes
    yield block


def _scan_shards(
    batches: Iterator[pa.RecordBatch],
    blocks: Broadcast,
    report: _ReportFn,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    benchmark = list(map(_TokenizedBlock, blocks.value))
    # This overlap guarantees that every match in a long text is fully contained in at least one chunk.
    overlap = max(items.room.max(initial=1) for items in benchmark) - 1
    for shard in map(
        _CorpusShard, _rebatch_by_size(_chunk_documents(batches, overlap), shard_bytes)
    ):
        yield from (report(shard, items) for items in benchmark)


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.binary(), "first_word": pa.int64()}
    )
    for batch in arrays.split_batches_by_size(batches, "text"):
        long_mask = is_long(batch["text"])
        yield pa.record_batch(
            [
                *batch.filter(~long_mask).columns,
                np.zeros(np.count_nonzero(~long_mask), np.int64),
            ],
            schema,
        )
        for row in np.flatnonzero(long_mask):
            for first_word, chunk in WordBatch.pieces(
                batch["text"][row].as_buffer().to_pybytes(), overlap, _WORD_RULE
            ):
                yield pa.record_batch(
                    [batch["doc_id"][row : row + 1], [chunk], [first_word]], schema
                )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``shard_bytes`` of text, regardless of input batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        *full_batches, remainder = arrays.split_batches_by_size(
            [pa.concat_batches([*pending, batch])], "text", shard_bytes
        )
        yield from full_batches
        pending = [remainder]
    yield from pending


def _find_window_hits(
    shard: _CorpusShard, items: _TokenizedBlock, window: int
) -> pa.RecordBatch:
    """Return each document's matching window spans, matched item IDs and longest match."""
    required_lengths = np.minimum(np.diff(items.bounds), window)[items.item_of]
    query = shard.spelled(items)
    search = SuffixSearch(shard.index, query, items.room)
    match_lengths, intervals = search.longest(
        required_lengths
        * (search.may_reach(required_lengths) & (required_lengths <= items.room))
    )
    is_match = match_lengths == required_lengths
    # Identical windows share a suffix array interval, so deduplicate them to list their occurrences only once.
    windows, window_indices = np.unique(
        np.vstack([intervals, required_lengths])[:, is_match],
        axis=1,
        return_inverse=True,
    )
    interval_starts, interval_ends, lengths = windows
    hit_windows = np.repeat(np.arange(len(lengths)), interval_ends - interval_starts)
    positions = shard.index.order[arrays.ranges(interval_starts, interval_ends)]
    rows, starts = shard.locate(positions)
    run_lengths = _compute_match_lengths(
        shard,
        positions,
        lengths[hit_windows],
        query,
        items,
        np.unique(items.item_of[is_match]),
    )
    longest = _longest_match_per_row(
        len(shard.doc_ids),
        rows,
        starts,
        np.where(run_lengths >= window, run_lengths, lengths[hit_windows]),
    )
    spans = arrays.build_span_array(
        len(shard.doc_ids),
        *arrays.merge_spans(rows, starts, starts + lengths[hit_windows]),
    )

    window_indices, item_indices = np.unique(
        [window_indices.ravel(), items.item_of[is_match]], axis=1
    )
    item_bounds = np.searchsorted(window_indices, np.arange(len(lengths) + 1))
    rows, hit_windows = np.divmod(
        np.unique(rows * len(lengths) + hit_windows), len(lengths)
    )
    item_ids = [[] for _ in range(len(shard.doc_ids))]
    for start, end in pairwise(
        [*np.flatnonzero(arrays.run_start_mask(rows)), len(rows)]
    ):
        matched_items = item_indices[
            arrays.ranges(
                item_bounds[hit_windows[start:end]],
                item_bounds[hit_windows[start:end] + 1],
            )
        ]
        item_ids[rows[start]] = (
            items.ids.take(np.unique(matched_items)).drop_null().to_pylist()
        )
    doc_columns = {
        "doc_id": shard.doc_ids,
        "n_words": shard.first_words + shard.word_counts,
        "spans": spans,
    }
    return pa.record_batch(
        doc_columns | {"item_ids": pa.array(item_ids, pa.list_(pa.string()))} | longest
    )


def _compute_match_lengths(
    shard: _CorpusShard,
    positions: np.ndarray,
    window_lengths: np.ndarray,
    query: np.ndarray,
    items: _TokenizedBlock,
    matched_items: np.ndarray,
) -> np.ndarray:
    """Return the longest match length at each window hit by indexing the matched items and querying with shard text."""
    _, starts, ends = arrays.merge_spans(
        np.zeros_like(positions), positions, positions + window_lengths
    )
    hit_positions = arrays.ranges(starts, ends)
    item_lengths = np.diff(items.bounds)[matched_items]
    item_words = query[
        arrays.ranges(items.bounds[matched_items], items.bounds[matched_items + 1])
    ]
    index = SuffixArray(np.insert(item_words, np.cumsum(item_lengths), SENTINEL))
    suffix_lengths = np.repeat(ends, ends - starts) - hit_positions
    lengths, _ = SuffixSearch(
        index, shard.symbols[hit_positions], suffix_lengths
    ).longest(suffix_lengths)
    return lengths[np.searchsorted(hit_positions, positions)]


def _longest_match_per_row(
    row_count: int, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.Array]:
    order = np.lexsort([starts, -lengths, rows])
    best = order[arrays.run_start_mask(rows[order])]
    longest_lengths, longest_starts = np.zeros((2, row_count), np.int64)
    longest_lengths[rows[best]], longest_starts[rows[best]] = (
        lengths[best],
        starts[best],
    )
    return {
        "longest_match": pa.array(longest_lengths),
        "longest_start": pa.array(longest_starts, mask=longest_lengths == 0),
    }


def _find_suffix_matches(shard: _CorpusShard, items: _TokenizedBlock) -> pa.RecordBatch:
    """Return the length and first occurrence of each benchmark suffix's longest match in the shard."""
    lengths, intervals = SuffixSearch(
        shard.index, shard.spelled(items), items.room
    ).longest(items.room)
    matched = np.flatnonzero(lengths)
    rows, starts = shard.locate(
        arrays.range_minima(shard.index.order.astype(np.int32), *intervals[:, matched])
    )
    item_indices = items.item_of[matched]
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_indices),
            "item_start": matched - items.bounds[item_indices],
            "length": lengths[matched],
            "doc_id": shard.doc_ids.take(rows),
            "doc_start": starts,
        }
    )
