"""Remove all occurrences of long repeated word sequences using matching statistics on suffix automata.

The corpus is matched against itself. It is split into fragments so that identical sequences are co-located (see
``fragments``), and each shard of distinct fragments is indexed by an automaton that accepts its repeated substrings.
Fragments are streamed through their shard's automaton, and every maximal match that is long enough is removed.

Automata for hot shards are broadcast, so the most widely shared text is matched without a shuffle. The broadcast is
capped so it cannot grow with the corpus; the remaining fragments are shuffled to the task that builds their automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from streetmill.llm import arrays, suffix_automaton
from streetmill.llm.corpus import deduplicate_by_key
from streetmill.llm.fragments import (
    MAX_VARIANTS,
    SPAN_SCHEMA,
    compute_anchor_stats,
    maximal_spans,
    find_shared_fragments,
    find_spans_by_shard,
    to_document_spans,
    with_spans,
)
from streetmill.llm.suffix_automaton import SuffixAutomaton
from streetmill.llm.texts import ByteBatch, WordBatch, is_long

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, spans array<struct<start bigint, end bigint>>, text binary"


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 35,
    shard_words: int = 50_000,
    broadcast_words: int = 1_000_000,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also occurs elsewhere in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences may be in the same document
    and may overlap. The result has ``doc_id``, ``n_words``, the maximal removed word ``spans``, and the remaining
    ``text``, in which retained words keep their trailing whitespace. Null text is treated as empty. See
    ``corpus.deduplicate_by_key`` for how document ids are handled.

    The broadcast automata cover at most ``broadcast_words`` words, at up to 52 bytes each plus the vocabulary.

    Long texts are processed in chunks without truncation. Other columns are ignored, and empty input produces no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
    fragments = find_shared_fragments(
        texts, WordBatch, min_words, max(1, min_words // 4), max_variants
    )
    sharded = fragments.join(
        _assign_hot_anchor_shards(fragments, min_words, shard_words, broadcast_words),
        "anchor",
        "left",
    )
    hot_df = sharded.filter("shard IS NOT NULL")
    cold_df = sharded.filter("shard IS NULL").drop("shard")

    automata = docs.sparkSession.sparkContext.broadcast(_build_automata(hot_df))
    hot_spans = hot_df.mapInArrow(
        partial(_match_batches, automata=automata, min_words=min_words), SPAN_SCHEMA
    )
    cold_spans = find_spans_by_shard(
        cold_df,
        lambda shard: _find_long_matches(shard, *_index(shard), min_words),
        shard_words,
    )
    deduplicated = with_spans(texts, hot_spans.union(cold_spans)).mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _assign_hot_anchor_shards(
    fragments: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Assign a ``shard`` to the most frequent anchors until their distinct fragments fill the broadcast budget."""
    hot_anchors = (
        compute_anchor_stats(fragments)
        .orderBy(desc("uses"), "anchor")
        .limit(broadcast_words // min_words)
    )
    stats = hot_anchors.toArrow()
    totals = np.cumsum(stats["length"].to_numpy())
    shard_map = pa.table(
        {"anchor": stats["anchor"], "shard": totals // shard_words}
    ).filter(totals <= broadcast_words)
    return broadcast(
        fragments.sparkSession.createDataFrame(shard_map, "anchor bigint, shard bigint")
    )


def _build_automata(hot_df: DataFrame) -> pa.Table:
    """Build the automata on the executors and collect them as one row per shard."""

    def build_shard_automaton(rows: pa.Table) -> pa.Table:
        vocabulary, automaton = _index(pa.concat_batches(rows.to_batches()))
        vocabulary_column = pa.ListArray.from_arrays(
            [0, len(vocabulary)], vocabulary.cast(pa.binary())
        )
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "vocabulary": vocabulary_column,
                **automaton.to_row(),
            }
        )

    fragments = hot_df.groupBy("shard", "content").agg(
        expr("count(*) > 1 OR any(has_copy)").alias("has_copy")
    )
    schema = (
        f"shard bigint, vocabulary array<binary>, {suffix_automaton.AUTOMATON_SCHEMA}"
    )
    return (
        fragments.groupBy("shard").applyInArrow(build_shard_automaton, schema).toArrow()
    )


def _index(fragments: pa.RecordBatch) -> tuple[pa.Array, SuffixAutomaton]:
    """Build a vocabulary and a repeated-substring automaton from distinct fragments, accounting for their copies."""
    words = WordBatch.of(fragments["content"])
    encoded = words.column().dictionary_encode()
    separator = len(encoded.dictionary)
    automaton, states = SuffixAutomaton.build(
        np.insert(encoded.indices.to_numpy(), words.bounds[1:], separator)
    )
    is_duplicated = np.repeat(
        np.asarray(fragments["has_copy"]), np.diff(words.bounds) + 1
    )
    return encoded.dictionary, automaton.of_repeats(states[is_duplicated])


def _find_long_matches(
    fragments: pa.RecordBatch,
    vocabulary: pa.Array,
    automaton: SuffixAutomaton,
    min_words: int,
) -> pa.RecordBatch:
    words = WordBatch.of(fragments["content"])
    symbols = (
        pc.index_in(words.column(), vocabulary.cast(pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    lengths = automaton.matching_statistics(symbols, words.bounds)
    last_word_indices = np.flatnonzero(
        (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
    )
    rows = arrays.find_segment_indices(words.bounds, last_word_indices)
    ends = last_word_indices + 1 - words.bounds[rows]
    return to_document_spans(fragments, rows, ends - lengths[last_word_indices], ends)


def _match_batches(
    batches: Iterator[pa.RecordBatch], automata: Broadcast, min_words: int
) -> Iterator[pa.RecordBatch]:
    table = automata.value
    for batch in batches:
        for shard in pc.unique(batch["shard"]):
            row = pc.index(table["shard"], shard).as_py()
            vocabulary = table["vocabulary"][row].values
            automaton = SuffixAutomaton.from_row(table, row)
            yield _find_long_matches(
                batch.filter(pc.equal(batch["shard"], shard)),
                vocabulary,
                automaton,
                min_words,
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in arrays.split_batches_by_size(batches, "text"):
        text_bytes, (rows, starts, ends) = ByteBatch.of(docs["text"]), maximal_spans(
            docs["spans"]
        )
        word_counts, offsets = _locate_words(
            docs["text"], rows, np.array([starts, ends])
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": word_counts,
                "spans": arrays.build_span_array(len(docs), rows, starts, ends),
                "text": text_bytes.without(
                    rows, *(text_bytes.bounds[rows] + offsets)
                ).cast(pa.binary()),
            }
        )


def _locate_words(
    texts: pa.Array, rows: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the byte offset, within its text, of each word index in the given rows.

    An index one past the last word maps to the end of the text.
    """

    def locate(
        batch: pa.Array, rows: np.ndarray | int, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        text_bytes = ByteBatch.of(batch)
        words = WordBatch.of(batch)
        starts = np.append(words.origins, len(text_bytes.data)).take(
            words.bounds[rows] + word_indices, mode="clip"
        )
        return (
            np.diff(words.bounds),
            np.minimum(starts, text_bytes.bounds[rows + 1]) - text_bytes.bounds[rows],
        )

    long_mask = is_long(texts)
    counts, offsets = locate(
        texts.take(pa.array(np.arange(len(texts)), mask=long_mask)), rows, word_indices
    )
    for row in np.flatnonzero(long_mask):
        byte_pos = 0
        for word_offset, chunk in WordBatch.pieces(
            texts[row].as_buffer().to_pybytes(), 0
        ):
            mask = (rows == row) & (word_indices >= word_offset)
            (count,), local_offsets = locate(
                pa.array([chunk]), 0, word_indices[mask] - word_offset
            )
            counts[row], offsets[mask], byte_pos = (
                word_offset + count,
                byte_pos + local_offsets,
                byte_pos + len(chunk),
            )
    return counts, offsets
