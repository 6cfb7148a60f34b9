"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton built from labelled text. A document is greedily parsed into the
longest phrases the automaton accepts. The phrase count, weighted by the cost of encoding a phrase against that
language's training text and divided by the document length, estimates the cross entropy. The language with the lowest
cross entropy is predicted.

Texts are normalised to lowercase UTF-8, with each run of non-letter ASCII characters collapsed to one space.
Invalid UTF-8 bytes are read as U+FFFD, which is not a letter; the rows themselves are not modified.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    make_valid_utf8,
    octet_length,
    row_number,
    substring,
    xxhash64,
)

from streetmill.llm import arrays, suffix_automaton
from streetmill.llm.suffix_automaton import SuffixAutomaton
from streetmill.llm.texts import ByteBatch, WordBatch, make_translation_table
from streetmill.operators.columns import unique_column_name
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Block size for vectorised parsing, and the warm-up length before each block. Neither affects the parse result.
BLOCK_BYTES = 512
WARMUP_BYTES = 64

_LETTER_PATTERN = r"\p{L}"
_WORD_TRANSLATION = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha()), lower_case=True
)
_BYTE_BITS = 8
_BATCH_BYTES = 4 << 20


def train_language_model(
    labelled: DataFrame,
    *,
    sample_rows: int = 1_000,
    sample_bytes: int = 128 << 10,
    total_bytes: int = 4 << 20,
) -> pa.Table:
    """Train a model on the ``text`` and ``lang`` columns, returning one row per language with its automaton.

    Each language is trained on at most ``sample_rows`` distinct texts and ``sample_bytes`` bytes, sampled by text
    hash. With many languages, ``total_bytes`` is split equally between them. An automaton uses at most 52 bytes per
    byte of text, which bounds the model size. Rows with no label, no letters or the label ``und`` are ignored.
    """
    valid_df = labelled.select("lang", "text").filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.withColumn("draw", xxhash64("text"))
    # Rank long texts last so that a single text does not dominate a language's sample.
    text_hashes = valid_df.select(
        "lang", "draw", (octet_length("text") > sample_bytes // 16).alias("is_long")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("is_long", "draw"))
    ranked = _prefilter_lowest_hashes(materialize(text_hashes), sample_rows).withColumn(
        "place", rank
    )
    sample_keys, counts = materialize_with_metrics(
        ranked.filter(col("place") <= sample_rows),
        count=F.count("*"),
        languages=count_if(col("place") == 1),
    )
    byte_budget = max(1, min(sample_bytes, total_bytes // max(1, counts["languages"])))
    sample = valid_df.join(
        broadcast_if_few_rows(sample_keys, counts["count"]), ["lang", "draw"]
    )
    sample = sample.select(
        "lang",
        "place",
        substring(make_valid_utf8("text"), 1, byte_budget).alias("text"),
    ).distinct()

    def build_automaton(rows: pa.Table) -> pa.Table:
        text = _normalise_texts(rows.sort_by("place")["text"].combine_chunks()).data[
            :byte_budget
        ]
        automaton, _ = SuffixAutomaton.build(text)
        return pa.table(
            {"lang": rows["lang"][:1], "n_bytes": [len(text)], **automaton.to_row()}
        )

    automata = sample.groupBy("lang").applyInArrow(
        build_automaton,
        f"lang string, n_bytes bigint, {suffix_automaton.AUTOMATON_SCHEMA}",
    )
    return automata.toArrow().sort_by("lang")


def identify_languages(docs: DataFrame, model: pa.Table) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text`` and without a shuffle.

    The score is the fraction of bits the best language saves over the second best, or over raw bytes if those are
    cheaper. It is near 0 for gibberish, unknown scripts and evenly mixed languages. Ties are broken by language name.
    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if the model is empty.
    Existing output columns are overwritten and all others preserved.

    Duplicate rows are each classified, texts may have any length, and empty input gives an empty result.
    """
    pred_col = unique_column_name("guess", docs)
    predictions = docs.withColumn(pred_col, _predict_language(docs.sparkSession, model))
    return predictions.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_identified_documents(
    docs: DataFrame, model: pa.Table, *, max_bits: float = _BYTE_BITS
) -> DataFrame:
    """Return, unchanged, the rows whose text some language encodes in fewer than ``max_bits`` bits per byte.

    The default threshold is the cost of raw bytes, which rejects gibberish and unknown scripts as well as ``und``.
    A text that matches two languages equally well is kept. The first phrase is not counted, so short texts can pass.
    If the model is empty, a warning is logged and every text containing a letter is kept.
    """
    if not len(model):
        log.warning(
            "no labelled text was there to learn languages from, so only texts without a letter are rejected"
        )
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    pred_col = unique_column_name("guess", docs)
    predictions = docs.withColumn(pred_col, _predict_language(docs.sparkSession, model))
    return predictions.filter(col(pred_col).bits < max_bits).drop(pred_col)


def _prefilter_lowest_hashes(text_hashes: DataFrame, sample_rows: int) -> DataFrame:
    """Keep each group's lowest ``sample_rows`` hashes plus a safety margin, to avoid ranking an entire language.

    Hashes are uniformly distributed over the 64-bit range, so the cutoff can be estimated from the group size.
    """
    group_keys = ["lang", "is_long"]
    sizes, count = materialize_with_count(text_hashes.groupBy(group_keys).count())
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    return (
        text_hashes.join(broadcast_if_few_rows(sizes, count), group_keys)
        .filter(expected_rank <= 1.5 * sample_rows + 100)
        .drop("count")
    )


def _predict_language(spark: SparkSession, model: pa.Table) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in arrays.slice_by_size(texts, _BATCH_BYTES):
                yield _classify(texts[chunk], broadcast_model.value)

    return arrow_udf(classify_batches, "lang_pred string, score double, bits double")(
        make_valid_utf8("text")
    )


def _normalise_texts(texts: pa.Array) -> ByteBatch:
    return WordBatch.of(pc.utf8_lower(texts), _WORD_TRANSLATION).joined()


def _classify(texts: pa.Array, model: pa.Table) -> pa.StructArray:
    labels = pa.array([*model["lang"].to_pylist(), UNDETERMINED], pa.string())
    label_ids = np.full(len(texts), len(model))
    scores = np.zeros(len(texts))
    bits = np.full(len(texts), np.inf)
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    )
    if len(rows) and len(model):
        blocks = TextBlocks(_normalise_texts(texts.take(rows)))
        phrase_counts = np.array(
            [
                blocks.phrases(SuffixAutomaton.from_row(model, row))
                for row in range(len(model))
            ]
        )
        # Each phrase is encoded as an offset into the training text plus one byte for its length.
        phrase_bits = np.log2(model["n_bytes"].to_numpy() + 1)[:, None] + _BYTE_BITS
        entropies = phrase_counts * phrase_bits / blocks.sizes
        bits[rows] = (entropies - phrase_bits / blocks.sizes).min(axis=0)
        best, second_best = np.sort(
            np.vstack([entropies, np.full((2, len(rows)), _BYTE_BITS)]), axis=0
        )[:2]
        label_ids[rows], scores[rows] = entropies.argmin(axis=0), 1 - best / second_best
    return pa.StructArray.from_arrays(
        [labels.take(label_ids), scores, bits], ["lang_pred", "score", "bits"]
    )


class TextBlocks:
    """Texts split into blocks and stored column-major: the first byte of every block, then the second, and so on.

    Parses that start at different offsets quickly converge on the same phrase boundaries, so a short warm-up almost
    always gives a block's correct start state. The few exceptions are reparsed from the previous block's end state.
    """

    def __init__(self, texts: ByteBatch):
        self.sizes = np.diff(texts.bounds)
        self._data = texts.data
        counts = -(-self.sizes // BLOCK_BYTES)
        self._rows = np.repeat(np.arange(len(counts)), counts)
        block_nos = arrays.ranges(np.zeros_like(counts), counts)
        self._starts = texts.bounds[self._rows] + BLOCK_BYTES * block_nos
        self._followers = np.flatnonzero(block_nos)
        self._lengths = np.minimum(
            texts.bounds[self._rows + 1] - self._starts, BLOCK_BYTES
        )
        self._longest_first = np.argsort(-self._lengths, kind="stable")
        starts = self._starts[self._longest_first]
        boundaries = self._starts[self._followers]
        active_counts = len(starts) - np.cumsum(np.bincount(self._lengths))[:-1]
        self._steps = [
            texts.data[step:][starts[:count]]
            for step, count in enumerate(active_counts)
        ]
        self._run_up = [
            texts.data[boundaries - step] for step in range(WARMUP_BYTES, 0, -1)
        ]

    def phrases(self, automaton: SuffixAutomaton) -> np.ndarray:
        """Count the longest-match phrases in each text. A byte unknown to the automaton counts as its own phrase."""
        columns, table = _build_transition_table(automaton)

        def parse_vectorised(
            steps: list[np.ndarray], states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = np.zeros_like(states)
            for step in steps:
                transitions = table.take(states[: len(step)] + columns.take(step))
                counts[: len(step)] += transitions & 1
                np.right_shift(transitions, 1, out=states[: len(step)])
            return states, counts

        def parse_block(block: int, state: int) -> tuple[int, int]:
            transitions, count = memoryview(table), 0
            for column in columns[
                self._data[self._starts[block] :][: self._lengths[block]]
            ].tolist():
                transition = transitions[state + column]
                state = transition >> 1
                count = count + (transition & 1)
            return state, count

        start_states, end_states, counts = np.zeros((3, len(self._rows)), np.int32)
        start_states[self._followers], _ = parse_vectorised(
            self._run_up, start_states[self._followers]
        )
        order = self._longest_first
        end_states[order], counts[order] = parse_vectorised(
            self._steps, start_states[order]
        )
        for mismatch in self._followers[
            start_states[self._followers] != end_states[self._followers - 1]
        ].tolist():
            for block in range(
                mismatch,
                np.searchsorted(self._rows, self._rows[mismatch], side="right"),
            ):
                if start_states[block] == end_states[block - 1]:
                    break
                start_states[block] = end_states[block - 1]
                end_states[block], counts[block] = parse_block(
                    block, int(start_states[block])
                )
        return np.bincount(self._rows, counts, len(self.sizes))


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column lookup and a dense transition table.

    Each entry is twice the next state's row offset, plus 1 if the transition starts a new phrase.
    """
    states, symbols = automaton.transitions()
    from_root = states == 0
    width = np.count_nonzero(from_root) + 1
    columns = np.zeros(256, np.int32)
    columns[symbols[from_root]] = np.arange(1, width)
    restarts = 2 * width * np.insert(automaton.targets[from_root], 0, 0) + 1
    table = np.tile(restarts.astype(np.int32), len(automaton.links))
    table[states * width + columns[symbols]] = 2 * width * automaton.targets + from_root
    return columns, table
