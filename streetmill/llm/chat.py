"""Format conversations as training windows that fit a token budget.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped by
inserting a backslash between ``<`` and ``|`` (in addition to any already there), so it cannot inject a special token.
Roles are percent-encoded. ``parse_turns`` reverses both encodings.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice, pairwise
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from streetmill.llm.arrays import BATCH_BYTES
from streetmill.llm.tokens import Encoder, get_encoder, broadcast_vocabulary
from streetmill.operators.ordering import with_ordinal
from streetmill.operators.sizing import broadcast_if_few_rows, broadcast_if_small
from streetmill.sources.scratch import materialize, materialize_with_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, text string, loss_spans array<struct<start int, end int>>, "
    "input_ids array<int>, loss_mask array<boolean>, over_budget boolean"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
_COST_SCHEMA = "origin bigint, place bigint, cost bigint, is_system boolean"
_SECTION_BOUNDS_SCHEMA = pa.schema(
    dict.fromkeys(["origin", "first_turn", "start", "end"], pa.int64())
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class TokenBudget:
    """The maximum ``tokens`` per window, and the maximum turns and tokens of history that a window may repeat."""

    tokens: int = 1_024
    history_turns: int = 2
    history_tokens: int = 256


def escape(text: str) -> str:
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the role and original text of each turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    vocabulary: str | None = None,
    *,
    budget: TokenBudget = TokenBudget(),
    section_turns: int = 256,
) -> DataFrame:
    """Split each conversation, given as (conv_id, turn, role, text) rows, into windows of whole turns.

    A window contains the conversation's leading system turn, if any, then repeated history, then as many new turns as
    fit. Each row has ``conv_id``, ``first_turn`` (the index of its first new turn), ``n_repeated`` (the number of
    repeated turns), ``text`` and ``input_ids``, where the special tokens use the two ids after the vocabulary.
    ``loss_spans`` (code points) and ``loss_mask`` (tokens) cover only new assistant texts, so each counts once. A turn
    that does not fit alongside the system turn is not truncated, but gets its own window flagged ``over_budget``.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are sorted by
    turn, nulls last, then by role and text; duplicate rows are kept as separate turns. Conversations with more than
    ``section_turns`` turns are split across tasks in sections of about that size, which does not affect the result.

    Invalid UTF-8 bytes are replaced with U+FFFD. Other columns are ignored, and empty input produces no windows.
    """
    if budget.history_turns < 0 or section_turns < 1:
        raise ValueError(
            "history_turns must not be negative, and section_turns must be positive"
        )
    sanitized_fields = ", ".join(
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    turns = turns.selectExpr(
        "CAST(conv_id AS BIGINT)",
        f"struct(turn IS NULL AS is_last, turn, {sanitized_fields}) AS turn",
    )
    vocabulary_bc = broadcast_vocabulary(turns.sparkSession, vocabulary)
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    format_sections = partial(
        _format_sections,
        vocabulary=vocabulary_bc,
        budget=budget,
        schema=to_arrow_schema(schema),
    )
    return _build_sections(turns, vocabulary_bc, budget, section_turns).mapInArrow(
        format_sections, schema
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and checksums from each conversation's formatted text, for validation against the input.

    The result has ``n_turns`` and ``turns_sha256`` (role, newline, text and newline of each new turn),
    ``loss_chars`` and ``loss_sha256`` (the unescaped text in the loss spans), ``formatted_chars`` and
    ``n_windows``. Hashing is sequential, so each conversation's windows are streamed through a single task.
    """
    projected = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    sorted_windows = projected.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    return sorted_windows.mapInArrow(
        partial(_digest_conversations, schema=to_arrow_schema(schema)), schema
    )


def choose_windows(
    costs: Sequence[int], first_new: int, fixed_cost: int, budget: TokenBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield (history start, first new turn, end) indices of the windows covering the turns from ``first_new`` on."""
    prefix_sums = [0, *accumulate(costs)]
    capacity = budget.tokens - fixed_cost
    while first_new < len(costs):
        history_budget = max(0, min(budget.history_tokens, capacity - costs[first_new]))
        start = bisect_left(
            prefix_sums,
            prefix_sums[first_new] - history_budget,
            max(0, first_new - budget.history_turns),
            first_new,
        )
        end = max(
            first_new + 1, bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
        )
        yield start, first_new, end
        first_new = end


def _build_sections(
    turns: DataFrame, vocabulary: Broadcast, budget: TokenBudget, section_turns: int
) -> DataFrame:
    """Group ``turns`` into window-aligned sections: ``n_context`` earlier turns, then new turns from ``first_turn``.

    If ``has_system`` is true, every section of the conversation starts with the system turn. A window's start depends
    on all earlier turns, so a long conversation's token counts (not its texts) are streamed in order through one task.
    """
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids, long_count = materialize_with_count(
        turn_counts.where(col("count") > section_turns).select("long_id")
    )
    long_ids = broadcast_if_few_rows(long_ids, long_count)
    join_condition = expr("conv_id <=> long_id")
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    short_conversations = (
        turns.join(long_ids, join_condition, "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    short_sections = short_conversations.selectExpr(
        "*",
        "0 AS first_turn",
        "0 AS n_context",
        "turns[0].role = 'system' AS has_system",
    )
    if not long_count:
        return short_sections

    numbered = with_ordinal(
        turns.join(long_ids, join_condition, "left_semi"), ["conv_id", "turn"]
    )
    opening_turn = F.min(struct("ordinal", "turn")).alias("opening")
    opening_turns = materialize(
        numbered.groupBy(col("conv_id").alias("long_id")).agg(opening_turn)
    )
    start_ordinals = broadcast_if_few_rows(
        opening_turns.selectExpr("long_id", "opening.ordinal AS origin"), long_count
    )
    indexed_turns = numbered.join(start_ordinals, join_condition).selectExpr(
        "conv_id", "turn", "origin", "ordinal - origin AS place"
    )
    costs = indexed_turns.mapInArrow(
        partial(_count_tokens, vocabulary=vocabulary), _COST_SCHEMA
    )
    plan_sections = partial(_plan_sections, budget=budget, section_turns=section_turns)
    sorted_costs = costs.repartition("origin").sortWithinPartitions("origin", "place")
    bounds = sorted_costs.mapInArrow(
        plan_sections, from_arrow_schema(_SECTION_BOUNDS_SCHEMA)
    )
    # Assign each turn to its own section and, as history, to the next. The system turn is joined per section instead.
    assignments = bounds.hint("rebalance").selectExpr(
        "origin", "first_turn", "explode(sequence(start, end - 1)) AS place"
    )
    turns_by_section = indexed_turns.join(
        assignments.hint("merge"), ["origin", "place"]
    ).groupBy("conv_id", "first_turn")
    long_sections = turns_by_section.agg(
        sorted_turns, expr("count_if(place < first_turn) AS n_context")
    )
    long_sections = long_sections.join(
        broadcast_if_small(opening_turns), join_condition
    )
    has_system = "opening.turn.role = 'system'"
    system_turns = (
        f"filter(array(opening.turn), turn -> first_turn > 0 AND {has_system})"
    )
    return short_sections.union(
        long_sections.selectExpr(
            "conv_id",
            f"concat({system_turns}, turns)",
            "first_turn",
            f"n_context + size({system_turns})",
            has_system,
        )
    )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        turns = list(_format_turns(batch["turn"].to_pylist(), get_encoder(vocabulary)))
        costs = {
            "cost": [len(turn.ids) for turn in turns],
            "is_system": [turn.role == "system" for turn in turns],
        }
        yield pa.record_batch(
            {"origin": batch["origin"], "place": batch["place"]} | costs
        )


def _plan_sections(
    batches: Iterator[pa.RecordBatch], budget: TokenBudget, section_turns: int
) -> Iterator[pa.RecordBatch]:
    def plan_conversation(turns: Iterator[dict]) -> Iterator[dict]:
        opening_turn = next(turns)
        n_system = int(opening_turn["is_system"])
        costs = (turn["cost"] for turn in chain([opening_turn], turns))
        ends = _find_section_ends(
            costs, sum(islice(costs, n_system)), budget, section_turns
        )
        for first_turn, end in pairwise(chain([0], (n_system + end for end in ends))):
            start = min(first_turn, max(n_system, first_turn - budget.history_turns))
            yield {
                "origin": opening_turn["origin"],
                "first_turn": first_turn,
                "start": start,
                "end": end,
            }

    conversations = groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        lambda turn: turn["origin"],
    )
    return _to_record_batches(
        chain.from_iterable(plan_conversation(turns) for _, turns in conversations),
        _SECTION_BOUNDS_SCHEMA,
    )


def _find_section_ends(
    costs: Iterator[int], fixed_cost: int, budget: TokenBudget, section_turns: int
) -> Iterator[int]:
    """Yield a window boundary about every ``section_turns`` turns, buffering only the nearby token counts."""
    buffer, first_new, buffer_offset = [], 0, 0
    while chunk := list(islice(costs, section_turns)):
        buffer += chunk
        # The last window may still grow when the next chunk is read.
        *_, (_, boundary, _) = choose_windows(buffer, first_new, fixed_cost, budget)
        if boundary > first_new:
            yield buffer_offset + boundary
            first_new = min(boundary, budget.history_turns)
            buffer = buffer[boundary - first_new :]
            buffer_offset = buffer_offset + boundary - first_new
    yield buffer_offset + len(buffer)


@dataclass(frozen=True)
class _FormattedTurn:
    """A formatted turn, with the character and token ranges of its message body."""

    role: str
    text: str
    ids: np.ndarray
    body_chars: slice
    body_ids: slice


def _format_sections(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    budget: TokenBudget,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for sections in map(pa.RecordBatch.to_pylist, _split_batches(batches)):
        turns = _format_turns(
            [turn for section in sections for turn in section["turns"]],
            get_encoder(vocabulary),
        )
        windows = (
            _build_windows(section, list(islice(turns, len(section["turns"]))), budget)
            for section in sections
        )
        yield from _to_record_batches(chain.from_iterable(windows), schema)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        step = max(1, len(batch) * BATCH_BYTES // batch.nbytes)
        yield from (batch[start : start + step] for start in range(0, len(batch), step))


def _format_turns(turns: list[dict], encoder: Encoder) -> Iterator[_FormattedTurn]:
    parts = [(quote(turn["role"]) + "\n", escape(turn["text"])) for turn in turns]
    ids, offsets = encoder.encode(
        pa.array(["\n", *chain.from_iterable(parts)], pa.large_string())
    )
    newline_ids, *encoded = np.split(ids.astype(np.int32), offsets[1:-1])
    start_id, end_id = np.array([[encoder.id_count], [encoder.id_count + 1]], np.int32)
    for turn, (header, body), header_ids, body_ids in zip(
        turns, parts, encoded[::2], encoded[1::2]
    ):
        char_offset = len(TURN_START) + len(header)
        token_offset = 1 + len(header_ids)
        yield _FormattedTurn(
            turn["role"],
            f"{TURN_START}{header}{body}{TURN_END}\n",
            np.concatenate([start_id, header_ids, body_ids, end_id, newline_ids]),
            slice(char_offset, char_offset + len(body)),
            slice(token_offset, token_offset + len(body_ids)),
        )


def _build_windows(
    section: dict, turns: list[_FormattedTurn], budget: TokenBudget
) -> Iterator[dict]:
    system_turns = turns[: section["has_system"]]
    dialogue_turns = turns[len(system_turns) :]
    n_context = section["n_context"]
    costs = [len(turn.ids) for turn in dialogue_turns]
    fixed_cost = sum(len(turn.ids) for turn in system_turns)
    window_bounds = list(
        choose_windows(costs, max(0, n_context - len(system_turns)), fixed_cost, budget)
    ) or [(0, 0, 0)]
    for start, first_new, end in window_bounds:
        is_first_window = section["first_turn"] == first_new == 0
        window = _render_window(
            [*system_turns, *dialogue_turns[start:end]],
            0 if is_first_window else len(system_turns) + first_new - start,
        )
        yield window | {
            "conv_id": section["conv_id"],
            "first_turn": (
                0
                if is_first_window
                else section["first_turn"] + len(system_turns) + first_new - n_context
            ),
            "over_budget": len(window["input_ids"]) > budget.tokens,
        }


def _render_window(turns: list[_FormattedTurn], n_repeated: int) -> dict:
    ids = np.concatenate([turn.ids for turn in turns])
    mask, spans = np.zeros(len(ids), bool), []
    char_offset = token_offset = 0
    for index, turn in enumerate(turns):
        if index >= n_repeated and turn.role == "assistant":
            spans.append(
                {
                    "start": char_offset + turn.body_chars.start,
                    "end": char_offset + turn.body_chars.stop,
                }
            )
            mask[token_offset:][turn.body_ids] = True
        char_offset = char_offset + len(turn.text)
        token_offset = token_offset + len(turn.ids)
    text = "".join(turn.text for turn in turns)
    return {
        "n_repeated": n_repeated,
        "text": text,
        "loss_spans": spans,
        "input_ids": ids,
        "loss_mask": mask,
    }


def _digest_conversations(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    windows = chain.from_iterable(batch.to_pylist() for batch in batches)
    conversations = groupby(windows, lambda window: window["conv_id"])
    return _to_record_batches(
        (
            _digest_windows(group) | {"conv_id": conv_id}
            for conv_id, group in conversations
        ),
        schema,
    )


def _digest_windows(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
