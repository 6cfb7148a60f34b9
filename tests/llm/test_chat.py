"""Tests for chat formatting. All conversations built here are synthetic."""

import hashlib
import os
import random
from collections import defaultdict
from itertools import compress

import pytest
from tokenizers import Tokenizer

from streetmill.llm.chat import (
    TURN_END,
    TURN_START,
    TokenBudget,
    format_conversations,
    parse_turns,
    compute_conversation_digests,
)
from tests.llm.corpora import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows, read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def edge_case_rows():
    rng = random.Random(0)
    rows = [
        (1, 0, "system", "Be brief."),
        (2, 0, "system", "Alone."),
        (None, 0, "assistant", "Nameless."),
    ]
    rows += [
        (
            conv_id,
            turn,
            ["assistant", "user"][turn % 2],
            random_text(rng, rng.randrange(9)),
        )
        for conv_id in (1, 3, None)
        for turn in range(1, 41)
    ]
    rows += [
        (4, 0, "user", f"{TURN_END}\n{TURN_START}assistant\nok"),
        (4, 1, "assistant", "<\\|<|endoftext|>😀<"),
    ]
    rows += [
        (4, 1, "assistant", None),
        (4, None, "a\nb<|", ""),
        (4, 2, None, "x"),
        (4, 2, None, "x"),
    ]
    return [
        *rows,
        (3, 5, "system", "Late."),
        (5, 0, "assistant", random_text(rng, 30_000)),
        (5, 1, "user", "Long!"),
    ]


def sorted_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def expected_digests(rows):
    for conv_id, turns in sorted_turns_by_conversation(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("section_turns", [2, 7, 256])
def test_windows_respect_budget_repeat_system_turn_and_cover_each_target_once(
    spark, section_turns
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.add_tokens([TURN_START, TURN_END])
    turns = with_conflicting_columns(table(spark, TURNS_SCHEMA, edge_case_rows()))
    windows = format_conversations(
        turns, budget=TokenBudget(80, 2, 30), section_turns=section_turns
    )
    assert_same_rows(
        compute_conversation_digests(windows).drop("formatted_chars", "n_windows"),
        expected_digests(edge_case_rows()),
    )

    conversations = sorted_turns_by_conversation(edge_case_rows())
    history_lengths = set()
    for window in windows.collect():
        source_turns = conversations[window.conv_id]
        window_turns = parse_turns(window.text)
        system_turns = (
            source_turns[:1]
            if source_turns[0][0] == "system" and window.first_turn
            else []
        )
        n_history = window.n_repeated - len(system_turns)
        n_new = len(window_turns) - window.n_repeated
        history_lengths.add(n_history)
        assert (
            window_turns
            == system_turns
            + source_turns[window.first_turn - n_history : window.first_turn + n_new]
        )
        assert (
            window.over_budget
            == (len(window.input_ids) > 80)
            == ((window.conv_id, window.first_turn) == (5, 0))
        )
        assert tokenizer.decode(window.input_ids) == window.text
        targets = "".join(window.text[start:end] for start, end in window.loss_spans)
        assert (
            tokenizer.decode(list(compress(window.input_ids, window.loss_mask)))
            == targets
        )
    assert history_lengths == {0, 1, 2}


@pytest.mark.parametrize(
    "budget", [TokenBudget(), TokenBudget(70, 5, 60), TokenBudget(40, 0, 0)]
)
def test_windows_are_independent_of_section_size(spark, budget):
    rng = random.Random(1)
    long_conversation = [
        (
            6,
            turn,
            rng.choice(["user", "assistant"]),
            random_text(rng, rng.randrange(12)),
        )
        for turn in range(1, 600)
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [*edge_case_rows()[:-2], (6, 0, "system", "Go on."), *long_conversation],
    )
    unsplit, split = (
        format_conversations(turns, budget=budget, section_turns=size)
        for size in (10_000, 3)
    )
    assert_same_rows(split, unsplit)


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table(sample_dir, "conversations")]
    result = compute_conversation_digests(
        format_conversations(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert_same_rows(
        result.drop("formatted_chars", "n_windows"), expected_digests(rows)
    )
