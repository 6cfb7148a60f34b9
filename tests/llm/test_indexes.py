"""The data structures that tasks build, against their definitions."""

import io
import os
import tempfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streetmill.llm import arrays, bwt, language_id
from streetmill.llm.chat import TokenBudget, choose_windows, escape, unescape
from streetmill.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from streetmill.llm.packing import TournamentTree
from streetmill.llm.suffix_array import SENTINEL, SuffixArray, SuffixSearch
from streetmill.llm.suffix_automaton import SuffixAutomaton
from streetmill.llm.texts import ByteBatch, WordBatch
from streetmill.llm.tokens import Encoder
from tests.llm.by_hand import positions_to_spans

no_deadline = settings(deadline=None)


def encode_symbols(text):
    return np.frombuffer(text.encode(), np.uint8).astype(np.int32)


@no_deadline
@given(st.lists(st.none() | st.text("aé \n\t\x00", max_size=12), max_size=6))
def test_words_are_those_of_a_plain_split(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = WordBatch.of(column)
    raw = ByteBatch.of(column).data.tobytes()
    spelled = [word[:-1] for word in words.column().to_pylist()]
    assert [spelled[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        (t or "").encode().split() for t in texts
    ]
    assert all(
        raw.startswith(word, origin) for word, origin in zip(spelled, words.origins)
    )
    assert len(set(zip(spelled, words.codes()))) == len(set(spelled))


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_are_maximal_runs(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = [
        {at for own, start, n in spans if own == row for at in range(start, start + n)}
        for row in range(3)
    ]
    expected = [
        (row, *run) for row in range(3) for run in positions_to_spans(covered[row])
    ]
    assert list(zip(*arrays.merge_spans(rows, starts, starts + lengths))) == expected


@no_deadline
@given(st.text("ab", max_size=60), st.text("abc", max_size=30))
def test_suffix_search_finds_all_places_of_each_longest_match(text, query):
    index = SuffixArray(np.append(encode_symbols(text), SENTINEL))
    assert index.order.tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    room = np.arange(len(query), 0, -1)
    lengths, intervals = SuffixSearch(index, encode_symbols(query), room).longest(room)
    for start, (length, first, end) in enumerate(zip(lengths, *intervals)):
        assert length == max(
            n for n in range(room[start] + 1) if query[start : start + n] in text
        )
        places = [
            at
            for at in range(len(text) + 1)
            if text.startswith(query[start : start + length], at)
        ]
        assert sorted(index.order[first:end]) == places


def assert_indexes(strings, new_file, buffer_records):
    collection = ByteBatch.of(pa.array(strings, pa.binary()))
    index = bwt.index_collection(collection, new_file, buffer_records)
    suffixes = sorted(
        (text[at:], row, at)
        for row, text in enumerate(strings)
        for at in range(len(text) + 1)
    )
    alphabet = [None, *sorted(set(b"".join(strings)))]
    above = [b"", *(suffix for suffix, _, _ in suffixes)]
    assert list(zip(*index)) == [
        (
            alphabet.index(strings[row][at - 1]) if at else 0,
            len(os.path.commonprefix([suffix, previous])),
            collection.bounds[row] + at,
        )
        for previous, (suffix, row, at) in zip(above, suffixes)
    ]


@no_deadline
@given(
    st.lists(st.text("abc", max_size=12).map(str.encode), max_size=7),
    st.sampled_from([1, 3, 1000]),
)
def test_column_wise_construction_gives_transform_common_prefixes_and_suffixes(
    strings, buffer_records
):
    assert_indexes(strings, io.BytesIO, buffer_records)


def test_column_wise_construction_takes_every_byte_value_in_real_files():
    assert_indexes(
        [bytes(range(256)), bytes(range(100, 256)), b"\xff\x00\xff"],
        tempfile.TemporaryFile,
        64,
    )


@no_deadline
@given(st.text("abc", max_size=40), st.lists(st.text("abcd", max_size=15), max_size=4))
def test_matching_statistics_of_substrings_and_of_repeats(reference, texts):
    automaton, _ = SuffixAutomaton.build(encode_symbols(reference))
    bounds = arrays.lengths_to_offsets(np.array(list(map(len, texts))))
    for least, accepting in (
        (1, automaton),
        (2, automaton.of_repeats(np.empty(0, int))),
    ):

        def occurs(part):
            return (
                not part
                or sum(reference.startswith(part, at) for at in range(len(reference)))
                >= least
            )

        prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
        expected = [
            max(len(p) - start for start in range(len(p) + 1) if occurs(p[start:]))
            for p in prefixes
        ]
        assert (
            accepting.matching_statistics(
                encode_symbols("".join(texts)), bounds
            ).tolist()
            == expected
        )


@no_deadline
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_cross_parsing_counts_greedy_longest_phrases(reference, texts, repeats):
    def phrases(block):
        count = 0
        while block:
            longest = max(
                n
                for n in range(min(len(block), len(reference)) + 1)
                if block[:n] in reference
            )
            block, count = block[max(1, longest) :], count + 1
        return count

    texts = [text * 3 * repeats for text in texts]
    expected = list(map(phrases, texts))
    automaton, _ = SuffixAutomaton.build(encode_symbols(reference))
    assert (
        language_id.TextBlocks(ByteBatch.of(pa.array(texts)))
        .phrases(automaton)
        .tolist()
        == expected
    )


@no_deadline
@given(st.lists(st.integers(1, 10), max_size=60))
def test_tournament_tree_is_first_fit(lengths):
    tree = TournamentTree(10)
    filled = [0] * len(lengths)
    for length in lengths:
        first = next(
            number for number, used in enumerate(filled) if used + length <= 10
        )
        assert tree.place(length) == (first, filled[first])
        filled[first] += length


@no_deadline
@given(st.lists(st.integers(1, 30), max_size=25), st.integers(0, 45))
def test_windows_cover_each_turn_once_and_are_as_full_as_the_budget_allows(
    costs, fixed_cost
):
    budget, covered = TokenBudget(40, 2, 15), []
    for start, first, end in choose_windows(costs, 0, fixed_cost, budget):
        covered += range(first, end)
        assert first - start <= 2 and sum(costs[start:first]) <= 15
        assert fixed_cost + sum(costs[start:end]) <= 40 or (start, end) == (
            first,
            first + 1,
        )
        assert end == len(costs) or fixed_cost + sum(costs[start : end + 1]) > 40
    assert covered == list(range(len(costs)))


@given(st.text("<|\\a>", max_size=20))
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_hadamard_transform_is_the_sylvester_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probes_start_at_the_own_bucket_and_end_with_all():
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    hashes = CrossPolytopeLSH(dimension=8, tables=3, bits=6)
    assert (hashes.buckets(vectors, 5)[:, ::5] == hashes.buckets(vectors)).all()
    assert (np.sort(hashes.buckets(vectors, 64)) == np.arange(3 * 64)).all()
    assert (hashes.buckets(vectors) != hashes.buckets(-vectors)).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_tokenizer(name):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary)
    parts = [
        *" \n\t.,!'s1éß×\u00a0\u2003\u3000\u0085\u1680\x1c\ufeff語😀",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
        "...",
    ]

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(parts)).map("".join),
            max_size=4,
        )
    )
    def check(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
        ] == expected

    check()
