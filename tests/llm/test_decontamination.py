import random

import pyarrow.parquet as pq
import pytest

from streetmill.llm import decontamination, queries, queries_sql
from streetmill.llm import texts as text_arrays
from streetmill.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tests.llm import by_hand
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, run_sql, table
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def make_contaminated_corpus():
    rng = random.Random(0)
    first_item = random_text(rng, 40)
    second_item = random_text(rng, 13)
    long_item = random_text(rng, 20_000)
    items = [
        (10, first_item),
        (9, first_item[30:]),
        (2, second_item),
        (2, second_item),
        (3, "One, two"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "ha " * 500), (None, "日本語 の"), (7, long_item)]
    texts = [*EDGE_CASE_TEXTS, "one TWO one " * 50_000, "ha " * 50_000]
    texts += [f"{random_text(rng, 50)} {long_item}", first_item.replace(" ", " -\n")]
    texts += [
        first_item[: len(first_item) // 4],
        first_item[len(first_item) // 4 :],
        second_item.rpartition(" ")[0],
    ]
    texts += [
        f"{random_text(rng, 247)} {second_item}",
        f"{random_text(rng, 248)} {second_item}",
        f"{second_item} {second_item} {first_item}",
    ]
    return dict(enumerate(texts)), items


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 200, "block_bytes": 250}])
def test_hits_match_brute_force(spark, options):
    texts, items = make_contaminated_corpus()
    result = find_contamination(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, items), **options
    )
    assert_same_rows(
        result.select(REPORT_COLUMNS), by_hand.contamination(texts, items, 13)
    )


@pytest.mark.parametrize(("piece_bytes", "blocks_per_pass"), [(1 << 20, 16), (15, 2)])
def test_longest_matches_per_document_match_brute_force(
    spark, monkeypatch, piece_bytes, blocks_per_pass
):
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", blocks_per_pass)
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, rng.randrange(60), rng.choice([2, 3, 9]))
        for doc_id in range(60)
    }
    items = list(
        enumerate(
            [
                "w6",
                "ä1 w3",
                "w0 ä1 w3 w6 w0 w0 w0",
                *(random_text(rng, 15, 2) for _ in range(5)),
            ]
        )
    )
    tokenized_items = [by_hand.tokenize_words(text) for _, text in items]
    benchmark_ngrams = {
        words[start:end]
        for words in tokenized_items
        for end in range(len(words) + 1)
        for start in range(end - 5)
    }
    benchmark_ngrams.update(tokenized_items)

    def find_longest_match(words):
        spans = ((start, end) for end in range(len(words) + 1) for start in range(end))
        matches = [
            (end - start, start)
            for start, end in spans
            if words[start:end] in benchmark_ngrams
        ]
        return max(matches, key=lambda match: (match[0], -match[1]), default=(0, None))

    result = find_contamination(
        documents(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        window=6,
        block_bytes=100,
    )
    expected = [
        (*row, *find_longest_match(by_hand.tokenize_words(texts[row[0]])))
        for row in by_hand.contamination(texts, items, 6)
    ]
    assert_same_rows(
        result.select(*REPORT_COLUMNS, "longest_match", "longest_start"), expected
    )


def test_removes_only_contaminated_documents(spark, as_if_large):
    texts, items = make_contaminated_corpus()
    docs = documents(spark, texts)
    result = remove_contaminated(docs, table(spark, ITEMS_SCHEMA, items))
    assert result.columns == docs.columns
    expected = [
        (row[0], texts[row[0]])
        for row in by_hand.contamination(texts, items, 13)
        if not row[-1]
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_longest_matches_report_first_occurrence_across_shards(spark):
    docs = documents(spark, {7: "x b c d", 3: "a b. A b c", 5: "d b c d", 9: "e"})
    result = longest_matches(
        docs, table(spark, ITEMS_SCHEMA, [(1, "a b c d e f")]), shard_bytes=8
    )
    expected = [
        ("1", 0, 3, 3, 2),
        ("1", 1, 3, 5, 1),
        ("1", 2, 2, 5, 2),
        ("1", 3, 1, 5, 0),
        ("1", 4, 1, 9, 0),
    ]
    assert_same_rows(result, expected)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, {}), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, {1: "a b"}), table(spark, ITEMS_SCHEMA, [])
    )
    assert_same_rows(result.select(REPORT_COLUMNS), [(1, 2, 0, [], False)])


def test_query_matches_sql_on_sample(spark, sample_dir):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            expected.column_names
        ),
        expected,
    )
