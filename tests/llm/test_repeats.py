import hashlib
import random

import pyarrow.parquet as pq
import pytest

from streetmill.llm import fragments, queries, queries_sql
from streetmill.llm.substring_dedup import remove_repeated_words
from streetmill.llm.suffix_dedup import remove_repeated_bytes
from streetmill.llm.texts import ByteBatch
from tests.llm import by_hand
from tests.llm.corpora import (
    documents,
    random_text,
    repetitive_texts,
    run_sql,
    table,
    read_texts,
)
from tests.support import assert_same_rows, settings


def with_split_text(df):
    return [(*row[:-1], row.text.encode().split()) for row in df.collect()]


def long_texts():
    long_text = random_text(random.Random(1), 150_000, vocabulary=5_000)
    return {
        1: long_text,
        2: long_text[300_000:600_000] + long_text[:500],
        3: "- " * 100_000,
        4: "x",
    }


@pytest.mark.parametrize(
    "min_bytes, options", [(100, {}), (12, {"shard_bytes": 2_000, "max_variants": 2})]
)
def test_removes_later_occurrences_of_repeated_byte_strings(spark, min_bytes, options):
    texts = repetitive_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        actual = remove_repeated_bytes(
            documents(spark, texts), min_bytes=min_bytes, **options
        )
        assert_same_rows(actual, by_hand.repeated_bytes(texts, min_bytes))


@pytest.mark.parametrize(
    "min_words, options",
    [
        (35, {}),
        (35, {"broadcast_words": 0}),
        (9, {"shard_words": 300, "broadcast_words": 900, "max_variants": 2}),
    ],
)
def test_removes_all_occurrences_of_repeated_word_runs(spark, min_words, options):
    texts = repetitive_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        actual = remove_repeated_words(
            documents(spark, texts), min_words=min_words, **options
        )
        assert_same_rows(
            with_split_text(actual), by_hand.repeated_words(texts, min_words)
        )


def test_preserves_whitespace_around_remaining_words(spark):
    docs = documents(spark, {1: " a\tb\n\nx y z\nc  d ", 2: "e\nx  y\tz", 3: "x y"})
    actual = remove_repeated_words(docs, min_words=3)
    assert_same_rows(
        actual,
        [
            (1, 7, [(2, 5)], " a\tb\n\nc  d "),
            (2, 4, [(1, 4)], "e\n"),
            (3, 2, [], "x y"),
        ],
    )


def test_very_long_texts_without_broadcast_joins(spark, as_if_large):
    texts = long_texts()
    assert_same_rows(
        remove_repeated_bytes(documents(spark, texts)),
        by_hand.repeated_bytes(texts, 100),
    )
    assert_same_rows(
        with_split_text(remove_repeated_words(documents(spark, texts))),
        by_hand.repeated_words(texts, 35),
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_no_documents(spark, remove):
    assert remove(documents(spark, {})).collect() == []


def test_phrase_shared_by_all_documents_does_not_skew_anchors(spark):
    rng = random.Random(2)
    phrase = random_text(rng, 24)
    rows = [
        (doc_id, f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}")
        for doc_id in range(300)
    ]
    fragments_df = fragments.find_shared_fragments(
        table(spark, "doc_id bigint, text string", rows), ByteBatch, 100, 33, 10
    )
    shuffled_per_anchor = fragments_df.filter("NOT is_copy").groupBy("anchor").count()
    assert 0 < max(row["count"] for row in shuffled_per_anchor.collect()) <= 3 * 10


def test_identical_fragments_are_shuffled_once_per_task(spark):
    duplicates_df = table(
        spark,
        "doc_id bigint, text string",
        enumerate([random_text(random.Random(3), 60)] * 900),
        partitions=1,
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        fragments_df = fragments.find_shared_fragments(
            duplicates_df, ByteBatch, 100, 33
        )
    assert fragments_df.count() == 900 * fragments_df.filter("NOT is_copy").count() > 0


def test_byte_query_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in by_hand.repeated_bytes(
            read_texts(sample_dir), 100
        )
    ]
    assert_same_rows(queries.repeated_byte_strings(spark, sample_dir), expected)


def test_word_query_on_sample(spark, sample_dir):
    expected = run_sql(
        queries_sql.REPEATED_WORD_RUNS,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.repeated_word_runs(spark, sample_dir), expected)
