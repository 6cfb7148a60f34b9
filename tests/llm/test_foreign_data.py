"""Tests for invalid UTF-8 and extra columns of arbitrary types in crawled tables. All data is synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, create_map, length, lit

import corpus_pipeline
from streetmill.llm.chat import format_conversations, parse_turns
from streetmill.llm.decontamination import find_contamination
from streetmill.llm.language_id import identify_languages, train_language_model
from streetmill.llm.line_dedup import remove_boilerplate
from streetmill.llm.packing import chunk_documents
from streetmill.llm.simhash import find_near_duplicate_groups
from streetmill.llm.substring_dedup import remove_repeated_words
from streetmill.llm.suffix_dedup import remove_repeated_bytes
from streetmill.llm.url_filter import apply_url_rules
from tests.llm.corpora import table
from tests.llm.test_language_id import random_text_in_language
from tests.llm.test_pipeline import stage_results
from tests.support import assert_same_rows, write_rows

# Deliberately corrupted: a byte that is never valid in UTF-8, and a truncated multibyte sequence.
INVALID_UTF8 = b"one \xff two \xe2"
REPAIRED_TEXT = "one � two �"


def from_bytes(spark, *texts):
    df = table(spark, "doc_id bigint, text binary", enumerate(texts))
    return df.withColumn("text", col("text").cast("string"))


def with_extra_columns(df):
    headers = create_map(lit("server"), lit("none"))
    return df.withColumns(
        {"headers": headers, "_lane": lit("own"), "_lanes": lit("own")}
    )


def test_language_id_trains_and_predicts_on_invalid_utf8(spark):
    rng = random.Random(0)
    docs = from_bytes(
        spark, random_text_in_language(rng, "ka", 200).encode() + b"\xc3", b"\xff\xfe"
    ).withColumn("lang", lit("ka"))
    result = identify_languages(docs, train_language_model(docs))
    assert_same_rows(result.select("doc_id", "lang_pred"), [(0, "ka"), (1, "und")])


def test_invalid_utf8_turns_are_formatted_with_replacement_characters(spark):
    turns = from_bytes(spark, INVALID_UTF8).selectExpr(
        "doc_id AS conv_id", "0 AS turn", "text AS role", "text"
    )
    assert parse_turns(format_conversations(turns).first().text) == [
        (REPAIRED_TEXT, REPAIRED_TEXT)
    ]


def test_invalid_utf8_is_tokenized_with_replacement_characters(spark):
    invalid_chunk, repaired_chunk = chunk_documents(
        from_bytes(spark, INVALID_UTF8, REPAIRED_TEXT.encode())
    ).collect()
    assert invalid_chunk.ids == repaired_chunk.ids


def test_invalid_utf8_benchmark_items_match_byte_for_byte(spark):
    benchmark = from_bytes(spark, INVALID_UTF8).toDF("item_id", "text")
    result = find_contamination(
        from_bytes(spark, INVALID_UTF8, REPAIRED_TEXT.encode()), benchmark
    )
    assert_same_rows(result.select("doc_id", "n_hit"), [(0, 4), (1, 0)])


def test_deduplication_handles_invalid_utf8(spark):
    docs = from_bytes(spark, INVALID_UTF8, INVALID_UTF8)
    assert_same_rows(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"),
        [(0, 0), (1, 0)],
    )
    retained_lengths = remove_repeated_bytes(docs, min_bytes=8).select(
        "doc_id", length("kept")
    )
    assert_same_rows(retained_lengths, [(0, len(INVALID_UTF8)), (1, 0)])
    assert_same_rows(
        remove_repeated_words(docs, min_words=4).select("doc_id", "text"),
        [(0, ""), (1, "")],
    )


def test_pipeline_preserves_invalid_utf8_and_extra_columns(spark, tmp_path):
    text = random_text_in_language(random.Random(0), "ka", 200).encode() + b" \xff"
    docs = with_extra_columns(
        from_bytes(spark, text).withColumns({"lang": lit("ka"), "source": lit("a")})
    )
    write_rows(tmp_path / "benchmark.parquet", "item_id bigint, text string", [])
    *filtered, packed = stage_results(spark, docs.union(docs), str(tmp_path))
    assert len(filtered) + 1 == len(corpus_pipeline.STAGES) and packed.count() == 1
    output_rows = filtered[-1].selectExpr("binary(text)", "headers", "_lane").collect()
    assert list(map(tuple, output_rows)) == [(text, {"server": "none"}, "own")]


@pytest.fixture
def jvm_plans(spark, as_if_large, capsys, monkeypatch):
    """Disable Arrow, pandas and RDD conversions; on teardown, assert that no Parquet write plan has Python operators."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    for method in ("toArrow", "toPandas", "rdd"):
        monkeypatch.setattr(type(spark.range(0)), method, None)
    yield
    plans = capsys.readouterr().out
    assert "Exchange" in plans and not re.search("Python|Pandas|Arrow|RDD", plans)


def test_url_rules_run_in_jvm_with_skewed_urls(spark, jvm_plans):
    pages = spark.range(60).selectExpr(
        "id AS page_id", "if(id < 50, 'http://a.example/x', 'http://b.test/') AS url"
    )
    rules = spark.sql("SELECT 'block' AS verdict, 'example' AS host, '/' AS path")
    result = apply_url_rules(with_extra_columns(pages), rules).select(
        "page_id", "verdict", "headers.server", "_lanes"
    )
    assert sorted(result.collect()) == [
        (page_id, "block" if page_id < 50 else "allow", "none", "own")
        for page_id in range(60)
    ]


def test_line_shared_by_all_rows_is_removed_in_jvm(spark, jvm_plans):
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "id AS source", r"concat('Sign in\n', id) AS text"
    )
    cleaned = remove_boilerplate(with_extra_columns(docs)).select(
        "doc_id", "text", "headers.server"
    )
    assert sorted(cleaned.collect()) == [
        (doc_id, str(doc_id), "none") for doc_id in range(60)
    ]
