"""Fill-in-the-middle tests. All texts built here are synthetic, including those with sentinels or invalid UTF-8."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from streetmill.llm import infilling, queries, queries_sql
from streetmill.llm.infilling import SentinelTokens, fill_in_middle, restore_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"
EXAMPLE_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_infill(
    doc_id,
    text,
    unit="line",
    rate_percent=100,
    spm_percent=50,
    seed=7,
    markers=SentinelTokens(),
):
    text, digest = (
        text or "",
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest(),
    )
    hash_values = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    has_sentinel = any(
        sentinel in text
        for sentinel in (markers.prefix, markers.middle, markers.suffix)
    )
    if not text or has_sentinel or hash_values[2] % 100 >= rate_percent:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [markers.prefix + prefix, markers.suffix + suffix]
    form = "spm" if hash_values[3] % 100 < spm_percent else "psm"
    output = (
        "".join(context if form == "psm" else context[::-1]) + markers.middle + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output


def edge_case_rows():
    rng = random.Random(0)
    fragments = ["\n", "\n", "\r", "a", "ü", "😀", "<", "P>", "<S", "M", ">", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n" * 50,
        "a<M>b\n",
        "<P>",
        "<p>\n<\nS>",
        "«pre»\nx",
    ] * 3
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    texts += ["\n".join(random_text(rng, 9) for _ in range(3_000)), "é" * 50_000]
    return [
        *enumerate(texts, -5),
        (1, "same\nid\n"),
        (1, "same\nid\n"),
        (None, "no\nid"),
        (2**63 - 1, "a\nb"),
    ]


@pytest.mark.parametrize(
    ("block_bytes", "options"),
    [
        (1 << 16, {}),
        (7, {"rate_percent": 60, "spm_percent": 20, "seed": 1}),
        (
            64,
            {"unit": "character", "markers": SentinelTokens("«pre»", "[middle]", "§")},
        ),
    ],
)
def test_examples_match_reference_and_round_trip(
    spark, monkeypatch, block_bytes, options
):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block_bytes)
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, edge_case_rows()))
    examples = fill_in_middle(docs.withColumn("n_units", lit("own")), **options)
    assert examples.columns == [*docs.columns, *EXAMPLE_COLUMNS]
    assert_same_rows(
        examples.select("doc_id", *EXAMPLE_COLUMNS),
        [reference_infill(*row, **options) for row in edge_case_rows()],
    )
    restored = restore_texts(
        examples.drop("text"), options.get("markers", SentinelTokens())
    )
    assert_same_rows(
        restored.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in edge_case_rows()],
    )


def test_malformed_outputs_restore_to_null(spark):
    malformed = [
        ("psm", "<S>b<P>a<M>"),
        ("spm", "x<S><P><M>"),
        ("psm", "<P>a<S>"),
        ("other", "a"),
        (None, "a"),
    ]
    rows = [(*row, None) for row in [*malformed, ("plain", None), ("psm", None)]] + [
        ("spm", "<S>c<P>a<M>b", "abc")
    ]
    restored = restore_texts(table(spark, "form string, output string", rows, 1))
    assert_same_rows(restored, rows)


@pytest.mark.parametrize("unit", infilling.UNITS)
def test_invalid_utf8_and_very_long_texts_round_trip_byte_for_byte(spark, unit):
    texts = ["string(unhex('80FF0A41E20A80'))", r"repeat('wörd\n', 5000000)"]
    docs = spark.range(3, 4).selectExpr(
        f"posexplode(array({', '.join(texts)})) AS (doc_id, text)"
    )
    restored = restore_texts(
        fill_in_middle(docs, unit=unit).withColumnRenamed("text", "original")
    )
    assert (
        restored.filter(
            "text = original AND octet_length(output) = octet_length(text) + 9"
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "texts",
    [("<P>", "<P>", "<S>"), ("", "b", "c"), ("ab", "bc", "d"), ("aa", "b", "c")],
)
def test_rejects_ambiguous_sentinel_tokens(texts):
    with pytest.raises(ValueError):
        SentinelTokens(*texts)


def test_empty_input(spark):
    assert restore_texts(fill_in_middle(table(spark, DOCS_SCHEMA, []))).collect() == []


def test_query_matches_sql_on_sample_with_one_udf_per_direction_and_no_shuffle(
    spark, sample_dir, capsys
):
    result = queries.infilling_examples(spark, sample_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("of_batches(") == 2 and "Exchange" not in plan
    expected = run_sql(
        queries_sql.INFILLING_EXAMPLES,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
