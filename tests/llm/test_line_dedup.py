import pyarrow.parquet as pq
import pytest

from streetmill.llm import queries, queries_sql
from streetmill.llm.line_dedup import remove_boilerplate, find_frequent_lines
from tests.llm.corpora import run_sql, table, with_conflicting_columns
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"
LONG_TEXT = "\n".join(f"line {number}" for number in range(30_000))

# Synthetic documents: (doc_id, source, text, expected text after boilerplate removal).
CASES = [
    (1, "a", "Sign in\nfirst\n\nOur shop", "first\n\nOur shop"),
    (2, "b", "second\r\n  Sign in \r\n\n", "second\r\n\n"),
    (3, "c", "Sign in\n\nSign in", ""),
    (4, "a", "Our shop\nOur shop\nsign in", "Our shop\nOur shop\nsign in"),
    (5, "b", "Our shop", "Our shop"),
    (6, None, "Our shop\nSign in", "Our shop"),
    (6, None, "Our shop\nSign in", "Our shop"),
    (6, "d", "Sign in\nrival", "rival"),
    (None, "d", "nameless\nSign in", "nameless"),
    *(
        (20, site, "An article\nthat all carry\nSign in", "An article\nthat all carry")
        for site in "abcdefg"
    ),
    (7, "e", None, None),
    (8, "f", "", ""),
    (9, "g", LONG_TEXT.replace("\n", "\nSign in\n"), LONG_TEXT),
]


@pytest.mark.parametrize("large", [False, True])
def test_removes_lines_meeting_min_sites_threshold(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, CASES))
    cleaned = remove_boilerplate(docs, min_sites=3, drop_emptied=large)
    assert cleaned.columns == docs.columns
    expected = [
        (doc_id, site, expected_text)
        for doc_id, site, _, expected_text in CASES
        if not (large and doc_id == 3)
    ]
    assert_same_rows(cleaned.select("doc_id", "source", "text"), expected)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    lines = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(id * 1000, id * 1001 - 1)) AS site"
    )
    result = find_frequent_lines(lines, min_sites=300, sketch_bits=8).collect()
    assert sorted(row.line for row in result) == list(range(300, 700))
    assert all(row.n_sites == row.line for row in result if row.is_exact)
    assert {row.is_exact for row in result} == {False, True}


def test_empty_input(spark):
    assert remove_boilerplate(table(spark, DOCS_SCHEMA, [])).collect() == []


def test_query_matches_sql_on_sample(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE, documents=docs)
    assert any(expected["removed_chars"].to_pylist())
    assert_same_rows(queries.documents_without_boilerplate(spark, sample_dir), expected)
