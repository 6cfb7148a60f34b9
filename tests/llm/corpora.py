"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 + 2",
    "É",
    "one",
    "One\u00a0two\x0bTHREE\x00four",
    "日本語 の 文",
    "a\r\nb\n",
    "😀 ok",
]

# Names that the operators use for intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    anchor content copies count cut document draw example group guess judged length line listed location ordinal
    repeated row site tile a.b
""".split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build shuffled documents with conflicting columns, a duplicate row, a duplicate id with null text and a null id."""
    rows = list(texts.items())
    rows += [rows[-1], (rows[-1][0], None), (None, rows[-1][1])] if rows else []
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def random_text(rng: random.Random, num_words: int, vocabulary: int = 400) -> str:
    return " ".join(
        f"{'wäW'[word_id % 3]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=num_words)
    )


def repetitive_texts(seed: int = 0) -> dict[int, str | None]:
    """Generate exact duplicates, near-duplicates, texts sharing a passage, periodic texts and edge cases."""
    rng = random.Random(seed)
    passage = random_text(rng, 50)
    original = random_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 700,
        "ab " * 150,
        random_text(rng, 7) * 30,
        original.replace(" ", "\n "),
        *[original] * 6,
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
        for _ in range(25)
    ]
    texts += [
        original[:pos] + "X" + original[pos + 1 :]
        for pos in rng.sample(range(len(original)), 6)
    ]
    texts += [random_text(rng, 120, vocabulary=2) for _ in range(4)] + [
        random_text(rng, 90) for _ in range(10)
    ]
    return dict(zip(rng.sample(range(-20, 200), len(texts)), texts))


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, arrow_table in tables.items():
            conn.register(name, arrow_table)
        return pa.table(conn.sql(sql))
