"""Test the corpus pipeline on the sample data and on a synthetic corpus with a targeted case for each stage."""

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline
from streetmill.llm.corpus import deduplicate_by_key
from streetmill.sources.scratch import materialize
from streetmill.sources.store import TableStore
from tests.llm import by_hand
from tests.llm.corpora import table, read_texts, with_conflicting_columns
from tests.llm.test_language_id import random_text_in_language
from tests.support import write_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: random_text_in_language(rng, "ka", 80) for doc_id in range(12)
    }
    benchmark_text = random_text_in_language(rng, "ka", 20)
    clean_texts[5] = random_text_in_language(rng, "ka", 20_000)
    texts = {doc_id: f"{text}\nkaka tuma" for doc_id, text in clean_texts.items()}
    texts |= {
        20: None,
        21: "",
        22: "1 2 3",
        23: "日本語",
        30: "kaka tuma",
        40: clean_texts[0].upper(),
        50: f"ma no {benchmark_text}",
    }
    rows = [
        (doc_id, text, None if doc_id in (3, 23) else "ka", f"site {doc_id}")
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [*rows, rows[1], (None, "kaki tuma", None, None)])
    )
    write_rows(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, benchmark_text)],
    )

    *filtered_dfs, packed_df = stage_results(spark, docs, str(tmp_path))
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    id_diffs = [
        {row.doc_id for row in df.collect()} ^ set(clean_texts)
        for df in [*filtered_dfs, packed_df]
    ]
    assert id_diffs == [{None, 30, 40, 50}, {None, 40, 50}, {50}, set(), set()]
    actual = filtered_dfs[-1].select("doc_id", "text", "n_chars").collect()
    assert sorted(actual) == [
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    ]


def test_keeps_one_copy_of_syndicated_article_and_strips_footer(spark, tmp_path):
    rng = random.Random(1)
    article = f"{random_text_in_language(rng, 'ka', 40)}\n{random_text_in_language(rng, 'ka', 40)}"
    other_texts = [random_text_in_language(rng, "ka", 80) for _ in range(12)]
    rows = [
        (doc_id, f"{text}\nkaka tuma", "ka", f"site {doc_id}")
        for doc_id, text in enumerate([*other_texts, *[article] * 25])
    ]
    write_rows(tmp_path / "benchmark.parquet", "item_id bigint, text string", [])
    *_, clean_df, _ = stage_results(
        spark, table(spark, DOCS_SCHEMA, rows), str(tmp_path)
    )
    assert sorted(clean_df.select("doc_id", "text").collect()) == list(
        enumerate([*other_texts, article])
    )


def test_deduplicate_by_key_is_independent_of_row_order(spark):
    rows = [
        (1, "same", source, [("server", server)])
        for source in (None, "b", "a")
        for server in "xy"
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = table(
            spark,
            "doc_id bigint, text string, source string, headers map<string, string>",
            ordered_rows,
            1,
        )
        assert list(map(tuple, deduplicate_by_key(docs).collect())) == [
            (1, "same", "b", {"server": "y"})
        ]


def test_empty_tables(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCS_SCHEMA, [])
    write_rows(tmp_path / "benchmark.parquet", "item_id bigint, text string", [])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert TableStore(spark, str(tmp_path / "out")).read("sequences").collect() == []


def test_failed_run_resumes_and_changed_inputs_rerun_only_downstream_stages(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    started_stages = []
    texts = [random_text_in_language(rng, "ka", 80) for _ in range(3)]
    rows = [
        (doc_id, text, "ka", "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    write_rows(tmp_path / "documents.parquet", DOCS_SCHEMA, rows)
    write_rows(tmp_path / "benchmark.parquet", "item_id bigint, text string", [])

    def instrument_stage(name, stage):
        def run(*args):
            started_stages.append(name)
            if started_stages.count("packing") == 1:
                raise OSError("made-up loss of the cluster")
            return stage(*args)

        return name, run

    def publish_and_get_doc_ids():
        sequences = corpus_pipeline.publish(spark, input_dir, output_dir)[
            "sequences"
        ].collect()
        return sorted(
            chunk.doc_id for sequence in sequences for chunk in sequence.pieces
        )

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(OSError):
        publish_and_get_doc_ids()
    assert started_stages == stage_names and "sequences" not in TableStore(
        spark, output_dir
    )
    assert publish_and_get_doc_ids() == publish_and_get_doc_ids() == [
        0,
        1,
        2,
    ] and started_stages == [*stage_names, "packing"]

    write_rows(
        tmp_path / "benchmark.parquet", "item_id bigint, text string", [(1, texts[1])]
    )
    assert publish_and_get_doc_ids() == [0, 2] and started_stages == [
        *stage_names,
        "packing",
        *stage_names[-2:],
    ]

    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    (tmp_path / tokenizer_path.name).write_bytes(tokenizer_path.read_bytes() + b"\n")
    monkeypatch.setenv("TOKENIZER_DIR", input_dir)
    assert publish_and_get_doc_ids() == [0, 2] and started_stages == [
        *stage_names,
        "packing",
        *stage_names[-2:],
        "packing",
    ]


def test_sample_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    language_filtered_df, _, _, clean_df, packed_df = stage_results(
        spark, docs, sample_dir
    )
    texts = dict(clean_df.select("doc_id", "text").collect())
    assert (
        language_filtered_df.count()
        >= 0.98 * docs.count()
        > len(texts)
        > 0.8 * docs.count()
    )
    assert len(set(map(by_hand.fingerprint, texts.values()))) == len(texts)
    assert not any(
        row[-1]
        for row in by_hand.contamination(
            texts, read_texts(sample_dir, "benchmark").items(), 13
        )
    )
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == set(texts)
