import math
import random
import re
import zlib

from streetmill.llm import queries
from streetmill.llm.language_id import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows, read_table, write_rows

DOCS_SCHEMA = "doc_id bigint, lang string, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki tu ma no".split(),
    "st": "str eng lich ö sch".split(),
    "ру": "ру ка ни сто же".split(),
}


def random_text_in_language(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def labelled_rows():
    rng = random.Random(0)
    return [
        (doc_id, lang, random_text_in_language(rng, lang, 60))
        for doc_id, lang in enumerate(["ka"] * 60 + ["st", "ру"] * 8)
    ]


def test_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(1)
    edge_case_rows = [
        (None, None, "zzz"),
        (1, "none", None),
        (2, "digits", "123"),
        (3, "tiny", "k"),
        (4, "und", "zzz"),
    ]
    model = train_language_model(
        with_conflicting_columns(
            table(spark, DOCS_SCHEMA, labelled_rows() * 2 + edge_case_rows)
        )
    )
    assert model["lang"].to_pylist() == ["ka", "st", "tiny", "ру"]

    identifiable_rows = [
        (1, lang, random_text_in_language(rng, lang, 12).upper()) for lang in SYLLABLES
    ] * 2
    identifiable_rows += [
        (
            None,
            "st",
            random_text_in_language(rng, "ka", 20_000)
            + random_text_in_language(rng, "st", 100_000),
        )
    ]
    non_alphabetic_rows = [
        (2, "und", text) for text in (None, "", " \n", "12 + 3", "😀")
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [*identifiable_rows, *non_alphabetic_rows, (3, "unknown", "日本語の文")],
        )
    )
    for row in identify_languages(docs, model).collect():
        assert row.lang_pred == row.lang or (
            row.lang == "unknown" and row.lang_pred != "und"
        )
        assert 0.2 < row.score <= 1 if row.lang in SYLLABLES else row.score == 0
    filtered = filter_identified_documents(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select("doc_id", "lang", "text"), identifiable_rows)


def test_predictions_and_scores_match_reference_greedy_parse_of_full_text(spark):
    rng = random.Random(2)
    training_texts = {
        lang: random_text_in_language(rng, lang, 300) for lang in sorted(SYLLABLES)
    }

    def normalize(text):
        return b"".join(
            word + b" "
            for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
        )

    def estimate_cross_entropy(text, reference):
        n_phrases = start = 0
        while start < len(text):
            end = start + 1
            while end < len(text) and text[start : end + 1] in reference:
                end += 1
            n_phrases, start = n_phrases + 1, end
        return n_phrases * (math.log2(len(reference) + 1) + 8) / len(text)

    def predict(text):
        entropies = {
            lang: estimate_cross_entropy(normalize(text), normalize(reference))
            for lang, reference in training_texts.items()
        }
        best, second_best = sorted([*entropies.values(), 8, 8])[:2]
        return text, min(entropies, key=entropies.get), 1 - best / second_best

    texts = [
        *training_texts.values(),
        training_texts["ka"][:700] * 9,
        "a" * 3_000,
        "ka" * 3_001,
        "Ö, 3",
    ]
    texts += [
        random_text_in_language(rng, lang_a, rng.randrange(900))
        + random_text_in_language(rng, lang_b, 400)
        for lang_a in training_texts
        for lang_b in training_texts
    ]
    model = train_language_model(
        table(spark, "lang string, text string", training_texts.items())
    )
    assert_same_rows(
        identify_languages(table(spark, "text string", zip(texts)), model),
        map(predict, texts),
    )


def test_unlabelled_corpus_keeps_alphabetic_texts_and_logs_warning(spark, caplog):
    docs = table(
        spark, DOCS_SCHEMA, [(1, None, "kaki tuma"), (2, None, "1 2"), (3, None, None)]
    )
    assert [
        row.doc_id
        for row in filter_identified_documents(
            docs, train_language_model(docs)
        ).collect()
    ] == [1]
    assert "no labelled text" in caplog.text


def test_ties_resolve_alphabetically_and_are_not_filtered_out(spark):
    docs = table(spark, DOCS_SCHEMA, [(1, "b", "same text"), (2, "a", "same text")])
    model = train_language_model(docs)
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("a", 0)}
    assert filter_identified_documents(docs, model).count() == 2


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    model = train_language_model(
        table(spark, DOCS_SCHEMA, labelled_rows()), total_bytes=3_000
    )
    assert model["n_bytes"].to_pylist() == [1_000] * 3
    assert model.equals(
        train_language_model(
            table(spark, DOCS_SCHEMA, labelled_rows()[::-1], 1), total_bytes=3_000
        )
    )


def test_empty_tables(spark):
    model = train_language_model(table(spark, DOCS_SCHEMA, []))
    assert identify_languages(table(spark, DOCS_SCHEMA, []), model).collect() == []
    assert_same_rows(
        identify_languages(table(spark, "text string", [("a",)]), model),
        [("a", "und", 0.0)],
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = labelled_rows()
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    relabelled = [
        (doc_id, "leak" if doc_id in held_out_ids else lang, text)
        for doc_id, lang, text in rows
    ]
    write_rows(tmp_path / "documents.parquet", DOCS_SCHEMA, relabelled)
    result = queries.document_languages(spark, str(tmp_path)).drop("score")
    assert_same_rows(
        result, [(doc_id, doc_id in held_out_ids, lang) for doc_id, lang, _ in rows]
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )
