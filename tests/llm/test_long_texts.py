"""Long texts are processed in chunks, with identical results and memory bounded by a small multiple of their size."""

import random
import tracemalloc
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest

from streetmill.llm import decontamination, simhash, substring_dedup, suffix_dedup
from streetmill.llm import texts as text_arrays
from tests.llm import by_hand
from tests.llm.corpora import documents, random_text, repetitive_texts
from tests.support import assert_same_rows


def test_small_chunk_size_does_not_change_results(spark, monkeypatch):
    texts = repetitive_texts() | {
        300: " " * 200 + "two words" + " " * 200,
        301: "x" * 300 + " y",
        302: "\n" * 300,
    }
    docs = documents(spark, texts)
    baseline = substring_dedup.remove_repeated_words(docs).toArrow()
    monkeypatch.setattr(text_arrays, "PIECE_BYTES", 90)
    assert_same_rows(substring_dedup.remove_repeated_words(docs), baseline)
    assert_same_rows(
        suffix_dedup.remove_repeated_bytes(docs), by_hand.repeated_bytes(texts, 100)
    )
    fingerprints = docs.select("text", simhash.fingerprint("text")).collect()
    assert all(
        fingerprint % 2**64 == by_hand.fingerprint(text)
        for text, fingerprint in fingerprints
    )


def find_quotes(docs):
    benchmark = SimpleNamespace(value=[[("item", b"w0 w3 w6")]])
    find_hits = partial(decontamination._find_window_hits, window=13)
    return list(
        decontamination._scan_shards(
            [docs.drop_columns("spans")], benchmark, find_hits, 4 << 20
        )
    )


@pytest.mark.parametrize(
    "task",
    [
        find_quotes,
        lambda docs: simhash._compute_fingerprints(docs["text"], 3),
        lambda docs: list(substring_dedup._remove_spans([docs])),
        lambda docs: list(suffix_dedup._cut([docs])),
    ],
    ids=["decontamination", "simhash", "substrings", "suffixes"],
)
def test_peak_memory_stays_under_300_mb_for_50_mb_text(task):
    passage = random_text(random.Random(0), 100_000, 10**9).encode()
    text = (passage * 50)[: 50 << 20].decode(errors="ignore")
    spans = pa.array(
        [[(5, 3_000_000)]],
        pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    )
    docs = pa.record_batch({"doc_id": [1], "text": [text], "spans": spans})
    tracemalloc.start()
    try:
        task(docs)
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()
