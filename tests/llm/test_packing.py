import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from streetmill.llm import queries
from streetmill.llm.packing import pack_documents, pack_chunks, to_sequences
from tests.llm.corpora import (
    documents,
    random_text,
    repetitive_texts,
    table,
    read_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def tokens_per_sequence(chunks, token_ids):
    """Return each sequence's token count, asserting that chunks cover documents and sequences without gaps or overlaps."""
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


def test_packed_sequences_preserve_all_document_tokens(spark, ids_of):
    texts = repetitive_texts() | {
        1000: random_text(random.Random(0), 40_000),
        1001: "a<|endoftext|>b",
    }
    token_ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    packed_df = pack_documents(documents(spark, texts), capacity=100, group_docs=20)
    assert max(tokens_per_sequence(packed_df.collect(), token_ids)) == 100
    for sequence in to_sequences(packed_df, capacity=100, pad_id=7).collect():
        expected = [
            token
            for chunk in sequence.pieces
            for token in token_ids[chunk.doc_id][
                chunk.start : chunk.start + chunk.length
            ]
        ]
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected + [7] * padding


def test_packs_chunks_first_fit_decreasing(spark):
    lengths = {1: 2, 2: 5, 3: 7, 4: 4, 5: 3, 6: 5, 7: 2}
    rows = [
        (doc_id, 0, length, bytes(4 * length)) for doc_id, length in lengths.items()
    ]
    packed_df = pack_chunks(
        table(spark, "doc_id bigint, start bigint, length bigint, ids binary", rows),
        7,
        capacity=10,
    )
    expected = [
        (3, 0, 0),
        (5, 0, 7),
        (2, 1, 0),
        (6, 1, 5),
        (4, 2, 0),
        (1, 2, 4),
        (7, 2, 6),
    ]
    assert_same_rows(packed_df.select("doc_id", "sequence_id", "offset"), expected)
    assert_same_rows(
        to_sequences(packed_df, capacity=10).selectExpr("length(ids) div 4"),
        [(10,), (10,), (8,)],
    )


def test_no_documents(spark):
    assert to_sequences(pack_documents(documents(spark, {}))).collect() == []


def test_query_on_sample_has_under_one_percent_padding(spark, sample_dir, ids_of):
    token_ids = {
        doc_id: ids_of(text) for doc_id, text in read_texts(sample_dir).items()
    }
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        for chunk in chunks
    )
    sequence_lengths = tokens_per_sequence(chunks, token_ids)
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
