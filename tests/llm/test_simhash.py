import random

import pytest

from streetmill.llm import queries
from streetmill.llm.simhash import (
    find_hamming_edges,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm import by_hand
from tests.llm.corpora import (
    documents,
    random_text,
    repetitive_texts,
    table,
    read_texts,
)
from tests.support import assert_same_rows, components


def expected_groups(texts):
    fingerprints = {doc_id: by_hand.fingerprint(text) for doc_id, text in texts.items()}
    return [
        (doc_id, fingerprints[doc_id], group_id)
        for doc_id, group_id in by_hand.hamming_components(fingerprints, 2).items()
    ]


def test_groups_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_text = random_text(rng, 600)
    texts = repetitive_texts() | {
        1000 + i: f"{base_text} {random_text(rng, 3)}" for i in range(30)
    }
    texts |= {2000 + i: "copy" for i in range(40)} | {3000: random_text(rng, 70_000)}
    expected = expected_groups(texts)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    actual = find_near_duplicate_groups(documents(spark, texts)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_all_pairs(spark, distance):
    rng = random.Random(distance)
    bit_masks = [-(2**63), *(1 << bit for bit in range(0, 63, 3))]
    fingerprints = {sum(rng.sample(bit_masks, rng.randrange(8))) for _ in range(90)}
    edges = find_hamming_edges(
        table(
            spark, "doc_id bigint, fingerprint bigint", zip(fingerprints, fingerprints)
        ),
        distance,
    ).collect()
    assert len(set(edges)) == len(edges)
    assert components(
        [*edges, *zip(fingerprints, fingerprints)]
    ) == by_hand.hamming_components({fp: fp for fp in fingerprints}, distance)


def test_keeps_one_document_per_group(spark):
    docs = documents(
        spark, {4: "A  b c", 2: "a b\nC", 5: None, 6: " ", 7: "other words here"}
    )
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 5, 7]


def test_no_documents(spark):
    assert remove_near_duplicates(documents(spark, {})).collect() == []


def test_query_on_sample(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(read_texts(sample_dir))
    ]
    assert_same_rows(queries.simhash_components(spark, sample_dir), expected)
