"""Detect near-duplicate documents with a meet-in-the-middle search over SimHash fingerprints (Charikar, 2002).

Two fingerprints within Hamming distance d share a variant within ceil(d / 2) bits of each. Every distinct fingerprint
therefore emits all variants in its Hamming ball of that radius, and only fingerprints sharing a variant are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    lit,
)

from streetmill.llm import arrays
from streetmill.llm.corpus import deduplicate_by_key, exclude_documents
from streetmill.llm.texts import WHITESPACE, WordBatch, is_long, make_translation_table
from streetmill.operators.components import connected_components
from streetmill.operators.sizing import spread
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize

_WORD_TRANSLATION = make_translation_table(WHITESPACE, lower_case=True)
_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component
    is labelled with its smallest id. Null, empty and blank texts have fingerprint zero and are matched like any
    other. See ``corpus.deduplicate_by_key`` for how document ids are handled.

    Long texts are processed in chunks without truncation. Other columns are ignored, and empty input produces no rows.
    """
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))
    fingerprints = materialize(
        texts.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    # Duplicates are combined before any shuffle, which also limits a variant to one row per point in its Hamming ball.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        find_hamming_edges(spread(distinct), max_distance)
    )
    joined = distinct.join(components, col("doc_id") == col("vertex"), "left")
    component_ids = materialize(
        joined.select(
            "fingerprint", coalesce("component", "doc_id").alias("component_id")
        )
    )
    return salted_join(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all columns."""
    duplicates = find_near_duplicate_groups(docs, **options).filter(
        "doc_id != component_id"
    )
    return exclude_documents(deduplicate_by_key(docs), duplicates.select("doc_id"))


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified ``doc_id`` pairs connecting all fingerprints within ``max_distance``. Inputs must be distinct.

    Fingerprints sharing a variant are paired only with the one nearest to it (the hub). If two of them are within
    ``max_distance`` via that variant, both are within ``max_distance`` of the hub, so connectivity is preserved.
    """
    radius = (max_distance + 1) // 2
    bits = [1 << bit for bit in range(63)] + [-1 << 63]
    flip_masks = [
        sum(flipped)
        for count in range(radius + 1)
        for flipped in combinations(bits, count)
    ]
    exploded = fingerprints.withColumn(
        "flip", explode(lit(np.array(flip_masks, np.int64)))
    )
    variants = exploded.selectExpr("fingerprint ^ flip AS variant", "flip", "doc_id")
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flip"), "flip")
    hub_columns = {
        f"hub_{name}": first(name).over(variant_window) for name in ("flip", "doc_id")
    }
    candidates = variants.withColumns(hub_columns).filter("flip != hub_flip")
    pairs = candidates.selectExpr(
        "hub_doc_id", "doc_id", "flip ^ hub_flip AS difference"
    ).distinct()
    return pairs.filter(bit_count("difference") <= max_distance).drop("difference")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined by single spaces. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in arrays.slice_by_size(texts)
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return arrow_udf(fingerprint_batch, "bigint")(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    long_mask = is_long(texts)
    votes = np.zeros((len(texts), 64), np.int64)
    votes[~long_mask] = _compute_bit_votes(texts.filter(~long_mask), shingle_words, 1)
    for row in np.flatnonzero(long_mask):
        for word_offset, chunk in WordBatch.pieces(
            texts[row].as_buffer().to_pybytes(), shingle_words - 1, _WORD_TRANSLATION
        ):
            votes[row] += _compute_bit_votes(
                pa.array([chunk]), shingle_words, shingle_words
            )[0]
        if word_offset == 0:
            # The last chunk contains all the words, which may be too few for a full shingle.
            votes[row] = _compute_bit_votes(pa.array([chunk]), shingle_words, 1)[0]
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def _compute_bit_votes(
    texts: pa.Array, shingle_words: int, min_words: int
) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number with it clear."""
    words = WordBatch.of(texts, _WORD_TRANSLATION)
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts >= min_words, word_counts - widths + 1, 0)
    word_offsets = arrays.ranges(words.bounds[:-1], words.bounds[:-1] + shingle_counts)
    starts = words.starts[word_offsets]
    ends = words.starts[word_offsets + np.repeat(widths, shingle_counts)] - 1
    shingles = words.joined().slices(starts, ends)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(word_offsets)
    )

    has_shingles = shingle_counts > 0
    text_starts = arrays.lengths_to_offsets(shingle_counts)[:-1][has_shingles]
    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    for byte, column in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            bit_counts[has_shingles, 8 * byte + bit] = np.add.reduceat(
                (column >> bit) & 1, text_starts, dtype=np.int32
            )
    return 2 * bit_counts - shingle_counts[:, None]
