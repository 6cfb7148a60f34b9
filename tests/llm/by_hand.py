"""Brute-force reference implementations of the corpus operators in pure Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

import xxhash

from tests.support import components


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in grouped)
    ]


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def contamination(
    texts: dict, benchmark_items: Iterable[tuple], window: int
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    results = []
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    matched_positions.update(range(start, start + width))
                    item_ids |= ngram_index[words[start : start + width]]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, item_ids - {None})),
                is_contaminated,
            )
        )
    return results


def repeated_bytes(texts: dict, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed.update(
                    range(
                        start + (window - 1) * (start + window - 2 in removed),
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        results.append((doc_id, len(data), positions_to_spans(removed), deduplicated))
    return results


def repeated_words(texts: dict, window: int) -> list[tuple]:
    tokenized = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    ngram_counts = Counter(
        words[i : i + window]
        for words in tokenized.values()
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized.items():
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[words[i : i + window]] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        deduplicated = [word for pos, word in enumerate(words) if pos not in removed]
        results.append((doc_id, len(words), positions_to_spans(removed), deduplicated))
    return results


def fingerprint(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_components(hashes: dict[int, int], max_distance: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]
    return components([*edges, *zip(hashes, hashes)])
