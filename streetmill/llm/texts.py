"""Batches of texts stored as flat arrays of bytes or words. Null text is treated as empty."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetmill.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

# Longer texts are processed in chunks, since the intermediate arrays take about 30 times the size of the text.
PIECE_BYTES = 2 << 20

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def make_translation_table(separators: bytes, *, lower_case: bool) -> bytes:
    """Build a translation table that maps all separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TRANSLATION = make_translation_table(WHITESPACE, lower_case=False)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array, split at the byte offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def is_long(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that exceed ``PIECE_BYTES`` and should be chunked with ``pieces``."""
    return pc.binary_length(texts).fill_null(0).to_numpy() > PIECE_BYTES


def range_hashes(
    codes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each half-open range of codes."""
    prefix_sums = np.full(len(codes) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums[1:] *= codes
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[ends] - prefix_sums[starts]
    prefix_sums.fill(pow(_HASH_BASE, -1, 1 << 64))
    hashes *= np.cumprod(prefix_sums, out=prefix_sums)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_HASH_BASE)
    return hashes


@dataclass(frozen=True)
class ByteBatch:
    """A batch of UTF-8 texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ByteBatch:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @staticmethod
    def pieces(text: bytes, overlap: int) -> Iterator[tuple[int, bytes]]:
        """Split a text into chunks that overlap by ``overlap`` bytes, yielding ``(offset, chunk)`` pairs."""
        for start in range(0, max(1, len(text) - overlap), PIECE_BYTES):
            yield start, text[start : start + PIECE_BYTES + overlap]

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def codes(self) -> np.ndarray:
        """Return one integer code per byte."""
        return self.data

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as an Arrow array."""
        return pa.array(self.slices(starts, ends), pa.large_binary())

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return map(
            self.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with sorted, disjoint ranges of ``data`` removed. Each must lie within its given row."""
        run_lengths = np.diff(
            np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
            )
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(rows, np.arange(len(self.bounds)))
        ]
        return binary_array(self.data[keep_mask], self.bounds - removed_before)


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split into words, where text ``i`` spans words ``bounds[i]`` up to ``bounds[i + 1]``.

    ``data[starts[j]:starts[j + 1]]`` holds word ``j`` and one trailing space. ``origins[j]`` is the word's byte
    offset in the ``ByteBatch`` of the same texts.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes = CASE_SENSITIVE_TRANSLATION) -> WordBatch:
        raw = ByteBatch.of(texts)
        data = np.insert(raw.translated(rule), raw.bounds[1:], _SPACE)
        in_word = data != _SPACE
        follows_word = np.roll(in_word, 1)
        word_starts, word_ends = (
            np.flatnonzero(in_word != follows_word).reshape(-1, 2).T
        )
        inserted_spaces = np.arange(len(raw.bounds))
        bounds = np.searchsorted(word_starts, raw.bounds + inserted_spaces)
        origins = word_starts - np.repeat(inserted_spaces[:-1], np.diff(bounds))
        return cls(
            data[in_word | follows_word],
            lengths_to_offsets(word_ends - word_starts + 1),
            bounds,
            origins,
        )

    @classmethod
    def pieces(
        cls, text: bytes, overlap: int, rule: bytes = CASE_SENSITIVE_TRANSLATION
    ) -> Iterator[tuple[int, bytes]]:
        """Split a text into chunks that overlap by ``overlap`` words, yielding ``(word_offset, chunk)`` pairs.

        Every n-gram of ``overlap`` + 1 words falls in exactly one chunk. A chunk includes the separators after its
        last word, so with no overlap the chunks concatenate to the original text.
        """
        separators = re.escape(
            bytes(code for code in range(256) if rule[code] == _SPACE)
        )
        word_pattern = b"[^%b]*+[%b]++(?=.)" % (separators, separators)
        word_regex, overlap_regex = (
            re.compile(b"(?s:%b){%d}+" % (word_pattern, count))
            for count in (1, overlap)
        )
        start = word_offset = 0
        while (word_match := word_regex.match(text, start + PIECE_BYTES)) and (
            overlap_match := overlap_regex.match(text, word_match.end())
        ):
            yield word_offset, text[start : overlap_match.end()]
            word_offset += int(
                cls.of(pa.array([text[start : word_match.end()]]), rule).bounds[-1]
            )
            start = word_match.end()
        yield word_offset, text[start:]

    def column(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return binary_array(self.data, self.starts)

    def codes(self) -> np.ndarray:
        """Return one hash code per word. Equal words have equal codes."""
        return range_hashes(self.data, self.starts[:-1], self.starts[1:])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given word ranges as an Arrow array."""
        return self.joined().cut(self.starts[starts], self.starts[ends])

    def joined(self) -> ByteBatch:
        """Return the texts with exactly one space after each word."""
        return ByteBatch(self.data, self.starts[self.bounds])
