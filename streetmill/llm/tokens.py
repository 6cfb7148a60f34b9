"""Batch tokenization using a vocabulary file in the ``tokenizers`` library's format."""

from __future__ import annotations

import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from streetmill.llm.arrays import lengths_to_offsets
from streetmill.llm.texts import ByteBatch, binary_array
from streetmill.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 16 << 20
_PUNCTUATION = ".,;:!?"

# UTF-8 lead bytes of all characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# ASCII and Latin-1 letters, with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)

# Byte-level models map printable bytes to themselves and all other bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """Read a vocabulary file as text. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return (
        files.read_text(spark, path) if "://" in path else Path(path).read_text("utf-8")
    )


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors."""
    return spark.sparkContext.broadcast({"vocabulary": read_vocabulary(spark, path)})


def get_encoder(broadcast: Broadcast) -> Encoder:
    """Return this process's encoder, stored on the broadcast value so that its word cache is reused across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["vocabulary"])
    return broadcast.value["encoder"]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, several times faster.

    Tokens from a byte-level tokenizer never cross a word boundary, so each distinct word is encoded once and cached.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._tokenize = self._tokenizer.model.tokenize
        self._words = self._ids = pa.array([], pa.large_binary())
        self.id_count = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Null text has no tokens."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )
            return ids, lengths_to_offsets(np.array(list(map(len, encodings))))
        raw = ByteBatch.of(texts)
        starts = _find_word_starts(raw)
        words = binary_array(raw.data, starts).dictionary_encode()
        encoded = ByteBatch.of(self._ids_of(words.dictionary).take(words.indices))
        return (
            encoded.data.view(ID_TYPE),
            encoded.bounds[np.searchsorted(starts, raw.bounds)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes > _CACHE_BYTES:
            self._words = self._ids = self._words[:0]
        # Look up cached words in the batch so that the hash table is built on the batch rather than the whole cache.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        ids = []
        bounds = [0]
        for word in uncached_words.to_numpy(zero_copy_only=False):
            ids += self._encode_word(word)
            bounds.append(ID_TYPE.itemsize * len(ids))
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, binary_array(np.array(ids, ID_TYPE), np.array(bounds))]
        )
        return self._ids.take(cache_indices)

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word. Plain words skip pre-tokenization, which takes most of the tokenizer's time."""
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._tokenize(
                    word.decode("latin-1").translate(_BYTE_CHARACTERS)
                )
            ]
        return self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        ).ids


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & {" ", *_PUNCTUATION} for token in added_tokens)
    )


def _find_word_starts(texts: ByteBatch) -> np.ndarray:
    """Return the byte offsets that are guaranteed token boundaries.

    These are text boundaries, spaces before words, punctuation after ASCII letters, and both sides of an isolated
    line feed.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return texts.translated(bytes(code in byte_values for code in range(256))).view(
            bool
        )

    data = texts.data
    can_start_word = ~byte_mask(_WHITESPACE_LEAD_BYTES)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data == ord(" "))[:-1] & can_start_word[1:]
    is_start[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1]
        & byte_mask(_PUNCTUATION.encode())[1:]
    )
    line_feeds = 1 + np.flatnonzero(
        (data.view(np.int8) > ord(" "))[:-2]
        & (data == ord("\n"))[1:-1]
        & can_start_word[2:]
    )
    is_start[line_feeds] = is_start[line_feeds + 1] = is_start[texts.bounds] = True
    return np.flatnonzero(is_start)
