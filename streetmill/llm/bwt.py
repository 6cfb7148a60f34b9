"""Burrows-Wheeler transform (BWT) of a collection of short strings, built column by column with sequential file I/O.

Each pass copies one file to another while inserting one more column of the strings, from last to first. It also
computes the insert positions of the next, longer suffixes and their longest common prefix (LCP) with each neighbour
(Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings", 2016).

A file has one record per suffix, in sorted order: the symbol preceding the suffix, and its LCP length with the
previous suffix. Both fields are stored as one byte when the values fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from streetmill.llm.arrays import lengths_to_offsets, range_minima
from streetmill.llm.texts import ByteBatch

BUFFER_RECORDS = 1 << 16

# Sentinel that precedes the first byte of each string. Bytes present in the input are encoded starting from 1.
_END_MARKER = 0


class BwtIndex(NamedTuple):
    """The BWT (``symbols``), LCP array (``common``) and suffix array (``suffixes``), in sorted suffix order."""

    symbols: np.ndarray
    common: np.ndarray
    suffixes: np.ndarray


class _SuffixColumn(NamedTuple):
    """The sorted suffixes inserted by one pass: string indices, insert positions and LCPs with both neighbours."""

    strings: np.ndarray
    places: np.ndarray
    above: np.ndarray
    below: np.ndarray


def index_collection(
    strings: ByteBatch,
    new_file: Callable[[], BinaryIO],
    buffer_records: int = BUFFER_RECORDS,
) -> BwtIndex:
    """Index every suffix of every string. Empty suffixes sort first, and ties are broken by string order."""
    lengths = np.diff(strings.bounds)
    codes = np.cumsum(np.bincount(strings.data, minlength=256) > 0)
    dtype = np.min_scalar_type(max(codes[-1], lengths.max(initial=0)))
    text = codes.astype(dtype)[strings.data]
    column = _SuffixColumn(*np.zeros((4, 0), np.int64))
    size = 0
    with new_file() as source, new_file() as target:
        # A string is only added once its last column is reached, so passes over a few long strings copy small files.
        for offset in range(lengths.max(initial=0), -1, -1):
            column = _with_empty_suffixes(column, lengths, offset)
            prev_positions = strings.bounds[column.strings] + offset - 1
            symbols = (
                text[prev_positions]
                if offset
                else np.full(len(prev_positions), _END_MARKER, dtype)
            )
            size += len(symbols)
            scan = _ScanState(len(symbols), int(codes[-1]) + 1, dtype)
            for records, inserted, rows in _merge_column(
                source, target, size, column, symbols, buffer_records
            ):
                scan.read(records, inserted, rows)
            source, target = target, source

            # LF mapping: extended suffixes sort by their new first symbol, and ties keep their previous order.
            order = np.argsort(symbols, kind="stable")
            insert_positions = lengths_to_offsets(scan.counts)[symbols] + scan.ranks
            column = _SuffixColumn(
                column.strings[order],
                insert_positions[order],
                scan.above[order],
                scan.below[order],
            )
        source.seek(0)
        symbols, lcp = np.frombuffer(source.read(), dtype).reshape(-1, 2).T
    return BwtIndex(symbols, lcp, _build_suffix_array(symbols, strings))


def _with_empty_suffixes(
    column: _SuffixColumn, lengths: np.ndarray, offset: int
) -> _SuffixColumn:
    """Add empty suffixes for strings that end at ``offset``, and shift the other positions past all empty suffixes."""
    active_strings = np.flatnonzero(lengths >= offset)
    positions = np.flatnonzero(lengths[active_strings] == offset)
    empty = _SuffixColumn(
        active_strings[positions],
        positions,
        np.zeros_like(positions),
        np.zeros_like(positions),
    )
    return _SuffixColumn(
        *map(
            np.concatenate,
            zip(empty, column._replace(places=column.places + len(active_strings))),
        )
    )


def _merge_column(
    source: BinaryIO,
    target: BinaryIO,
    size: int,
    column: _SuffixColumn,
    symbols: np.ndarray,
    buffer_records: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Copy a file while inserting a column. Yield each buffer, the indices of its new suffixes and their rows in it."""
    record_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    source.seek(0)
    target.seek(0)
    for start in range(0, size, buffer_records):
        records = np.empty((min(buffer_records, size - start), 2), symbols.dtype)
        inserted = np.arange(
            *np.searchsorted(column.places, [start, start + len(records)])
        )
        rows = column.places[inserted] - start
        is_existing = np.ones(len(records), bool)
        is_existing[rows] = False
        existing_bytes = source.read((len(records) - len(rows)) * record_dtype.itemsize)
        records.view(record_dtype).ravel()[is_existing] = np.frombuffer(
            existing_bytes, record_dtype
        )
        predecessors = slice(
            *np.searchsorted(column.places, [start - 1, start + len(records) - 1])
        )
        records[column.places[predecessors] + 1 - start, 1] = column.below[predecessors]
        records[rows, 0], records[rows, 1] = symbols[inserted], column.above[inserted]
        target.write(records)
        yield records, inserted, rows


class _ScanState:
    """Ranks and LCP values accumulated during one pass for the symbol preceding each inserted suffix.

    ``ranks`` counts the symbol's earlier occurrences. Its nearest occurrences on either side become the extended
    suffix's neighbours. The LCP with each, ``above`` and ``below``, is one more than the minimum LCP in between.
    """

    def __init__(self, column_size: int, alphabet_size: int, dtype: np.dtype):
        self.counts = np.zeros(alphabet_size, np.int64)
        self.ranks, self.above, self.below = np.zeros((3, column_size), np.int64)
        self._symbols, self._common = np.empty((2, 0), dtype)
        self._inserted, self._rows = np.empty((2, 0), np.int64)

    def read(self, records: np.ndarray, inserted: np.ndarray, rows: np.ndarray) -> None:
        """Process the next buffer. Only the last occurrence of each symbol is carried over from earlier buffers."""
        self.counts[self._symbols] -= 1
        inserted = np.append(self._inserted, inserted)
        rows = np.append(self._rows, rows + len(self._symbols))
        symbols = np.concatenate([self._symbols, records[:, 0]])
        lcp = np.concatenate([self._common, records[:, 1]])
        order = np.argsort(symbols, kind="stable")
        is_new = np.zeros(len(symbols), bool)
        alphabet = np.arange(len(self.counts), dtype=symbols.dtype)
        offsets = np.append(
            np.searchsorted(symbols, alphabet, sorter=order), len(symbols)
        )

        is_new[rows] = True
        slots = np.flatnonzero(is_new.take(order))
        suffixes = inserted[np.argsort(symbols[rows], kind="stable")]
        new_symbols = symbols[order[slots]]
        self.ranks[suffixes] = self.counts[new_symbols] + slots - offsets[new_symbols]
        self.counts += np.diff(offsets)

        has_prev = slots > offsets[new_symbols]
        has_next = slots + 1 < offsets[1:][new_symbols]
        pair_starts = np.append(slots[has_prev] - 1, slots[has_next])
        pair_lcp = (
            range_minima(lcp, order[pair_starts] + 1, order[pair_starts + 1] + 1) + 1
        )
        self.above[suffixes[has_prev]], self.below[suffixes[has_next]] = np.split(
            pair_lcp, [has_prev.sum()]
        )

        last_rows = np.sort(order[offsets[1:][np.diff(offsets) > 0] - 1])
        self._symbols, self._common = symbols[last_rows], np.minimum.reduceat(
            lcp, np.append(0, last_rows[:-1] + 1)
        )
        self._rows = np.flatnonzero(is_new[last_rows])
        self._inserted = inserted[np.searchsorted(rows, last_rows[self._rows])]


def _build_suffix_array(symbols: np.ndarray, strings: ByteBatch) -> np.ndarray:
    """Build the suffix array by following the LF mapping backwards through each string from its empty suffix."""
    lf_mapping, suffixes = np.empty((2, len(symbols)), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    rows = np.arange(len(strings.bounds) - 1)
    positions = strings.bounds[1:]
    while len(rows):
        suffixes[rows] = positions
        has_prev_symbol = symbols[rows] != _END_MARKER
        rows = lf_mapping[rows[has_prev_symbol]]
        positions = positions[has_prev_symbol] - 1
    return suffixes
