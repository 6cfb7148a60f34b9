"""Suffix array over one shard of text, with vectorised binary search for all suffixes of a query."""

from __future__ import annotations

import numpy as np

from streetmill.llm.arrays import run_start_mask

# Treated as unequal to every symbol, including itself, so that no match can span it.
SENTINEL = -1


class SuffixArray:
    """Suffix array built by prefix doubling. ``symbols`` must end with ``SENTINEL``.

    ``order`` holds the start positions of the sorted suffixes and ``rank`` is its inverse. Each pass sorts only the
    suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.argsort(symbols)
        self.rank = np.empty(size, np.int64)
        self.first_symbols = symbols[self.order]
        unsorted, depth = np.arange(size), 1
        is_group_start = run_start_mask(self.first_symbols) | (
            self.first_symbols == SENTINEL
        )
        while len(unsorted):
            self.rank[self.order[unsorted]] = np.maximum.accumulate(
                unsorted * is_group_start
            )
            unsorted = unsorted[~(is_group_start & np.roll(is_group_start, -1))]
            tied_suffixes = self.order[unsorted]
            keys = self.rank[tied_suffixes] * size + self.rank[tied_suffixes + depth]
            sort_order = np.argsort(keys)
            self.order[unsorted] = tied_suffixes[sort_order]
            is_group_start = run_start_mask(keys[sort_order])
            depth = 2 * depth

    def narrow(
        self, intervals: np.ndarray, depths: np.ndarray | int, continuations: np.ndarray
    ) -> np.ndarray:
        """Given the intervals of strings x (of length ``depths``) and y, return those of their concatenations xy.

        Each column is a [start, end) range in the suffix array. Suffixes with prefix x are sorted by what follows it.
        """
        low = np.tile(intervals[0], 2)
        high = np.tile(intervals[1], 2)
        depths = np.broadcast_to(depths, intervals.shape).ravel()
        targets = continuations.ravel()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_before = self.rank[self.order[middle] + depths[active]] < targets[active]
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
            active = active[low[active] < high[active]]
        return low.reshape(2, -1)


class SuffixSearch:
    """Vectorised lookup of all suffixes of a query. Suffix ``i`` is ``suffix_lengths[i]`` symbols long.

    Intervals are precomputed for all substrings of 1, 2, 4, ... symbols, each from its two halves. A match of any
    length then takes a logarithmic number of binary searches, however repetitive the query or indexed text is.
    """

    def __init__(
        self, index: SuffixArray, query: np.ndarray, suffix_lengths: np.ndarray
    ):
        self._index, self._levels = index, []
        intervals = np.searchsorted(
            index.first_symbols, np.arange(query.max(initial=0) + 2)
        )[[query, query + 1]]
        while (has_match := intervals[0] < intervals[1]).any():
            width = 1 << len(self._levels)
            self._levels.append((width, intervals))
            starts = np.flatnonzero(has_match & (suffix_lengths >= 2 * width))
            starts = starts[has_match[starts + width]]
            half_intervals = intervals
            intervals = np.zeros_like(intervals)
            intervals[:, starts] = index.narrow(
                half_intervals[:, starts], width, half_intervals[:, starts + width]
            )

    def may_reach(self, lengths: np.ndarray) -> np.ndarray:
        """Flag suffixes whose prefix of the given length may match. Allows false positives but no false negatives."""
        is_candidate = np.zeros(len(lengths), bool)
        for width, level in self._levels:
            is_candidate |= (lengths < 2 * width) & np.less(*level)
        return is_candidate

    def longest(self, max_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of each suffix's longest matching prefix, capped at ``max_lengths``."""
        lengths = np.zeros(len(max_lengths), np.int64)
        intervals = np.array([lengths, lengths + len(self._index.order)])
        for width, level in reversed(self._levels):
            starts = np.flatnonzero(lengths + width <= max_lengths)
            starts = starts[np.less(*level[:, starts + lengths[starts]])]
            narrowed = self._index.narrow(
                intervals[:, starts],
                lengths[starts],
                level[:, starts + lengths[starts]],
            )
            has_match = narrowed[0] < narrowed[1]
            intervals[:, starts[has_match]] = narrowed[:, has_match]
            lengths[starts[has_match]] += width
        return lengths, intervals
