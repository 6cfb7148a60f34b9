"""Suffix automaton (Blumer et al., 1985) stored as flat arrays. It accepts every substring of a sequence."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from itertools import chain

import numpy as np
import pyarrow as pa

AUTOMATON_SCHEMA = (
    "edges array<bigint>, targets array<int>, links array<int>, depths array<int>"
)

_SYMBOL_BITS = 32


@dataclass(frozen=True)
class SuffixAutomaton:
    """An array-backed suffix automaton in which state 0 represents the empty string.

    ``edges`` is sorted and packs each transition's source state and symbol into one integer; ``targets`` holds the
    corresponding target states. For each state, ``depths`` holds the length of its longest string and ``links`` holds
    its suffix link.
    """

    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> tuple[SuffixAutomaton, np.ndarray]:
        """Build the automaton for a sequence of non-negative integers and return it with each prefix's end state."""
        transitions = [{}]
        links = [-1]
        depths = [0]
        prefix_states = []
        last = 0
        for symbol in symbols.tolist():
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            prefix_states.append(last)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if depths[target] == depths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]

        sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        edges = (sources << _SYMBOL_BITS) + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges, kind="stable")
        automaton = cls(
            edges[order],
            targets[order],
            np.array(links, np.int32),
            np.array(depths, np.int32),
        )
        return automaton, np.array(prefix_states, np.int32)

    @classmethod
    def from_row(cls, table: pa.Table, row: int) -> SuffixAutomaton:
        return cls(*(table[field.name][row].values.to_numpy() for field in fields(cls)))

    def to_row(self) -> dict[str, pa.Array]:
        """Serialize the automaton as a single row matching ``AUTOMATON_SCHEMA``."""
        return {
            field.name: pa.array([getattr(self, field.name)]) for field in fields(self)
        }

    def transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the source state and symbol of each edge."""
        return np.divmod(self.edges, 1 << _SYMBOL_BITS)

    def of_repeats(self, extra_states: np.ndarray) -> SuffixAutomaton:
        """Return the sub-automaton that accepts only repeated substrings and the strings of ``extra_states``."""
        is_repeated = np.zeros(len(self.links), bool)
        is_repeated[self.links[1:]] = is_repeated[extra_states] = True
        edge_mask = is_repeated[self.targets] & is_repeated[self.edges >> _SYMBOL_BITS]
        return replace(
            self, edges=self.edges[edge_mask], targets=self.targets[edge_mask]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest accepted string ending at each position in a batch of texts.

        Matching is vectorized across texts, advancing one symbol per step. The symbol -1 never matches.
        """
        statistics = np.zeros(len(symbols), np.int64)
        text_lengths = np.diff(bounds)
        states, match_lengths = np.zeros((2, len(text_lengths)), np.int64)
        edges = np.append(self.edges, np.iinfo(np.int64).max)
        for step in range(text_lengths.max(initial=0)):
            active = pending = np.flatnonzero(text_lengths > step)
            while len(pending):
                edge_keys = (states[pending] << _SYMBOL_BITS) + symbols[
                    bounds[pending] + step
                ]
                edge_indices = np.searchsorted(edges, edge_keys)
                found = edges[edge_indices] == edge_keys
                states[pending[found]] = self.targets[edge_indices[found]]
                match_lengths[pending[found]] += 1
                pending = pending[~found & (states[pending] > 0)]
                states[pending] = self.links[states[pending]]
                match_lengths[pending] = self.depths[states[pending]]
            statistics[bounds[active] + step] = match_lengths[active]
        return statistics
