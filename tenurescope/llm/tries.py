"""A double-array phrase trie (Aoe, 1989) with matching vectorised over all text positions."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenurescope.llm.words import run_starts

# Symbol ids are split into digits of this many bits. Each state then has few enough transitions to
# be allocated its own range of the arrays, which avoids the usual search for a free base offset.
_DIGIT_BITS = 5
_RADIX = 2**_DIGIT_BITS


class DoubleArrayTrie(NamedTuple):
    """A trie in which state s transitions on digit d to t = `base[s]` + d if `check[t]` is s.

    The root is state 0, a symbol's id is its index in `alphabet`, and phrase i ends in state
    `accepting[i]`.
    """

    alphabet: pa.Array
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def build(cls, phrases: pa.ListArray) -> "DoubleArrayTrie":
        """Build a trie from one or more phrases, each a non-empty list of symbols."""
        encoded = phrases.flatten().dictionary_encode()
        symbol_ids = encoded.indices.to_numpy()
        lengths = phrases.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        phrase_nodes = np.zeros(len(phrases), np.int64)
        edges = np.empty(0, np.int64)
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            for shift in _digit_shifts(encoded.dictionary):
                digits = symbol_ids[starts[active] + depth] >> shift & _RADIX - 1
                new_edges, edge_indices = np.unique(
                    phrase_nodes[active] * _RADIX + digits, return_inverse=True
                )
                phrase_nodes[active] = 1 + len(edges) + edge_indices
                edges = np.append(edges, new_edges)

        parents, digits = np.divmod(edges, _RADIX)
        states = np.append(0, _RADIX + _assign_slots(parents, digits))
        size = states.max() + _RADIX
        base = np.zeros(size, np.int32)
        check = np.full(size, -1, np.int32)
        base[states[parents]] = states[1:] - digits
        check[states[1:]] = states[parents]
        return cls(
            encoded.dictionary, base, check, states[phrase_nodes].astype(np.int32)
        )

    def count(self, symbols: pa.Array, codes: np.ndarray) -> np.ndarray:
        """Count each phrase's occurrences in `symbols[codes]`. Matches never span a code of -1."""
        symbol_ids = np.append(pc.index_in(symbols, self.alphabet).fill_null(-1), -1)
        codes = np.append(codes, -1)
        starts_phrase = np.zeros(len(symbol_ids), bool)
        starts_phrase[self._advance(np.zeros_like(symbol_ids), symbol_ids)[0]] = True
        positions = np.flatnonzero(starts_phrase[codes])
        states = np.zeros_like(positions)
        visited = [positions[:0]]
        while len(positions):
            active, states = self._advance(states, symbol_ids[codes[positions]])
            positions = positions[active] + 1
            visited.append(states)
        return np.bincount(np.concatenate(visited), minlength=len(self.base))[
            self.accepting
        ]

    def _advance(
        self, states: np.ndarray, symbol_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of states with a transition on their symbol, and the next states."""
        active = np.flatnonzero(symbol_ids >= 0)
        states = states[active]
        for shift in _digit_shifts(self.alphabet):
            next_states = self.base[states] + (symbol_ids[active] >> shift & _RADIX - 1)
            valid = np.flatnonzero(self.check[next_states] == states)
            active, states = active[valid], next_states[valid]
        return active, states


def _digit_shifts(alphabet: pa.Array) -> range:
    """Return the bit offset of each digit of a symbol id, most significant first."""
    return range(0, len(alphabet).bit_length(), _DIGIT_BITS)[::-1]


def _assign_slots(parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Assign a slot to each sorted edge so that siblings' slots differ by the same as their digits.

    Sibling groups are laid out consecutively, and edges without siblings fill the remaining gaps.
    """
    group_starts = run_starts(parents)
    sizes = np.diff(group_starts, append=len(parents))
    widths = np.where(
        sizes > 1, digits[group_starts + sizes - 1] - digits[group_starts] + 1, 0
    )
    slots = (widths.cumsum() - widths - digits[group_starts]).repeat(sizes) + digits
    is_only_child = (sizes == 1).repeat(sizes)
    is_free = np.ones(widths.sum() + is_only_child.sum(), bool)
    is_free[slots[~is_only_child]] = False
    slots[is_only_child] = np.flatnonzero(is_free)[: is_only_child.sum()]
    return slots
