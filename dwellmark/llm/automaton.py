"""Generalized suffix automaton (Blumer et al., 1985) and matching statistics computed against it.

A state represents the substrings that share the same end positions. Each text has an *owner* ID, and each state stores
the minimum owner of the texts containing its substrings, so one automaton can find matches in earlier texts for every
owner.
"""

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

# An edge key packs the source state into the upper 32 bits and the symbol into the lower 32.
_SYMBOL_BITS = 32


class SuffixAutomaton(NamedTuple):
    """Array-backed suffix automaton over integer symbols in [0, 2**32). State 0 is the empty string.

    Attributes:
        lengths: the length of each state's longest substring.
        links: each state's suffix link, i.e. the state of its longest suffix that has more end positions.
        owners: the minimum owner of the texts containing each state's substrings.
        edges, targets: the sorted keys of all transitions, and their target states.
    """

    lengths: np.ndarray
    links: np.ndarray
    owners: np.ndarray
    edges: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> "SuffixAutomaton":
        """Build the automaton for the texts delimited by ``offsets``, in linear time."""
        builder = _AutomatonBuilder()
        spans = list(pairwise(offsets.tolist()))
        for text_idx in np.argsort(owners, kind="stable").tolist():
            builder.add(
                symbols[slice(*spans[text_idx])].tolist(), int(owners[text_idx])
            )
        sources = np.repeat(
            np.arange(len(builder.moves)),
            np.fromiter(map(len, builder.moves), np.int64),
        )
        keys = sources << _SYMBOL_BITS | np.fromiter(
            chain.from_iterable(builder.moves), np.int64
        )
        # Append a sentinel edge that never matches, so binary searches stay in bounds.
        edges = np.append(keys, np.iinfo(np.int64).max)
        targets = np.fromiter(
            chain(chain.from_iterable(map(dict.values, builder.moves)), [0]), np.int32
        )
        order = np.argsort(edges, kind="stable")
        lengths = np.array(builder.lengths, np.int32)
        links = np.array(builder.links, np.int32).clip(0)
        return cls(
            lengths,
            links,
            np.array(builder.owners, np.int64),
            edges[order],
            targets[order],
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest substring ending at each position that occurs in a text with a lower owner.

        Vectorized across texts: in each step, a text either consumes its next symbol or follows a suffix link.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        position, end, owner = offsets[:-1], offsets[1:], owners
        state = length = np.zeros(len(owners), np.int64)
        while (is_active := position < end).any():
            if not is_active.all():
                position, end, owner, state, length = (
                    arr[is_active] for arr in (position, end, owner, state, length)
                )
            key = state << _SYMBOL_BITS | symbols[position]
            edge_idx = self.edges.searchsorted(key)
            target = self.targets[edge_idx]
            can_extend = (self.edges[edge_idx] == key) & (self.owners[target] < owner)
            is_consumed = can_extend | (state == 0)
            state = np.where(can_extend, target, self.links[state]).astype(np.int64)
            match_lengths[position] = length = np.where(
                can_extend, length + 1, self.lengths[state]
            )
            position = position + is_consumed
        return match_lengths


class _AutomatonBuilder:
    """Incremental builder. Add texts in ascending owner order, so that a state's first owner is also its minimum."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.lengths = [0]
        self.links = [-1]
        self.owners = [0]

    def add(self, text: list[int], owner: int) -> None:
        transitions = self.moves
        links = self.links
        last = 0
        for symbol in text:
            if symbol in transitions[last]:
                last = self._state_after(last, symbol)
                continue
            state = last
            last = self._new_state({}, self.lengths[last] + 1, 0, owner)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = self._state_after(state, symbol)

    def _state_after(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(
            self.moves[target].copy(), length, self.links[target], self.owners[target]
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], length: int, link: int, owner: int
    ) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        self.owners.append(owner)
        return len(self.moves) - 1
