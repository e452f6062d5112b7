"""Generalised suffix automaton: one graph that reads every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """States stand for sets of substrings with the same end places; state 0 is the empty one.

    ``step[state]`` maps a symbol to the next state, ``link[state]`` is the state of the longest
    suffix that ends in more places, and ``length[state]`` the length of the longest substring in
    a state.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.step: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)

    def _state(self, length: int, step: dict[Hashable, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.step[last]:
            return self._exactly(last, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at != -1 and symbol not in self.step[at]:
            self.step[at][symbol] = new
            at = self.link[at]
        if at != -1:
            self.link[new] = self._exactly(at, symbol)
        return new

    def _exactly(self, at: int, symbol: Hashable) -> int:
        """The state whose longest substring is that of ``at`` with ``symbol``; split off if it has none of its own."""
        old = self.step[at][symbol]
        if self.length[old] == self.length[at] + 1:
            return old
        own = self._state(self.length[at] + 1, dict(self.step[old]), self.link[old])
        self.link[old] = own
        while at != -1 and self.step[at].get(symbol) == old:
            self.step[at][symbol] = own
            at = self.link[at]
        return own

    def advance(self, state: int, length: int, symbol: Hashable) -> tuple[int, int]:
        """From a match of ``length`` symbols to the longest match that ends with ``symbol``."""
        while state and symbol not in self.step[state]:
            state = self.link[state]
            length = self.length[state]
        if symbol not in self.step[state]:
            return 0, 0
        return self.step[state][symbol], length + 1
