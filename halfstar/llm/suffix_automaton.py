"""A generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of word sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings that share the same set of end positions in the sequences."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for position, symbol in enumerate(sequence):
                state = self._extend(state, symbol)
                prefixes.append((state, sequence_index, position + 1))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._links]
        for state, sequence_index, end in prefixes:
            while state != ROOT:
                self._ends[state].append((sequence_index, end))
                state = self._links[state]

    def matching_statistics(
        self, symbols: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Find the longest match ending at each symbol, skipping matches shorter than `min_length`.

        Yields the number of symbols consumed, the match length and the match's state.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = 0
        for end, symbol in enumerate(symbols, 1):
            while state != ROOT and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length += 1
                if length >= min_length:
                    yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each `(sequence, end)` to the length of the match's longest suffix there, if at least `min_length`."""
        match_lengths: dict[tuple[int, int], int] = {}
        while state != ROOT and length >= min_length:
            for position in self._ends[state]:
                match_lengths.setdefault(position, length)
            state = self._links[state]
            length = self._lengths[state]
        return match_lengths

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._exactly_after(last, symbol)
        new_state = self._add({}, ROOT, self._lengths[last] + 1)
        state = last
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exactly_after(state, symbol)
        return new_state

    def _exactly_after(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._links) - 1
