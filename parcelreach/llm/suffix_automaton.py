"""Generalised suffix automaton for substring matching against multiple token sequences.

Based on Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987). A state represents
the substrings that share a set of end positions. Its suffix link points to the state of their longest suffix that has
more end positions.
"""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton with at most two states per token. Indexes end positions of substrings of ``min_length`` or longer."""

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int):
        self._shortest = min_length
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_idx, tokens in enumerate(sequences):
            state = 0
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_idx, end)))
        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, position in prefixes:
            while self._longest[state] >= min_length:
                self._places[state].append(position)
                state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring that ends at each token and occurs in any sequence."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def matches(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Map (sequence, end) to match length for one matching statistic, omitting matches below the minimum length."""
        match_lengths = {}
        while length >= self._shortest:
            for position in self._places[state]:
                match_lengths.setdefault(position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._split(state, token)
        new_state = self._add(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(length, self._link[target], dict(self._moves[target]))
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
