"""A generalised suffix automaton (Blumer et al., 1985) that accepts every substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)


class SuffixAutomaton:
    """Each state groups substrings with the same end positions; its suffix link points to their next shorter suffix."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._own_ends = defaultdict(list)
        self._children = defaultdict(list)
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                self._own_ends[state].append((sequence_index, end))
        for state, suffix_link in enumerate(self.links):
            self._children[suffix_link].append(state)

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of `state` plus `token`, cloning a target with longer ones."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._new_state(self.longest[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest indexed substring that ends at that token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (sequence index, exclusive end, length) wherever a match's last `min_length` or more tokens occur."""
        visited_child = None
        while state and length >= min_length:
            stack = [state]
            while stack:
                node = stack.pop()
                yield from (
                    (sequence_index, end, length)
                    for sequence_index, end in self._own_ends[node]
                )
                stack += (
                    child for child in self._children[node] if child != visited_child
                )
            visited_child, state = state, self.links[state]
            length = self.longest[state]
