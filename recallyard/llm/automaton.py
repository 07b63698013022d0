"""A generalised suffix automaton: the minimal automaton for the substrings of multiple sequences.

It is built online as in Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and
Analysis" (1987), and has fewer than two states per token.
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents substrings with the same end positions.

    `depths` holds the length of each state's longest substring. `links` holds its suffix link: the
    state of the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self.links, self.depths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self._moves
        links = self.links
        depths = self.depths
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = depths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._step_exactly(last, token)
        new_state = self._add_state(self.depths[last] + 1, ROOT, {})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._step_exactly(last, token)
        return new_state

    def _step_exactly(self, state: int, token: int) -> int:
        """Return the successor one token deeper than `state`, cloning a deeper state if needed."""
        target = self._moves[state][token]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._add_state(depth, self.links[target], dict(self._moves[target]))
        self.links[target] = clone
        while state >= 0 and self._moves[state][token] == target:
            self._moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, depth: int, link: int, transitions: dict[int, int]) -> int:
        self.depths.append(depth)
        self.links.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1
