"""A generalized suffix automaton over token sequences (Blumer et al., 1987)."""

from collections.abc import Sequence

import numpy as np

ROOT_STATE = 0


class SuffixAutomaton:
    """Recognizes every substring of the given sequences, whose token ids must be below ``alphabet_size``.

    Attributes:
        occurrences: For each state, the ``(sequence, end)`` of every occurrence of its substrings.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], alphabet_size: int):
        self._alphabet = alphabet_size
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._depth = [-1], [0]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)

        self.occurrences: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT_STATE
            for end, token in enumerate(sequence, 1):
                suffix = state = self._moves[state][token]
                while suffix != ROOT_STATE:
                    self.occurrences[suffix].append((sequence_index, end))
                    suffix = self._link[suffix]

        edges = sorted(
            (state * alphabet_size + token, target)
            for state, transitions in enumerate(self._moves)
            for token, target in transitions.items()
        )
        self._edge_keys, self._edge_targets = np.array(
            [*edges, (np.iinfo(np.int64).max, -1)]
        ).T.copy()
        self._links, self._depths = np.array(self._link), np.array(self._depth)

    def matching_statistics(
        self, tokens: np.ndarray, opens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        A match cannot span a bigram that is absent from the indexed sequences. These bigrams split
        the stream into independent runs, which are advanced together in vectorized steps.

        Args:
            tokens: Concatenated token ids of several texts; -1 for out-of-vocabulary tokens.
            opens: Boolean mask marking the first token of each text.
        """
        states = np.append(
            self._targets(ROOT_STATE, np.arange(self._alphabet)), ROOT_STATE
        ).clip(min=ROOT_STATE)[tokens]
        in_vocab = states != ROOT_STATE
        lengths = in_vocab.astype(np.int64)

        bigram_ends = np.flatnonzero(in_vocab[1:] & in_vocab[:-1] & ~opens[1:]) + 1
        bigram_ends = bigram_ends[
            self._targets(states[bigram_ends - 1], tokens[bigram_ends]) >= 0
        ]
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[bigram_ends] = True

        active = bigram_ends[~continues_run[bigram_ends - 1]]
        while len(active):
            states[active], lengths[active] = self._step(
                states[active - 1], lengths[active - 1], tokens[active]
            )
            active = active[continues_run[active + 1]] + 1
        return states, lengths

    def states_ending_with(self, sequence: Sequence[int]) -> np.ndarray:
        """Return a mask of the states whose matches, if long enough, end with ``sequence``."""
        state = ROOT_STATE
        for token in sequence:
            state = self._moves[state][token]
        in_subtree = np.arange(len(self._moves)) == state
        for node in np.argsort(self._depths)[1:]:
            in_subtree[node] |= in_subtree[self._link[node]]
        return in_subtree

    def _targets(self, states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        keys = states * self._alphabet + tokens
        edge_indices = np.searchsorted(self._edge_keys, keys)
        return np.where(
            self._edge_keys[edge_indices] == keys, self._edge_targets[edge_indices], -1
        )

    def _step(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each match by one token, following suffix links until a transition exists."""
        targets = self._targets(states, tokens)
        while len(unmatched := np.flatnonzero(targets < 0)):
            states[unmatched] = self._links[states[unmatched]]
            lengths[unmatched] = self._depths[states[unmatched]]
            targets[unmatched] = self._targets(states[unmatched], tokens[unmatched])
        return targets, lengths + 1

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._solid_target(last, token)
        new_state = self._add_state({}, ROOT_STATE, self._depth[last] + 1)
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer strings."""
        target = self._moves[state][token]
        if self._depth[target] == self._depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._depth[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._moves) - 1
