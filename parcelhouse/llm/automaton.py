"""A generalized suffix automaton: the smallest automaton that accepts every word n-gram in a set of sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate


class SuffixAutomaton:
    """Suffix automaton over integer word ids, rooted at state 0. A state represents n-grams of up to ``length[state]``
    words with the same end positions; ``link[state]`` is the suffix link to their longest suffix that also ends elsewhere.

    There are at most two states and three transitions per input word. They are stored in flat arrays, which are cheap
    to send to the executors.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.length = array("i", [0])
        self.link = array("i", [-1])
        transitions: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(transitions, state, word)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._words = array(
            "i", (word for outgoing in transitions for word in sorted(outgoing))
        )
        self._targets = array(
            "i",
            (outgoing[word] for outgoing in transitions for word in sorted(outgoing)),
        )

    def _new_state(
        self, transitions: list[dict], length: int, link: int, outgoing: dict
    ) -> int:
        self.length.append(length)
        self.link.append(link)
        transitions.append(outgoing)
        return len(transitions) - 1

    def _extend(self, transitions: list[dict], state: int, word: int) -> int:
        if word in transitions[state]:
            return self._exact_target(transitions, state, word)
        new_state = self._new_state(transitions, self.length[state] + 1, 0, {})
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(transitions, state, word)
        return new_state

    def _exact_target(self, transitions: list[dict], state: int, word: int) -> int:
        """Return the transition target from ``state`` on ``word``, cloning it if it also represents longer n-grams."""
        target = transitions[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            transitions,
            self.length[state] + 1,
            self.link[target],
            dict(transitions[target]),
        )
        self.link[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = self.link[state]
        return clone

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest indexed n-gram ending at that word."""
        state = match_length = 0
        for word in words:
            while True:
                end = self._first_move[state + 1]
                transition_index = bisect_left(
                    self._words, word, self._first_move[state], end
                )
                if transition_index < end and self._words[transition_index] == word:
                    state = self._targets[transition_index]
                    match_length = match_length + 1
                    break
                if state == 0:
                    break
                state = self.link[state]
                match_length = self.length[state]
            yield state, match_length

    def state_of_suffix(self, state: int, suffix_length: int) -> int:
        """Follow suffix links from ``state`` to the state representing its last ``suffix_length`` words."""
        while self.length[self.link[state]] >= suffix_length:
            state = self.link[state]
        return state
