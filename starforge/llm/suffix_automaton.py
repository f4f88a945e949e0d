"""A generalized suffix automaton over the words of benchmark items (Blumer et al., 1985).

The automaton accepts every word n-gram of any item and uses at most two states per word.
Streaming a text through it gives the longest match ending at each word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

UNKNOWN_WORD = -1
_ROOT = 0


class SuffixAutomaton:
    """Matches item windows against streams of word IDs.

    The windows of ``items[i]`` are its n-grams of ``widths[i]`` words. Transitions are stored as
    sorted flat arrays to keep the serialized automaton small when it is sent to tasks.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        transitions, links, lengths = _build_automaton(items)
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._words = array(
            "i", (word for outgoing in transitions for word in sorted(outgoing))
        )
        self._targets = array(
            "i",
            (outgoing[word] for outgoing in transitions for word in sorted(outgoing)),
        )

        # Index the items that contain each window by state and width.
        windows = defaultdict(lambda: defaultdict(set))
        for item_index, (words, width) in enumerate(zip(items, widths)):
            state = _ROOT
            for n_read, word in enumerate(words, 1):
                state = transitions[state][word]
                while lengths[links[state]] >= width:
                    state = links[state]
                if n_read >= width:
                    windows[state][width].add(item_index)
        self._windows = {
            state: {
                width: tuple(item_indices) for width, item_indices in by_width.items()
            }
            for state, by_width in windows.items()
        }

        # Compress suffix link paths to skip states that have no windows.
        self._shorter = array("i", [_ROOT]) * len(links)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            link = links[state]
            self._shorter[state] = link if link in windows else self._shorter[link]

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield ``(state, length)`` for the longest match ending at each word."""
        offsets = self._first_move
        labels = self._words
        links = self._links
        state = length = _ROOT
        for word in words:
            while True:
                end = offsets[state + 1]
                index = bisect_left(labels, word, offsets[state], end)
                if index < end and labels[index] == word:
                    state, length = self._targets[index], length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                length = self._lengths[state]
            yield state, length

    def find_windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the last word's position, the width and the state of each window match."""
        for position, (state, length) in enumerate(self.longest_matches(words)):
            while state != _ROOT:
                for width in self._windows.get(state, ()):
                    if width <= length:
                        yield position, width, state
                state = self._shorter[state]

    def items_with(self, width: int, state: int) -> tuple[int, ...]:
        """Return the indices of the items containing a window reported by :meth:`find_windows`."""
        return self._windows[state][width]


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return the transitions, suffix link and maximum match length of every state."""
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer n-grams."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for words in items:
        last = _ROOT
        for word in words:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, _ROOT, lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths
