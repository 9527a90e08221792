"""Generalised suffix automaton that recognises every contiguous word sequence in the benchmark items."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np

from tablewright.llm.core.words import counts_to_offsets

ROOT = 0


class SuffixAutomaton:
    """Matches the windows of items encoded as sequences of word codes.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Each state represents
    the substrings that share the same end positions: the longest has ``length`` words, and ``link`` is the suffix link.
    The flat ``arrays`` from ``build_automaton_arrays`` are used without copying and may be memory-mapped.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], window: int):
        self.window = window
        self._arrays = {name: memoryview(values) for name, values in arrays.items()}

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        link, length, first_edge, edge_word, edge_target = (
            self._arrays[name]
            for name in ("link", "length", "first_edge", "edge_word", "edge_target")
        )
        state, match_length = ROOT, 0
        for word in words:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_word, word, first_edge[state], end)
                if edge < end and edge_word[edge] == word:
                    state = edge_target[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            yield state, match_length

    def windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of each window that is a suffix of the current match, longest first."""
        link, length, short_item = (
            self._arrays[name] for name in ("link", "length", "short_item")
        )
        if match_length >= self.window:
            yield self._arrays["full_window"][state], self.window
        short_state = short_item[state]
        while short_state != ROOT:
            if length[short_state] <= match_length:
                yield short_state, length[short_state]
            short_state = short_item[link[short_state]]

    def items_of(self, window_state: int) -> Sequence[int]:
        """Return the indices of the items that contain a window."""
        offsets = self._arrays["first_holder"]
        return self._arrays["holder"][offsets[window_state] : offsets[window_state + 1]]


def build_automaton_arrays(
    items: Sequence[np.ndarray], window: int
) -> dict[str, np.ndarray]:
    """Build the ``SuffixAutomaton`` arrays for the given items. They use about 60 bytes per word."""
    builder = _SuffixAutomatonBuilder()
    prefix_states = [builder.add(item.tolist()) for item in items]
    arrays = builder.flattened()
    link, length = arrays["link"], arrays["length"]
    full_window = _find_nearest_suffix_states(link, length[link] < window)
    is_short_item = np.zeros(len(link), bool)
    is_short_item[
        [states[-1] for states in prefix_states if 0 < len(states) < window]
    ] = True

    item_windows = [
        np.unique(full_window[states[window - 1 :] or states[-1:]])
        for states in prefix_states
    ]
    window_states = np.concatenate([np.zeros(0, np.int32), *item_windows])
    item_indices = np.repeat(
        np.arange(len(items), dtype=np.int32), list(map(len, item_windows))
    )
    return arrays | {
        "full_window": full_window,
        "short_item": _find_nearest_suffix_states(link, is_short_item),
        "first_holder": counts_to_offsets(
            np.bincount(window_states, minlength=len(link))
        ).astype(np.int32),
        "holder": item_indices[np.argsort(window_states, kind="stable")],
    }


def _find_nearest_suffix_states(link: np.ndarray, is_target: np.ndarray) -> np.ndarray:
    """Map each state to the first target state on its suffix link path, or the root, using pointer jumping."""
    nearest = np.where(is_target, np.arange(len(link), dtype=np.int32), link)
    while not np.array_equal(updated := nearest[nearest], nearest):
        nearest = updated
    return nearest


class _SuffixAutomatonBuilder:
    """Builds a suffix automaton online, with one transition dictionary per state."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, item: Iterable[int]) -> list[int]:
        """Add an item and return the state of each of its prefixes. These stay valid as more items are added."""
        state = ROOT
        return [state := self._extend(state, word) for word in item]

    def flattened(self) -> dict[str, np.ndarray]:
        """Return flat arrays with transitions sorted by state and word. In this form the root links to itself."""
        degrees = np.fromiter(map(len, self.next), np.int64)
        words = np.fromiter(chain.from_iterable(self.next), np.uint64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, self.next)), np.int32
        )
        order = np.lexsort((words, np.repeat(np.arange(len(degrees)), degrees)))
        return {
            "link": np.maximum(np.array(self.link, np.int32), ROOT),
            "length": np.array(self.length, np.int32),
            "first_edge": counts_to_offsets(degrees).astype(np.int32),
            "edge_word": words[order],
            "edge_target": targets[order],
        }

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state(self.length[last] + 1, ROOT, {})
        state = last
        while state >= ROOT and word not in self.next[state]:
            self.next[state][word] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.next[target])
        )
        self.link[target] = clone
        while state >= ROOT and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone
