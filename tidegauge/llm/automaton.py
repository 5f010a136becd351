"""A word-level suffix automaton over multiple passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton:
    """Indexes every contiguous word sequence in its passages, along with the first document that contains it.

    Passages must be added in ascending document ID order. Each state represents sequences with the same end positions.
    """

    def __init__(self) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        self._first_holder = [0]
        self._last = 0

    def add(self, doc_id: int, words: Iterable[bytes]) -> None:
        """Add a passage from a document, in time linear in the passage length."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        first_doc_ids = self._first_holder
        for word in chain(words, [_SEPARATOR]):
            state, new_state = self._last, len(transitions)
            self._last = new_state
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[new_state] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            suffix_links[target] = suffix_links[new_state] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = suffix_links[state]

    def matching_statistics(self, doc_id: int, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, searching only documents before ``doc_id``."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        first_doc_ids = self._first_holder
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            yield length

    def maximal_spans(
        self, doc_id: int, words: Iterable[bytes], min_words: int
    ) -> list[list[int]]:
        """Return the merged ``[start, end)`` word spans covered by matches of at least ``min_words`` words."""
        match_lengths = enumerate(self.matching_statistics(doc_id, words), 1)
        return merge_spans(
            (end - length, end) for end, length in match_lengths if length >= min_words
        )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged: list[list[int]] = []
    for start, end in spans:
        if not merged or start > merged[-1][1]:
            merged.append([start, end])
        elif end > merged[-1][1]:
            merged[-1][1] = end
    return merged
