"""A word-level suffix automaton over one size-limited shard of passages.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from collections.abc import Iterable
from typing import NamedTuple


class Automaton(NamedTuple):
    """Per-state transitions, suffix link, maximum length in words and earliest document id."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "Automaton":
        """Build from ``(doc_id, text)`` pairs, in time and space linear in the number of words."""
        automaton = transitions, links, lengths, first_docs = cls([{}], [-1], [0], [0])
        last = 0
        for doc_id, text in sorted(passages):
            # The empty word is a sentinel that no text contains, so matches can't span passages.
            for word in [*text.split(), b""]:
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = automaton._state_after(state, word)
        return automaton

    def repeated_spans(
        self, text: bytes, doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal word ranges covered by matches with documents before ``doc_id``.

        Uses the text's matching statistics: the longest match ending at each word. Matches shorter
        than ``min_words`` are ignored.
        """
        transitions, links, lengths, first_docs = self
        spans, state, match_length = [], 0, 0
        for end, word in enumerate(text.split(), start=1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < min_words:
                continue
            # An earlier document may contain a suffix of the match without containing all of it.
            while lengths[links[state]] >= min_words:
                state = links[state]
            if first_docs[state] >= doc_id:
                continue
            if spans and spans[-1][1] >= end - min_words:
                spans[-1][1] = end
            else:
                spans.append([end - min_words, end])
        return spans

    def _state_after(self, state: int, word: bytes) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``word``."""
        transitions, links, lengths, first_docs = self
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_docs.append(first_docs[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
