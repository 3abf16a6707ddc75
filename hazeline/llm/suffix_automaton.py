"""Word-level suffix automaton (Blumer et al., 1985) over one shard of reference passages."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state: word transitions, suffix link, longest substring length, and first document."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> Self:
        """Build from ``(doc_id, passage)`` pairs. Words are never empty, so the empty word is a safe separator."""
        automaton = cls([{}], [-1], [0], [0])
        last_state = 0
        interned_words = {}
        for doc_id, passage in sorted(passages):
            for word in [*passage.split(), b""]:
                last_state = automaton._extend(
                    last_state, interned_words.setdefault(word, word), doc_id
                )
        return automaton

    def matching_statistics(self, passage: bytes) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest reference match ending at each word."""
        transitions, links, lengths, _ = self
        state = match_length = 0
        for word in passage.split():
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield match_length, state

    def earlier_spans(
        self, doc_id: int, passage: bytes, min_words: int
    ) -> list[list[int]]:
        """Return maximal end-exclusive spans covered by windows of ``min_words`` words found in an earlier document."""
        _, links, lengths, first_docs = self
        spans = []
        for end, (match_length, state) in enumerate(
            self.matching_statistics(passage), 1
        ):
            if match_length < min_words:
                continue
            while first_docs[state] >= doc_id and lengths[links[state]] >= min_words:
                state = links[state]
            if first_docs[state] >= doc_id:
                continue
            if spans and spans[-1][1] >= end - min_words:
                spans[-1][1] = end
            else:
                spans.append([end - min_words, end])
        return spans

    def _extend(self, last_state: int, word: bytes, doc_id: int) -> int:
        transitions, links, lengths, first_docs = self
        new_state = self._add_state({}, 0, lengths[last_state] + 1, doc_id)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = links[new_state] = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = self._add_state(
                transitions[target].copy(),
                links[target],
                lengths[state] + 1,
                first_docs[target],
            )
            links[target] = links[new_state] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return new_state

    def _add_state(
        self, transitions: dict[bytes, int], link: int, length: int, first_doc: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.first_docs.append(first_doc)
        return len(self.links) - 1
