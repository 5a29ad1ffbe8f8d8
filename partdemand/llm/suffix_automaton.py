"""Word-level suffix automaton (Blumer et al., 1985) for one shard of passages."""

from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state. State 0 is the initial state.

    Each state represents a string of `lengths[state]` words and its suffixes longer than
    `lengths[links[state]]`. Of these, suffixes of up to `repeats[state]` words occur at least twice.
    """

    edges: list[dict[bytes | int, int]]
    links: list[int]
    lengths: list[int]
    repeats: list[int]

    @classmethod
    def of(cls, passages: Iterable[Sequence[bytes]]) -> "SuffixAutomaton":
        edges, links, lengths = [{}], [-1], [0]
        last = 0
        # End each passage with a unique integer sentinel so matches cannot cross passages.
        terminated_passages = (
            chain(words, [sentinel]) for sentinel, words in enumerate(passages)
        )
        for length, word in enumerate(
            chain.from_iterable(terminated_passages), start=1
        ):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(length)
            while (
                state >= 0 and (target := edges[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[state] + 1 == lengths[target]:
                links[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = links[state]

        repeats = [lengths[max(link, 0)] for link in links]
        for link in links[1:]:
            repeats[link] = lengths[link]
        return cls(edges, links, lengths, repeats)

    def matched_spans(
        self, words: Sequence[bytes], min_words: int, is_member: bool = False
    ) -> list[list[int]]:
        """Return the maximal `[start, end)` spans covered by matches of at least `min_words` words.

        The matching statistic at each word is the length of the longest match ending there. If the
        passage belongs to this shard (`is_member`), a second occurrence is required, which excludes
        self-matches.
        """
        edges, links, lengths, repeats = self
        max_lengths = repeats if is_member else lengths
        spans = []
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < min_words or max_lengths[state] < min_words:
                continue
            if spans and spans[-1][1] >= end - min_words:
                spans[-1][1] = end
            else:
                spans.append([end - min_words, end])
        return spans
