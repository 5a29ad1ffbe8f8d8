from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partdemand.llm.substring_dedup import remove_repeated_substrings
from partdemand.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)

PASSAGES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def make_corpus_with_duplicates() -> list[tuple]:
    def add_context(seed: object, passage: str) -> str:
        return f"{generate_text((seed, 'before'), 23)}\n{passage}\t{generate_text((seed, 'after'), 11)}"

    long_text = generate_text("long", 3000)
    texts = [
        generate_text("repeated row", 70),
        long_text,
        apply_random_edits(long_text, 0, 40),
        "a " * 35,
        "b " * 36,
        "c d " * 30,
    ]
    texts += [
        add_context((n_words, i), generate_text(n_words, n_words))
        for n_words in (34, 35, 36, 600)
        for i in (0, 1)
    ]
    texts += [add_context(i, generate_text("everywhere", 50)) for i in range(250)]
    texts += [
        add_context(("short", i), generate_text("common phrase", 30))
        for i in range(100)
    ]
    texts += [
        add_context(
            "twice", f"{generate_text('own', 40)} between {generate_text('own', 40)}"
        )
    ]
    texts += [
        generate_text("case", 40),
        generate_text("case", 40).upper(),
        generate_text("very long", 300_000),
    ]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 60_000, 1 << 20])
def test_removes_duplicate_substrings_at_any_broadcast_threshold(
    spark, side_by_side, max_broadcast_bytes
):
    def check(max_broadcast_bytes):
        rows = make_corpus_with_duplicates()
        deduplicated_df = remove_repeated_substrings(
            documents(spark, rows), 35, max_broadcast_bytes
        )
        actual_df = deduplicated_df.select(
            "doc_id", "n_words", "n_removed", "kept_text", "spans"
        )
        assert to_multiset(actual_df) == to_multiset(
            (*row, "mine") for row in brute_force.without_repeats(rows, 35)
        )

    side_by_side(check)


@pytest.mark.parametrize(("min_words", "vocabulary"), [(1, 9000), (4, 12), (13, 2)])
def test_deduplication_matches_brute_force_on_random_texts(
    spark, side_by_side, min_words, vocabulary
):
    def check(min_words, vocabulary):
        rows = [
            (doc_id, generate_text(doc_id, doc_id % 50, vocabulary))
            for doc_id in range(400)
        ]
        results = remove_repeated_substrings(
            documents(spark, rows), min_words, 10_000
        ).collect()
        actual = (
            (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in results
        )
        assert to_multiset(actual) == to_multiset(
            brute_force.without_repeats(rows, min_words)
        )
        assert all(
            sum(end - start for start, end in row.removed_spans) == row.n_removed
            for row in results
        )

    side_by_side(check)


@settings(deadline=None, max_examples=300)
@given(st.lists(PASSAGES, min_size=1, max_size=4), PASSAGES, st.integers(1, 6))
def test_automaton_spans_cover_exactly_the_duplicate_ngrams(corpus, query, ngram_size):
    automaton = SuffixAutomaton.of(corpus)
    counts = Counter(
        ngram
        for passage in corpus
        for ngram in brute_force.build_ngrams(passage, ngram_size)
    )
    for words, is_indexed, reference_counts in (
        (corpus[0], True, counts),
        (query, False, counts + counts),
    ):
        spans = automaton.matched_spans(words, ngram_size, is_indexed)
        positions = [position for start, end in spans for position in range(start, end)]
        assert positions == sorted(
            brute_force.find_covered_positions(words, ngram_size, reference_counts)
        )
