import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partdemand.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from partdemand.llm.shingle_blocks import SimilarityConfig
from partdemand.llm.signature_tree import UnionFind, build_tree, find_similar_members
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)


def make_near_duplicate_texts() -> list[str]:
    texts = [
        generate_text("repeated row", 40),
        generate_text("copy", 50),
        generate_text("copy", 50),
        generate_text("copy", 50).upper(),
    ]
    texts += [
        "Two words",
        "two\nWORDS",
        "two words more",
        "É a",
        "é a",
        "a a",
        "a a a",
        "a " * 9,
    ]
    # The first 79 words yield 75 of the 100 shingles, exactly meeting the Jaccard threshold.
    texts += [
        generate_text("at", 104),
        generate_text("at", 79),
        generate_text("below", 104),
        generate_text("below", 78),
    ]
    chain_words = generate_text("chain", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        apply_random_edits(generate_text("crowd", 120), i, i % 6) for i in range(150)
    ]
    texts += [
        f"{generate_text('template', 60)} {generate_text(i, 5 + i % 25)}"
        for i in range(80)
    ]
    texts += [
        apply_random_edits(generate_text(("pair", i // 2), 1000), i, 15)
        for i in range(40)
    ]
    return [
        *texts,
        generate_text("long", 100_000),
        apply_random_edits(generate_text("long", 100_000), 0, 2000),
    ]


def classes_with_usual_tiles(spark):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    assert to_multiset(near_duplicate_classes(documents(spark, rows))) == to_multiset(
        brute_force.cluster_near_duplicates(rows)
    )


def classes_whose_links_cross_tiles(spark):
    rows = [(i, generate_text(i, 3 + i % 9, 12)) for i in range(500)]
    actual = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(2, 40), tile_sets=4
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.cluster_near_duplicates(rows, 2, 40)
    )


def all_pairs_between_different_texts(spark):
    texts = make_near_duplicate_texts()
    pairs, membership = similar_pairs(documents(spark, enumerate(texts)), tile_sets=16)
    expected_pairs = brute_force.similar([brute_force.shingles(text) for text in texts])
    assert to_multiset(pairs) == to_multiset(
        (a, b, jaccard)
        for (a, b), jaccard in expected_pairs.items()
        if texts.index(texts[a]) == a and texts.index(texts[b]) == b
    )
    assert to_multiset(membership) == to_multiset(
        (i, texts.index(text)) for i, text in enumerate(texts)
    )


def one_row_of_each_class_stays(spark):
    original = generate_text("original", 200)
    expected = [
        (3, original),
        (4, generate_text(4, 9)),
        (None, generate_text(5, 9)),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    duplicates = [
        (3, original),
        (9, original),
        (None, original),
        (8, apply_random_edits(original, 0, 2)),
        expected[2],
    ]
    actual = drop_near_duplicates(documents(spark, duplicates + expected))
    assert actual.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(actual.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize(
    "case",
    [
        classes_with_usual_tiles,
        classes_whose_links_cross_tiles,
        all_pairs_between_different_texts,
        one_row_of_each_class_stays,
    ],
)
def test_jaccard_join(spark, side_by_side, case):
    side_by_side(lambda case: case(spark))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=20),
    st.integers(1, 100),
)
def test_dual_traversal_finds_each_similar_pair_once(sets, percent):
    labels = range(len(sets))
    root = build_tree(
        [np.array(sorted(elements), np.uint64) for elements in sets], labels
    )
    actual = [
        tuple(sorted(edge[:2]))
        for edge in find_similar_members(root, labels, percent, UnionFind())
    ]
    assert sorted(actual) == sorted(brute_force.similar(sets, percent))


def test_connects_near_duplicate_cluster_without_enumerating_all_pairs():
    sets = [np.array([*range(50), 100 + i], np.uint64) for i in range(1000)]
    labels = range(len(sets))
    union_find = UnionFind()
    n_edges = 0
    for a, b, _ in find_similar_members(
        build_tree(sets, labels), labels, 75, union_find
    ):
        union_find.unite(a, b)
        n_edges += 1
    assert n_edges == 999 and set(map(union_find.find, labels)) == {0}
