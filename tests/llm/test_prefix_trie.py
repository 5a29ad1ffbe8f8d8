"""Compare the prefix trie with a reference trie built from full texts. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from partdemand.llm import prefix_trie
from partdemand.llm.fingerprints import Fingerprints
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def build_test_trie(spark, rows, branches=None, **options):
    turns_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA).selectExpr("*", "1 ref", "2 depth")
    )
    if branches is not None:
        branch_rows = [
            (conv_id, *branch_point) for conv_id, branch_point in branches.items()
        ]
        branches = table(
            spark, branch_rows * 2, "conv_id bigint, base_id bigint, head_turns int"
        )
    return prefix_trie.build_trie(turns_df, branches, **options)


def collect_nodes(trie):
    return to_multiset(
        prefix_trie.with_terminal_digests(trie).drop("turn_conv_id", "turn_place")
    )


def generate_conversations(seed, count=60):
    rng = random.Random(seed)
    rows = [
        (
            conv_id,
            rng.choice([turn] * 3 + [2, None]),
            rng.choice(["user"] * 5 + [None]),
            text,
        )
        for conv_id in range(-5, count)
        for turn, text in enumerate(
            rng.choices(["a", "a", "a", "é😀", "", None], k=conv_id % 9)
        )
    ]
    base_ids = [None, 999, *range(12)]
    branches = {
        c: (rng.choice(base_ids), rng.choice([0, 1, 3, 10**9]))
        for c in range(0, count, 2)
    }
    return rows + rows[:5] + [(None, 0, "user", "a")], branches


def test_small_trie_matches_hand_computed_result(spark):
    conversations = {
        1: ["Hi", "Hello", "Bye"],
        2: ["Hi", "Hello"],
        3: ["Hi", "Yes?"],
        4: ["x", "y", "Bye"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_test_trie(spark, rows, {4: (2, 2), 5: (9, 1)})
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (1, 0, None, 5, 1, 2, 3 * 2 + 2 * 5 + 3, None, None),
        (1, 1, 1, 4, 2, 2, 3 * 2 + 2 * 5 + 3, 1, 1),
        (1, 2, 1, 3, 1, 1, 2 * 5 + 3, 1, 2),
        (1, 3, 1, 2, 0, 1, 3, 1, 3),
        (3, 2, 1, 1, 0, 1, 0, 3, 2),
    ]
    assert to_multiset(trie.ends) == to_multiset(
        [(1, 3, 1), (1, 2, 2), (3, 2, 3), (1, 3, 4), (1, 0, 5)]
    )


@pytest.mark.parametrize(("seed", "block_turns"), [(0, 2), (1, 1024)])
def test_edge_case_rows_and_branches_match_brute_force(spark, seed, block_turns):
    rows, branches = generate_conversations(seed)
    actual = collect_nodes(
        build_test_trie(spark, rows, branches, block_turns=block_turns)
    )
    assert actual == to_multiset(brute_force.expected_trie_nodes(rows, branches))


def test_fingerprint_collisions_are_detected_and_do_not_affect_result(
    spark, monkeypatch
):
    check_results = []
    original_turns_agree = prefix_trie._turns_agree

    def spy_turns_agree(*dfs):
        check_results.append(original_turns_agree(*dfs))
        return check_results[-1]

    monkeypatch.setattr(prefix_trie, "_turns_agree", spy_turns_agree)
    rows = [
        (conv_id, turn, "user", f"text {conv_id % 40}")
        for conv_id in range(60)
        for turn in range(2)
    ]
    actual = collect_nodes(
        build_test_trie(spark, rows, fingerprints=Fingerprints(lanes=1, prime=251))
    )
    assert check_results == [False, True] and actual == to_multiset(
        brute_force.expected_trie_nodes(rows, {})
    )


def test_handles_long_texts_and_thousands_of_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (-9000, -8)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (conv_id, 0, "user", "same")
        for conv_id in range(-5000, 10_000, 3)
        if conv_id != -8
    ]
    assert collect_nodes(build_test_trie(spark, rows)) == to_multiset(
        brute_force.expected_trie_nodes(rows, {})
    )


def test_empty_input_returns_no_nodes(spark):
    assert not collect_nodes(build_test_trie(spark, []))


def test_fingerprints_form_noncommutative_monoid(spark):
    monoid = Fingerprints()
    turn_fingerprints = {
        text: monoid.of_turn(F.lit("user"), F.lit(text)) for text in "abc"
    }
    a, b, c = map(F.col, turn_fingerprints)
    checks_df = (
        spark.range(1)
        .withColumns(turn_fingerprints)
        .withColumns({"ab": monoid.combine(a, b), "bc": monoid.combine(b, c)})
        .withColumn("abc", monoid.combine(F.col("ab"), c))
        .select(
            F.col("abc") == monoid.combine(a, F.col("bc")),
            F.col("bc") == monoid.without(a, F.col("abc")),
            F.col("ab") != monoid.combine(b, a),
            (monoid.combine(monoid.empty(), a) == a)
            & (monoid.combine(a, monoid.empty()) == a),
        )
    )
    assert all(checks_df.first())
