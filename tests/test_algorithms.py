"""Tests for the general-purpose operators against brute-force reference implementations."""

import random
import tracemalloc
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from partdemand.models.neighbours import find_nearest_profiles
from partdemand.operators import recommendations, set_cover
from partdemand.operators.graph import connected_components, resolve_chains
from partdemand.operators.ordering import as_of_join, with_previous
from partdemand.operators.requests import suggest_part_numbers
from partdemand.operators.set_cover import greedy_cover
from partdemand.operators.set_similarity import find_similar_sets
from tests.support import assert_good_neighbours, assert_same_rows, at, make_df


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_previous_values_carry_across_block_boundaries(spark, block_size):
    rng = random.Random(0)
    rows, expected = [], []
    for key in "ab":
        previous = None
        for step in sorted(rng.sample(range(-50, 200), 60)):
            value = rng.choice([None, None, step])
            rows.append((key, step, value))
            expected.append((key, step, value, previous))
            previous = previous if value is None else value
    steps_df = make_df(spark, "key string, step int, value int", rows)
    block = F.expr(f"step DIV {block_size}")
    assert_same_rows(
        with_previous(steps_df, ["key"], ["step"], block, "value"), expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng = random.Random(0)

    def make_timestamped_rows(count):
        return [
            (rng.choice(["a", "b", None]), at(rng.randrange(60) * 900))
            for _ in range(count)
        ]

    def find_as_of_match(key, query_ts):
        timestamps = [
            ts for event_key, ts in events if key is not None and event_key == key
        ]
        if forward:
            return min((ts for ts in timestamps if ts >= query_ts), default=None)
        return max((ts for ts in timestamps if ts <= query_ts), default=None)

    rows = make_timestamped_rows(200)
    events = make_timestamped_rows(20)
    queries_df = make_df(spark, "key string, asked timestamp_ntz", rows)
    events_df = make_df(spark, "key string, seen timestamp_ntz", events)
    joined_df = as_of_join(queries_df, events_df, "key", "asked", "seen", forward)
    assert_same_rows(joined_df, [(*row, find_as_of_match(*row)) for row in rows])


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = list(pairwise(range(600)))
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    labels_df = connected_components(
        make_df(spark, "node int, neighbour int", path + star + cycle)
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        components_df.drop("component"),
        [(0, 599, 600), (1000, 1199, 200), (2000, 2002, 3)],
    )


def test_chains_resolve_to_terminal_node_or_null_on_cycle(spark):
    chain = list(pairwise(range(131)))
    cycles = [
        (200, 200),
        (300, 301),
        (301, 302),
        (302, 301),
        *pairwise(range(250, 301)),
    ]
    expected = [(*edge, 130, 130 - edge[0]) for edge in chain] + [
        (*edge, None, None) for edge in cycles
    ]
    assert_same_rows(
        resolve_chains(make_df(spark, "node int, next int", chain + cycles)), expected
    )


@pytest.mark.parametrize("threshold", [0.15, 0.7, 1.0])
def test_similar_sets_returns_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(0)
    sets = {0: set(range(10)), 1: set(range(7))}
    for owner in range(2, 150):
        random_set = {0, 1, *rng.sample(range(300), rng.choice([2, 3, 8, 40, 200]))}
        near_duplicate = {
            item for item in sets[rng.randrange(owner)] if rng.random() < 0.9
        }
        sets[owner] = rng.choice([random_set, near_duplicate])
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 5], 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    members_df = make_df(
        spark, "owner int, item int", [(o, item) for o in sets for item in sets[o]]
    )
    assert_same_rows(find_similar_sets(members_df, threshold, min_size=5), expected)


@pytest.mark.parametrize("block_rows", [7, 100, 1000])
def test_set_cover_is_subset_of_greedy_cover_without_redundant_sets(
    spark, side_by_side, block_rows
):
    side_by_side(partial(check_cover, spark))


def check_cover(spark, block_rows):
    rng = random.Random(0)
    sets = {
        owner: set(rng.sample(range(80), rng.choice([1, 3, 8]))) for owner in range(60)
    }
    # The greedy algorithm selects set 60 before sets 61 and 62, which then make it redundant.
    sets |= {60: {101, 102, 103, 104}, 61: {100, 101, 102}, 62: {103, 104, 105}}
    items = set().union(*sets.values())
    greedy_owners = set()
    while uncovered := items.difference(*map(sets.get, greedy_owners)):
        greedy_owners.add(max(sets, key=lambda owner: len(sets[owner] & uncovered)))

    members_df = make_df(
        spark, "owner int, item int", [(o, item) for o in sets for item in sets[o]]
    )
    cover_rows = greedy_cover(members_df, block_rows).collect()
    selected = {row.owner for row in cover_rows}
    assert sorted(
        row.item for row in cover_rows if row.item in sets[row.owner]
    ) == sorted(items)
    assert selected < greedy_owners
    assert all(
        sets[owner].difference(*map(sets.get, selected - {owner})) for owner in selected
    )


def test_long_chain_of_overlapping_sets_is_covered_in_few_passes(spark, monkeypatch):
    passes = []
    original_chain_winners = set_cover._chain_winners
    monkeypatch.setattr(
        set_cover,
        "_chain_winners",
        lambda df: passes.append(df) or original_chain_winners(df),
    )
    members_df = spark.range(10_000).selectExpr(
        "id AS owner", "explode(array(id, id + 1)) AS item"
    )
    cover_df = greedy_cover(members_df, block_rows=12_000)
    assert cover_df.select("owner").distinct().count() == 5001 and len(passes) <= 3


def test_large_broker_inventory_is_not_replicated_per_group(spark, monkeypatch):
    replicated_counts = []
    original_shelves = recommendations._shelves

    def spy_on_shelves(*dfs):
        replicated_counts.append(
            original_shelves(*dfs).selectExpr("coalesce(sum(peers), 0)").first()[0]
        )
        return original_shelves(*dfs)

    monkeypatch.setattr(recommendations, "_shelves", spy_on_shelves)
    parts_df = spark.range(500).selectExpr(
        "string(id) AS part_id", "2 + id / 10 AS rating"
    )
    inventory_df = parts_df.selectExpr(
        "explode(array('large', part_id)) AS company", "part_id"
    )
    recommendations_df = recommendations.recommend_parts(inventory_df, parts_df)
    assert (
        recommendations_df.count() == 500 * 5
        and sum(replicated_counts) < 25 * inventory_df.count()
    )
    top_parts_df = recommendations_df.filter("company = '498'").sort("place")
    assert [row.part_id for row in top_parts_df.collect()] == [
        "499",
        "497",
        "496",
        "495",
        "494",
    ]


def test_suggests_all_models_at_edit_distance_one(spark):
    rng = random.Random(0)
    alphabet = "aA 😀"
    part_numbers, models = (
        {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(150)}
        for _ in range(2)
    )

    def generate_edits(text):
        for position in range(len(text) + 1):
            yield text[:position] + text[position + 1 :], "delete"
            for char in alphabet:
                yield text[:position] + char + text[position:], "insert"
                if position < len(text):
                    yield text[:position] + char + text[position + 1 :], "replace"

    expected = {
        (text, *edit)
        for text in part_numbers - models
        for edit in generate_edits(text)
        if edit[0] in models
    }
    suggestions_df = suggest_part_numbers(
        make_df(
            spark,
            "part_id string",
            [(number,) for number in [*part_numbers, "a" * 20_000]],
        ),
        make_df(spark, "product_model string", [(model,) for model in models]),
    )
    assert_same_rows(suggestions_df, expected)


@pytest.mark.parametrize("parts", [1, 3, 3000])
def test_nearest_neighbours_with_random_and_duplicate_profiles(spark, parts):
    profiles = np.random.default_rng(0).poisson(20, (parts, 26))
    profiles[: parts // 3] = profiles[0]
    rows = [(str(index), profile) for index, profile in enumerate(profiles.tolist())]
    df = make_df(spark, "part_id string, profile array<bigint>", rows)
    assert_good_neighbours(
        find_nearest_profiles(df, count=5, block_size=128, seed=1), dict(rows)
    )


def test_set_cover_block_has_bounded_peak_memory_per_row(spark, monkeypatch):
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda grouped, func, _: (func, grouped._df.toArrow()),
    )
    blocked_df = spark.range(20_000).selectExpr(
        "string(id DIV 10) AS owner", "string(id) AS item", "-10L AS loss", "0 AS block"
    )
    select_owners, block = set_cover._chain_winners(blocked_df)
    tracemalloc.start()
    try:
        selected = select_owners(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(selected) == 2000 and peak_bytes < 150 * len(block)


def test_long_names_do_not_increase_set_cover_block_size(spark, monkeypatch):
    arrow_inputs = []
    original_apply_in_arrow = GroupedData.applyInArrow

    def spy_on_apply_in_arrow(grouped, func, schema):
        arrow_inputs.append(grouped._df.toArrow())
        return original_apply_in_arrow(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_on_apply_in_arrow)
    large_owner, common_item = "o" * 2000, "i" * 2000
    rows = [(large_owner, str(item)) for item in range(60)]
    rows += [
        (str(owner), item) for owner in range(60) for item in (str(owner), common_item)
    ]
    cover_df = greedy_cover(
        make_df(spark, "owner string, item string", rows), block_rows=60
    )
    assert_same_rows(
        cover_df.select("owner", "item"), [*rows[1:60], ("0", "0"), ("0", common_item)]
    )
    assert max(table.nbytes / len(table) for table in arrow_inputs) < 40


def test_set_cover_breaks_ties_by_smallest_name_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    names = rng.sample(
        [f"{char}{number}" for char in "aZé商😀" for number in range(20)], 100
    )
    rows = [(name, index // 2) for index, name in enumerate(names)]
    cover_df = greedy_cover(make_df(session, "owner string, item int", rows))
    expected = [(min(names[2 * item : 2 * item + 2]), item) for item in range(50)]
    assert_same_rows(cover_df.select("owner", "item"), expected)
