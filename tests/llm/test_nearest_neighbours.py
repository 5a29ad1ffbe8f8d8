import math
import re

import numpy as np
import pytest

from partdemand.llm import graph_search
from partdemand.llm.graph_search import BeamConfig, measure_recall, search
from partdemand.llm.nn_descent import NNDescentConfig, build_index
from tests.llm.support import table, with_conflicting_columns
from tests.support import recorded_plans

SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(
    rows: list[tuple], query: tuple, k: int = 10
) -> list[tuple[float, int]]:
    candidates = {
        (math.dist(query[1], vector), vec_id)
        for vec_id, vector in rows
        if vec_id != query[0]
    }
    return sorted(candidates)[:k]


def descent_finds_what_its_start_groups_miss(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3050, 8)) + 4 * rng.normal(size=(10, 8))[np.arange(3050) % 10]
    )
    rows = list(enumerate(points.astype(np.float32).tolist()))
    index_rows, query_rows = rows[:3000], rows[2950:]
    index = build_index(
        table(spark, index_rows, SCHEMA), NNDescentConfig(degree=10, start_group=300)
    )
    queries_df = table(spark, query_rows, SCHEMA)
    results_df = search(index, queries_df, beam=BeamConfig(width=40))

    actual = {(row.query_id, row.vec_id): row.score for row in results_df.collect()}
    expected = {
        (query[0], vec_id): dist
        for query in query_rows
        for dist, vec_id in find_exact_neighbours(index_rows, query)
    }
    recall = len(actual.keys() & expected.keys()) / len(expected)
    assert len(actual) == len(expected) and recall >= 0.95
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14)
        for pair in actual.keys() & expected
    )
    assert measure_recall(index, queries_df, results_df) == pytest.approx(recall)
    assert index[0].renewals[0] > 0.5 and index[0].renewals[-1] <= 0.02


def measure_narrow_beam_recall(spark, **beam_options) -> float:
    points = np.random.default_rng(1).normal(size=(1500, 32))
    rows = list(enumerate(points.astype(np.float32).tolist()))
    index = build_index(table(spark, rows, SCHEMA), NNDescentConfig(degree=4))
    results_df = search(
        index,
        table(spark, rows[:60], SCHEMA),
        beam=BeamConfig(width=11, **beam_options),
    )
    actual = {(row.query_id, row.vec_id) for row in results_df.collect()}
    expected = {
        (query[0], vec_id)
        for query in rows[:60]
        for _, vec_id in find_exact_neighbours(rows, query)
    }
    return len(actual & expected) / len(expected)


def a_beam_that_is_too_narrow_is_widened(spark):
    assert measure_narrow_beam_recall(spark) >= 0.9


def a_sample_sets_the_beam_for_all_queries(spark):
    assert measure_narrow_beam_recall(spark, sample=20) >= 0.9


def odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    valid_rows = [(vec_id, [1.0, 1.0]) for vec_id in range(500, 0, -1)]
    valid_rows += [
        (600, [1.0, 2.0]),
        (600, [1.0, 2.0]),
        (-1, [1.0, 3.0]),
        (601, [2.0, 2.0]),
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(edge_case_vectors, start=700), (None, [1.0, 2.0])]
    embeddings_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    results_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 3 OR vec_id >= 500")
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (vec_id, rank, neighbour_id, pytest.approx(dist))
        for vec_id in (3, 500, 600, 601)
        for rank, (dist, neighbour_id) in enumerate(
            find_exact_neighbours(valid_rows, (vec_id, dict(valid_rows)[vec_id])), 1
        )
    ]


def fewer_candidates_than_asked_for(spark):
    embeddings_df = table(spark, [(0, [3.0]), (1, [3.0])], SCHEMA)
    results_df = search(build_index(embeddings_df), embeddings_df)
    assert sorted(map(tuple, results_df.collect())) == [(0, 1, 1, 0.0), (1, 1, 0, 0.0)]


def each_length_is_searched_among_its_own(spark):
    embeddings_df = table(
        spark, [(0, [1.0]), (1, [3.0]), (2, [1.0, 1.0]), (3, [4.0, 5.0])], SCHEMA
    )
    results_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 2 = 0")
    )
    assert sorted(map(tuple, results_df.collect())) == [(0, 1, 1, 2.0), (2, 1, 3, 5.0)]


def test_ties_do_not_widen_beam_and_indexed_vectors_are_not_shuffled(
    spark, monkeypatch
):
    embeddings_df = table(spark, enumerate(np.eye(600).tolist()), SCHEMA)
    index = build_index(embeddings_df)
    search_plans = []
    original_search_with = graph_search._search_with

    def spy_search_with(*args):
        with recorded_plans(spark) as plans:
            results = original_search_with(*args)
        search_plans.append("".join(plans))
        return results

    monkeypatch.setattr(graph_search, "_search_with", spy_search_with)
    results = sorted(search(index, embeddings_df.filter("vec_id = 0")).collect())
    assert [row.score for row in results] == [math.sqrt(2)] * 10
    assert [row.vec_id for row in results] == sorted(row.vec_id for row in results)
    (plans,) = search_plans
    exchange_inputs = re.findall(r"Exchange\nInput (.*)", plans)
    assert exchange_inputs and not [
        columns
        for columns in exchange_inputs
        if re.search("node#.*(vector|neighb)", columns)
    ]


@pytest.mark.parametrize(
    "case",
    [
        descent_finds_what_its_start_groups_miss,
        a_beam_that_is_too_narrow_is_widened,
        a_sample_sets_the_beam_for_all_queries,
        odd_vectors_take_no_part_and_ties_go_to_the_smaller_id,
        fewer_candidates_than_asked_for,
        each_length_is_searched_among_its_own,
    ],
)
def test_search(spark, side_by_side, case):
    side_by_side(lambda case: case(spark))
