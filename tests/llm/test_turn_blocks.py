"""Tests for splitting conversations into blocks. All turns are synthetic."""

import math
import random

import pytest

from partdemand.llm import turn_blocks
from tests.llm.support import to_multiset, table
from tests.support import settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, text string"
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_blocks(rows, size):
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        for position, row in enumerate(conv_rows):
            yield *row, position // size, math.ceil(len(conv_rows) / size)


@pytest.mark.parametrize("size", [1, 7])
def test_blocks_are_full_regardless_of_turn_numbers(spark, size):
    rng = random.Random(size)
    rows = [(1, rng.randrange(-(10**15), 10**15), "far apart") for _ in range(100)]
    rows += [(2, None, f"unnumbered {rng.randrange(60)}") for _ in range(100)]
    rows += [(3, 5, "copy")] * 100 + [(3, 4, "before"), (3, 5, None), (3, 6, "after")]
    rows += [(4, 1000 * turn, "just fits") for turn in range(7)] + [(5, None, None)]
    with settings(spark, NO_COALESCE_CONFIG):
        actual = to_multiset(
            turn_blocks.assign_blocks(table(spark, rows, TURNS_SCHEMA), "conv_id", size)
        )
    assert actual == to_multiset(expected_blocks(rows, size))


def test_conversation_with_null_turn_numbers_is_sorted_across_tasks(spark):
    rows = [(1, None, f"text {i}") for i in range(4000)]
    with settings(spark, NO_COALESCE_CONFIG):
        ranged_df = turn_blocks._with_position_ranges(
            table(spark, rows, TURNS_SCHEMA), "conv_id"
        )
        sizes = [size for _, size in ranged_df.groupBy("_range").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < len(rows) / 4


def test_empty_input_returns_no_rows(spark):
    assert (
        turn_blocks.assign_blocks(
            table(spark, [], TURNS_SCHEMA), "conv_id", 3
        ).collect()
        == []
    )
