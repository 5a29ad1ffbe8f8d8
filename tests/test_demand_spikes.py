"""Spike detection shuffles candidate parts once, regardless of how many captures they have."""

import re

import pytest
from pyspark.sql import functions as F

from partdemand.operators import demand, joins
from partdemand.sources.scratch import materialize
from tests.support import (
    NOON,
    TODAY,
    at,
    days_ago,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
)


def series(part, today_searches, captured_at=NOON):
    baseline = [(part, days_ago(day), 1, captured_at) for day in range(1, 29)]
    return [*baseline, (part, TODAY, today_searches, captured_at)]


def test_shuffles_only_chart_columns_and_sorts_once(spark):
    charts = materialize(
        make_df(spark, "demand", series("a", 10) + series("b", 10) * 3), "charts"
    )
    plan = get_executed_plan(demand.detect_demand_spikes(charts))
    after_shuffle, _, before_shuffle = plan.partition("Exchange hashpartitioning")
    assert after_shuffle.count("Sort ") == 1
    assert "decimal" not in before_shuffle
    assert re.search(
        r"search_date#\d+, \d+\).*\n.*WindowGroupLimit .*Partial", before_shuffle
    )


@pytest.mark.parametrize("stray_days", [0, 700_000])
def test_filters_low_demand_parts_and_deduplicates_skewed_parts_before_shuffle(
    spark, monkeypatch, stray_days
):
    shuffle_inputs = []
    monkeypatch.setattr(
        demand, "spread", lambda df, *_: shuffle_inputs.append(df) or df
    )
    skewed = [
        point for second in range(400) for point in series("crowded", 10, at(second))
    ]
    outlier = [("crowded", days_ago(stray_days), 0, at(-1))]
    points = skewed + outlier + series("plain", 10) * 2 + series("quiet", 9)
    demand.detect_demand_spikes(make_df(spark, "demand", points))
    counts = collect_sorted_rows(shuffle_inputs[0].groupBy("part_id").count())
    assert counts == [("crowded", 29 + bool(stray_days)), ("plain", 58)]


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_handles_nulls_duplicates_and_corrections_on_both_code_paths(
    spark, broadcast_bytes
):
    points, expected = [], []
    for part, copies in [(None, 1), ("", 5), ("once", 1), ("often", 5)]:
        points += series(part, 10) * copies + [
            (part, None, 99, NOON),
            (part, TODAY, None, at(1)),
        ]
        points += [
            (part, TODAY, 50, at(-1)),
            (part, TODAY, 60, None),
            (part, TODAY, 2, NOON),
        ]
        points += series(f"{part} corrected", 50) * copies + series(
            f"{part} corrected", 1, at(1)
        )
        expected += [(part, TODAY, 10, 28, 1.0)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert collect_sorted_rows(
            demand.detect_demand_spikes(make_df(spark, "demand", points))
        ) == collect_sorted_rows(expected)
        assert (
            collect_sorted_rows(
                demand.detect_demand_spikes(make_df(spark, "demand", []))
            )
            == []
        )


def test_split_caps_bloom_filter_size_and_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BLOOM_BLOCKS", 100)
    candidates_df, unmatched_df = joins.split(
        spark.range(20_000), spark.range(5000), "id"
    )
    assert spark.read.parquet(*candidates_df.inputFiles()).count() == 100
    assert (
        unmatched_df.agg(F.min("id")).first()[0] >= 5000
        and unmatched_df.count() > 0.85 * 15_000
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(spark.range(20_000))
