"""Test demand ratings at window and threshold boundaries."""

from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partdemand.operators import demand, scoring
from tests.support import NOON, TODAY, at, days_ago, make_df, collect_sorted_rows


def chart(part: str, busy, days=range(365), count: int = 31) -> list[tuple]:
    """Build demand rows for the given days ago, with `count` searches on `busy` days, else 0."""
    return [(part, days_ago(day), count if day in busy else 0, NOON) for day in days]


CASES = {
    "all zero": ({"busy": []}, 0),
    "one spike is ignored": ({"busy": [0]}, 0),
    "two busy days in the week": ({"busy": [0, 1]}, 0),
    "three busy days in the week": ({"busy": [0, 1, 2]}, 5.621228),
    "seven days ago is in the week": ({"busy": [0, 1, 7]}, 5.124929),
    "eight days ago is not": ({"busy": [0, 1, 8]}, 0),
    "nine busy days in the quarter": ({"busy": range(10, 19)}, 0),
    "ten busy days in the quarter": ({"busy": range(10, 20)}, 7.744524),
    "exactly 90% zeros is not dormant": ({"busy": [9], "days": range(10)}, 17.009378),
    "no zero day at all": ({"busy": range(365), "count": 5}, 5),
    "no zero day in the week": ({"busy": range(8)}, 12.817562),
    "no point in the week": ({"busy": [20], "days": range(20, 60)}, 2),
    "the future is not seen": ({"busy": range(-9, 0), "days": range(-9, 99)}, 0),
}


def test_rating_boundary_cases(spark):
    points = [
        point for name, (kwargs, _) in CASES.items() for point in chart(name, **kwargs)
    ]
    too_old = chart("too old", busy=[183], days=[183])
    actual = dict(
        scoring.compute_ratings(
            make_df(spark, "demand", points + too_old), TODAY
        ).collect()
    )
    assert actual == pytest.approx(
        {name: rating for name, (_, rating) in CASES.items()}, abs=1e-6
    )


def test_one_search_per_day_rates_exactly_one_and_is_not_hot(spark):
    ratings = scoring.compute_ratings(
        make_df(spark, "demand", chart("a", range(365), count=1)), TODAY
    )
    assert ratings.select("rating", scoring.is_hot()).collect() == [(1.0, False)]


def test_window_start_is_clamped_to_month_end(spark):
    points = [("a", date(2021, 2, 27), 100, NOON), ("a", date(2021, 2, 28), 4, NOON)]
    assert collect_sorted_rows(
        scoring.compute_ratings(make_df(spark, "demand", points), date(2021, 8, 31))
    ) == [("a", 4)]


def test_daily_series_keeps_latest_non_null_count(spark):
    captures = [(9, at(0)), (2, at(1)), (3, at(1)), (None, at(2))]
    charts = make_df(spark, "demand", [("a", TODAY, *capture) for capture in captures])
    assert collect_sorted_rows(scoring.build_daily_series(charts)) == [
        ("a", TODAY, 3, at(1))
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 182), st.integers(0, 10**6), min_size=1),
    st.integers(2, 90),
)
def test_ewma_matches_pandas(spark, counts, span):
    points = sorted(("a", days_ago(day), count, NOON) for day, count in counts.items())
    series = demand.compute_ewma_series(
        make_df(spark, "demand", points[::-1]), TODAY, span
    )
    expected = (
        pd.Series([point[2] for point in points]).ewm(span=span, adjust=False).mean()
    )
    actual = [row.ewma for row in series.sort("search_date").collect()]
    assert actual == pytest.approx(list(expected))


def test_point_exactly_at_spike_threshold_is_not_flagged(spark):
    def make_series(part, level, latest_count):
        baseline = [
            (part, days_ago(day), level + day % 2 * 2, NOON) for day in range(1, 29)
        ]
        return [*baseline, (part, TODAY, latest_count, NOON)]

    # Each baseline has a mean of `level + 1` and a standard deviation of 1.
    base = 10**15
    points = (
        make_series("on", base, base + 5)
        + make_series("over", base, base + 6)
        + make_series("small", 0, 9)
    )
    spikes = demand.detect_demand_spikes(make_df(spark, "demand", points))
    assert collect_sorted_rows(spikes) == [("over", TODAY, base + 6, 28, base + 1)]


def test_history_lengths(spark):
    charts = make_df(spark, "demand", chart("a", busy=[], days=range(-2, 400)))
    for months, start in [(3, date(2021, 3, 30)), (12, date(2020, 6, 30))]:
        days = [
            row.search_date
            for row in demand.demand_history(charts, TODAY, months).collect()
        ]
        assert sorted(days) == [
            start + timedelta(day) for day in range((TODAY - start).days + 1)
        ]
    with pytest.raises(ValueError):
        demand.demand_history(charts, TODAY, months=5)
