"""Tests that compare reports on a small market dataset with hand-calculated results.

Part a has a rating of 2 (a count of 0 followed by 31). Part b has a rating of 6 (a count of 4
later corrected to 6). Part c is dormant.
"""

from datetime import date, datetime

import pytest

from partdemand.jobs import ingest
from partdemand.operators import catalog_demand, demand, rating_quality
from partdemand.plans.directory import discover_queries
from tests.support import (
    NOON,
    TODAY,
    assert_same_rows,
    at,
    days_ago,
    make_df,
    read_latest_version,
    make_tables,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86_400
MARCH = datetime(2021, 3, 1)
APRIL = datetime(2021, 4, 10)
HEADERS = ["Price", " Part Status", "Package"]

TABLES = {
    "demand": [
        ("a", days_ago(1), 0, NOON),
        ("a", TODAY, 31, NOON),
        ("a", None, 9, NOON),
        ("b", days_ago(2), 4, at(-2 * SECONDS_PER_DAY)),
        ("b", days_ago(2), 6, NOON),
        ("c", days_ago(100), 3, NOON),
        ("c", TODAY, 0, NOON),
    ],
    "offers": [
        ("a", 4, "5", "M", "X", "Peru", at(-3600)),
        ("a", 5, "7", "M", "Z", "Peru", at(-3600)),
        ("a", 4, "10", "M", "X", "Peru", NOON),
        ("a", 5, "1,000", "", "Y", "Chile", NOON),
        ("a", 6, "", "M", None, "Peru", NOON),
        ("b", 4, "RFQ", "N/A", "X", "Peru", at(-10 * SECONDS_PER_DAY)),
        ("c", 4, "3", "M", "Y", "Chile", at(-3600)),
        ("c", 1, None, None, None, None, NOON),
    ],
    "watchlist": [
        (
            1,
            "a",
            at(60),
            '{"duration": 5, "region": 7, "desk": {"team": "t", "tags": [1, 2]}}',
        ),
        (2, "b", at(-20 * SECONDS_PER_DAY), '{"duration": 3'),
        (3, "d1", NOON, '{"duration": "3"}'),
    ],
    "categories": [("Acme", "Amps", "u", 4), ("Acme", "Timers", "v", None)],
    "catalog_rows": [
        ("u", "1", "", "a", "", "1.0", "Active", "Acme", MARCH),
        ("u", "2", "", "c", "", "4", "Active", "Acme", MARCH),
        ("u", "3", "", "D-1", "", "Call", "Active", None, MARCH),
        ("u", "1", "", "a", "", "2.0", "Active", "Acme", APRIL),
        ("u", "2", "", "c", "", "32", "Obsolete", "Acme", APRIL),
        ("u", "4", "", "", "", "1", "Active", "Acme", APRIL),
    ],
    "listing_rows": [
        ("u", 1, 1, NOON, True, HEADERS, ["3", "Active", "SOT"], "2", "m2", " IC  AMP"),
        ("u", 1, 2, NOON, True, HEADERS, ["2 ", "Active", "SOT"], "1", "m1", ""),
        ("u", 2, 1, NOON, False, HEADERS, ["", "Obsolete", "SOT"], "3", "m3", ""),
        ("u", 2, 2, NOON, False, HEADERS, ["Sale"], None, None, None),
    ],
}

# Y's share of the centrality starts at 1/8, and each iteration updates it to 0.23125 + 0.2125 * y.
CENTRALITY_OF_Y = 37 / 126 - (37 / 126 - 1 / 8) * 0.2125**9

EXPECTED = {
    "trailing_windows": [
        ("a", days_ago(1), 0, True, True, True),
        ("a", TODAY, 31, True, True, True),
        ("b", days_ago(2), 6, True, True, True),
        ("c", days_ago(100), 3, False, False, True),
        ("c", TODAY, 0, True, True, True),
    ],
    "trailing_window_totals": [
        ("a", 2, 2, 2, 31, 31, 31, 1.0),
        ("b", 1, 1, 1, 6, 6, 6, 1.0),
        ("c", 1, 1, 2, 0, 0, 3, 0.0),
    ],
    "search_count_distribution": [
        (part, window, searches, 1, share)
        for window in ("3m", "7d")
        for part, searches, share in [
            ("a", 0, 0.5),
            ("a", 31, 0.5),
            ("b", 6, 1.0),
            ("c", 0, 1.0),
        ]
    ],
    "hot_parts": [("a", 2.0, True, 2), ("b", 6.0, True, 1)],
    "hot_spells": [
        ("a", TODAY, TODAY, 1, 2.0, True),
        ("b", days_ago(2), days_ago(2), 1, 6.0, True),
        ("c", days_ago(100), TODAY, 2, 3.0, True),
    ],
    "fill_demand_gaps": [
        ("a", 0, 2.0, 2.0),
        ("b", 2, 6.0, 6 * (29 / 31) ** 2),
        ("c", 99, 0.0, 0.0),
    ],
    "rating_history": [
        ("a", NOON, 2.0, None),
        ("b", at(-2 * SECONDS_PER_DAY), 4.0, None),
        ("b", NOON, 6.0, 4.0),
        ("c", NOON, 0.0, None),
    ],
    "dormancy_threshold_sweep": [
        (q, week, 1, 1) for q in (80, 85, 90, 95) for week in (50, 71, 85)
    ],
    "stock_changes": [
        ("a", NOON, "X", 5, 10, "up"),
        ("a", NOON, "Y", None, 1000, "listed"),
        ("a", NOON, "Z", 7, None, "withdrawn"),
        ("c", NOON, "Y", 3, None, "withdrawn"),
    ],
    "broker_scorecard": [
        ("X", 2, 2, 2, 1, 10, "Peru"),
        ("Y", 1, 1, 1, 0, 1000, "Chile"),
    ],
    "broker_centrality": [("X", 2, 1 - CENTRALITY_OF_Y), ("Y", 1, CENTRALITY_OF_Y)],
    "approx_dominant_brokers": [("X", 3, 6), ("Y", 2, 6), ("Z", 1, 6)],
    "shortlist_brokers": [("a", 2.0, 2, "X"), ("b", 6.0, 1, "X")],
    "supply_cube": [
        ("both", "Peru", "M", 1, 1, 1, 10),
        ("both", "Peru", "N/A", 1, 1, 1, 0),
        ("both", "Chile", "N/A", 1, 1, 1, 1000),
        ("country", "Peru", None, 2, 2, 1, 10),
        ("country", "Chile", None, 1, 1, 1, 1000),
        ("mfg", None, "M", 1, 1, 1, 10),
        ("mfg", None, "N/A", 2, 2, 2, 1000),
        ("total", None, None, 3, 2, 2, 1010),
    ],
    "scarce_hot_parts": [
        ("a", 2.0, 2, 2, 1010, 1000 / 1010),
        ("b", 6.0, 1, 1, 0, None),
    ],
    "fill_missing_manufacturers": [
        ("a", 5, "Y", "Acme", "catalog"),
        ("b", 4, "X", None, "none"),
    ],
    "plan_next_visits": [
        ("a", NOON, 1, at(60), 2.0, "requested_again"),
        ("b", at(-10 * SECONDS_PER_DAY), 0, None, 6.0, "hot_and_stale"),
        ("d1", None, 1, NOON, None, "never_visited"),
    ],
    "parse_request_params": [
        (1, True, 12, 7, "t", 2),
        (2, False, *[None] * 4),
        (3, True, *[None] * 4),
    ],
    "match_watchlist_to_catalog": [
        ("a", "exact", "a", 1),
        ("b", "none", None, 0),
        ("d1", "token", "D-1", 1),
    ],
    "catalog_price_history": [
        ("u", "1", MARCH, APRIL, "1.0", "Active", 1),
        ("u", "1", APRIL, None, "2.0", "Active", 1),
        ("u", "2", MARCH, APRIL, "4", "Active", 1),
        ("u", "2", APRIL, None, "32", "Obsolete", 1),
        ("u", "3", MARCH, None, "Call", "Active", 1),
        ("u", "4", APRIL, None, "1", "Active", 1),
    ],
    "catalog_load_changes": [
        ("u", "1", "changed", "a", "a", "1.0", "2.0", "Active", "Active"),
        ("u", "2", "changed", "c", "c", "4", "32", "Active", "Obsolete"),
        ("u", "3", "removed", "D-1", None, "Call", None, "Active", None),
        ("u", "4", "added", None, "", None, "1", None, "Active"),
    ],
    "supplier_price_index": [("Acme", date(2021, 4, 1), 2, 2, 0, 3.0)],
    "category_coverage": [
        ("u", 4, APRIL, 3, 1, 0.75),
        ("v", None, None, 0, None, None),
    ],
    "watchlist_from_catalog": [("a", 1, True), ("c", 1, False), ("D-1", 1, False)],
    "rated_catalog": [
        ("u", "1", "a", "Active", 2.0, 2.0, 2, 1010),
        ("u", "2", "c", "Obsolete", 32.0, 0.0, 0, 0),
        ("u", "3", "D-1", "Active", None, None, 0, 0),
        ("u", "4", "", "Active", 1.0, None, 0, 0),
    ],
    "hottest_parts_per_category": [("Acme", "Amps", "a", 1, 2.0)],
    "manufacturer_demand_rollup": [
        ("status", "Acme", "Active", 1, 1, 1, 2.0),
        ("status", "Acme", "Obsolete", 1, 1, 0, 0.0),
        ("status", None, "Active", 1, 0, 0, None),
        ("supplier", "Acme", None, 2, 2, 1, 1.0),
        ("supplier", None, None, 1, 0, 0, None),
        ("total", None, None, 3, 2, 1, 1.0),
    ],
    "project_catalog": [
        ("u", "2", None, "m2", "IC AMP", 3.0, "3", "Active", None, 1, 1),
        ("u", "1", None, "m1", "", 2.0, "2", "Active", None, 1, 2),
        ("u", "3", None, "m3", "", None, "", "Obsolete", None, 2, 1),
    ],
    "page_fingerprints": [
        ("u", 1, 2, "1,2", True, False),
        ("u", 2, 1, "3", False, False),
    ],
    "listing_header_profile": [
        ("Price", 1, 3, 2, 2, "2"),
        ("Part Status", 1, 3, 3, 2, "Active"),
        ("Package", 1, 3, 3, 1, "SOT"),
    ],
    "listing_completeness": [("u", "complete", 2, 2), ("v", "not_captured", None, 0)],
    "cheapest_equivalents": [("3", "Obsolete", 2, "1", 2.0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_with_duplicates = {name: rows * 2 for name, rows in TABLES.items()}
    return make_tables(
        spark, tmp_path_factory.mktemp("market"), **tables_with_duplicates
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tables, side_by_side, name):
    side_by_side(
        lambda name: assert_same_rows(
            discover_queries()[name](spark, tables.root), EXPECTED[name]
        )
    )


def test_invalid_rows_are_quarantined(spark, tables, tmp_path):
    ingest.validate_offers(tables, str(tmp_path))
    assert collect_sorted_rows(
        read_latest_version(spark, tmp_path / "incomplete_offers")
    ) == [("a", NOON, 6, "", "M", None, "Peru", "quantity,company")]
    ingest.merge_demand_history(tables.read("demand"), str(tmp_path))
    assert collect_sorted_rows(
        read_latest_version(spark, tmp_path / "unusable_demand")
    ) == [("a", None, 9, NOON)]


def test_backtest_compares_rating_with_next_four_weeks(spark):
    demand_rows = [
        ("p", days_ago(age), count, NOON)
        for age, count in {30: 4, 29: 1, 2: 2, 1: 99}.items()
    ]
    result_df = rating_quality.backtest_ratings(
        make_df(spark, "demand", demand_rows), [days_ago(30)]
    )
    assert collect_sorted_rows(result_df) == [
        (date(2021, 5, 31), "hot", 1, 4.0, 1.5, 2.5, 1)
    ]


def test_shortest_smoothing_span_best_fits_step_change(spark):
    demand_rows = [("p", days_ago(age), 8 if age < 2 else 0, NOON) for age in range(30)]
    result_df = rating_quality.fit_smoothing_span(
        make_df(spark, "demand", demand_rows), TODAY
    )
    assert_same_rows(
        result_df, [("p", 7, (8**2 + 6**2) / 29, (8**2 + (8 * 29 / 31) ** 2) / 29)]
    )


def test_spike_detection_is_exact_for_counts_of_any_magnitude(spark):
    """The baseline alternates between mean +/- stddev, so the threshold is mean + 4 * stddev."""
    baselines = [
        (8, 1),
        (10**17, 10**17 - 1),
        (2**63 - 9, 1),
        (0, 2**61 - 1),
        (10**18 - 2, 0),
    ]
    demand_rows, expected = [], []
    for mean, stddev in baselines:
        for excess in (0, 1):
            part, latest_count = f"{mean} {stddev} {excess}", mean + 4 * stddev + excess
            demand_rows += [
                (part, days_ago(age), mean + (-1) ** age * stddev, NOON)
                for age in range(1, 29)
            ]
            demand_rows += [(part, TODAY, latest_count, NOON)]
            expected += [(part, TODAY, latest_count, 28, float(mean))] * excess
    assert_same_rows(
        demand.detect_demand_spikes(make_df(spark, "demand", demand_rows)), expected
    )


def test_retired_model_demand_shift_is_compared_with_market(spark, tables):
    counts = {
        "c": {(3, 12): 99, (3, 13): 2, (4, 10): 5, (5, 7): 7, (5, 8): 99},
        "x": {(4, 9): 4, (5, 1): 0},
    }
    demand_rows = [
        (part, date(2021, *day), n, NOON)
        for part in counts
        for day, n in counts[part].items()
    ]
    result_df = catalog_demand.compute_retirement_demand_shift(
        tables.read("catalog_rows"), make_df(spark, "demand", demand_rows)
    )
    assert_same_rows(result_df, [("c", date(2021, 4, 10), 2.0, 6.0, 3.0, 4 / 3)])
