"""Tests for the streaming jobs with late data, duplicates, failures and restarts.

Each `run()` starts a new query that relies only on state persisted by previous runs.
"""

import re
import time
from pathlib import Path

import pytest

from partdemand.jobs.catalog import catalog_store, listing_report
from partdemand.jobs.inventory import inventory_csv
from partdemand.sources.tables import Tables
from partdemand.streaming import catalog, listings, market, monitoring
from partdemand.streaming.runner import replay
from tests import sample_pages as site
from tests.support import (
    NOON,
    TODAY,
    at,
    append_file,
    make_tables,
    recorded_plans,
    collect_sorted_rows,
    stop_before_publishing,
)


@pytest.fixture
def tables(spark, tmp_path):
    return make_tables(spark, tmp_path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_late_pages_complete_update_and_retract_listings(spark, tables, output):
    append_file(
        tables, "categories", [("A", url, url) for url in ("gap", "slow", "undone")]
    )

    def run(*pages):
        append_file(tables, "snapshots", pages)
        catalog.stream_catalog(
            tables.stream("snapshots"), tables.read("categories"), output
        ).awaitTermination()

    def read_catalog_rows():
        return collect_sorted_rows(
            catalog.read_catalog(spark, output).select("listing_url", "product_id")
        )

    initial_pages = [
        site.listing("gap", 1, "1", True, second=0),
        site.listing("gap", 3, "3", False, second=200),
        site.listing("slow", 1, "1", True, second=0),
        site.listing("slow", 2, "1", True, second=60),
        site.listing("slow", 3, "3", False, second=120),
        site.listing("undone", 2, "1", False, second=5),
    ]
    run(*initial_pages)
    assert read_catalog_rows() == [("undone", "1")]

    late_pages = [
        site.listing("gap", 2, "2", True, second=119),
        site.listing("undone", 1, "1", True),
    ]
    with stop_before_publishing("listing_status"):
        run(*late_pages, *initial_pages)
    assert read_catalog_rows() == [("undone", "1")]

    run(site.listing("gap", 4, "4", False, second=900))
    assert read_catalog_rows() == [("gap", "1"), ("gap", "2"), ("gap", "3")]
    assert collect_sorted_rows(
        listing_report(spark, output).drop("parse_error", "false_end")
    ) == [
        ("gap", "complete", 3),
        ("slow", "stalled", None),
        ("undone", "incomplete", None),
    ]

    run(
        site.listing("gap", 0, "", True),
        site.listing("slow", 4, "3", False, second=121),
    )
    assert read_catalog_rows() == [("gap", "1"), ("gap", "2"), ("gap", "3")]
    batches_df = catalog_store(spark, output).read_batches()
    assert collect_sorted_rows(batches_df.select("batch").distinct()) == [(0,), (1,)]


def read_buffered_listing_urls(spark, path: str) -> list[str]:
    pages_df = listings.buffered_page_store(spark, path, "listing_url string").read()
    return sorted(page.listing_url for page in pages_df.collect())


def test_idle_listing_times_out_and_is_evicted_when_max_delay_is_set(
    spark, tables, output
):
    append_file(
        tables,
        "categories",
        [("A", url, url) for url in ("silent", "done", "open", "late")],
    )

    def run(*pages):
        append_file(tables, "snapshots", pages)
        catalog.stream_catalog(
            tables.stream("snapshots"),
            tables.read("categories"),
            output,
            max_delay="1 minute",
        ).awaitTermination()
        statuses = dict(
            listing_report(spark, output).select("listing_url", "status").collect()
        )
        return statuses, read_buffered_listing_urls(spark, f"{output}/listing_status")

    expected_statuses = {
        "silent": "timed_out",
        "done": "complete",
        "open": "incomplete",
    }
    assert run(
        site.listing("silent", 1, "1", True),
        site.listing("done", 1, "1", False),
        site.listing("open", 1, "1", True, second=100),
        site.snapshot("chart", "any", None, second=181),
    ) == (expected_statuses, ["open"])
    files = Path(output, "listing_status/_held_pages").rglob("*.parquet")
    assert spark.read.parquet(*map(str, files)).count() == 1

    assert run(
        site.listing("silent", 2, "2", False, second=170),
        site.listing("late", 1, "1", False, second=121),
        site.listing("open", 2, "2", False, second=122),
    ) == (expected_statuses | {"open": "complete"}, ["open", "open"])
    catalog_df = catalog.read_catalog(spark, output).select("listing_url", "product_id")
    assert collect_sorted_rows(catalog_df) == [
        ("done", "1"),
        ("open", "1"),
        ("open", "2"),
    ]


def test_closed_listing_is_not_reopened_while_pages_await_eviction(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(listings, "FREED_SHARE", 1)
    append_file(tables, "categories", [("A", "Amps", "u")])
    initial_pages = [
        site.listing("u", 1, "1", True),
        site.snapshot("offers", "any", None, second=200),
    ]
    for pages in (initial_pages, [site.listing("u", 2, "2", False, second=200)]):
        append_file(tables, "snapshots", pages)
        catalog.stream_catalog(
            tables.stream("snapshots"),
            tables.read("categories"),
            output,
            max_delay="1 minute",
        ).awaitTermination()
    assert collect_sorted_rows(listing_report(spark, output).select("status")) == [
        ("timed_out",)
    ]
    assert read_buffered_listing_urls(spark, f"{output}/listing_status") == ["u"]


def test_event_time_timeout_enqueues_listings_and_late_pages_dequeue_them(
    spark, tables, output
):
    urls = ("silent", "gap", "empty", "broken", "slow start")
    append_file(tables, "categories", [("A", url, url) for url in urls])

    def run(*pages):
        append_file(tables, "snapshots", pages)
        catalog.stream_listing_timeouts(
            tables.stream("snapshots"), tables.read("categories"), output
        ).awaitTermination()
        return collect_sorted_rows(catalog.read_recrawl_queue(spark, output))

    html_without_product_cell = site.listing_page("<tr>" + "<td></td>" * 4 + "</tr>")
    pages = [
        site.listing("silent", 1, "12", True, second=0),
        site.listing("silent", 2, "23", True, second=100) | {"url": "silent?page=2"},
        site.listing("silent", 3, "23", False, second=110),
        site.listing("gap", 1, "1", True, second=0),
        site.listing("gap", 3, "3", False, second=120),
        site.snapshot("listing", "empty", None, second=-5),
        site.listing("broken", 1, "1", True, second=0),
        site.snapshot("listing", "broken", html_without_product_cell, seq=2, second=1),
        site.listing("broken", 3, "3", False, second=2),
        site.snapshot("listing", "slow start", "", second=-500),
        site.listing("slow start", 2, "1", False, second=0),
        site.listing("unwanted", 1, "1", True, second=0),
    ]
    timed_out_rows = [
        ("broken", at(120), 1, 1, "broken"),
        ("empty", at(115), 0, 0, "empty"),
    ]
    assert run(*pages) == [*timed_out_rows, ("gap", at(120), 1, 1, "gap")]
    with stop_before_publishing("recrawl_queue"):
        run(site.snapshot("offers", "any", None, second=220))
    assert run(site.listing("gap", 2, "2", True, second=60), *pages[3:]) == [
        *timed_out_rows,
        ("silent", at(220), 2, 3, "silent?page=2"),
    ]


def test_timed_out_listing_is_evicted_and_stays_in_recrawl_queue(spark, tables, output):
    append_file(tables, "categories", [("A", "Amps", "u")])
    pages = [
        site.listing("u", 1, "1", True),
        site.snapshot("offers", "any", None, second=200),
    ]
    append_file(tables, "snapshots", pages)
    # The file source orders files by modification time, so the timestamps must differ.
    time.sleep(0.01)
    append_file(tables, "snapshots", [site.listing("u", 2, "2", False, second=10)])
    catalog.stream_listing_timeouts(
        tables.stream("snapshots", 1),
        tables.read("categories"),
        output,
        max_delay="1 minute",
    ).awaitTermination()
    assert collect_sorted_rows(catalog.read_recrawl_queue(spark, output)) == [
        ("u", at(120), 1, 1, "u")
    ]
    assert read_buffered_listing_urls(spark, f"{output}/recrawl_queue") == []


def test_new_categories_are_deduplicated_across_batches(spark, tables, output):
    append_file(tables, "manufacturers", [("A",)])
    append_file(tables, "categories", [("A", "Known")])
    for seq, names in enumerate([("Known", "Amps"), ("Amps", "Timers")]):
        page = site.search_page(*((name, "/c", f"({seq})") for name in names))
        append_file(
            tables,
            "snapshots",
            [site.snapshot("search", key, page, seq) for key in "AAB"],
        )
        lookup_dfs = tables.read("manufacturers"), tables.read("categories")
        catalog.stream_new_categories(
            tables.stream("snapshots"), *lookup_dfs, output
        ).awaitTermination()
    result_df = catalog.new_category_store(spark, output).read().drop("url")
    assert collect_sorted_rows(result_df) == [("A", "Amps", 0), ("A", "Timers", 1)]


def test_category_stream_recovers_from_failure_without_scanning_previous_output(
    spark, tables, output
):
    append_file(tables, "manufacturers", [("A",)])

    def run(seq, *names):
        page = site.search_page(*((name, "/c", "(1)") for name in names))
        append_file(tables, "snapshots", [site.snapshot("search", "A", page, seq)])
        lookup_dfs = tables.read("manufacturers"), tables.read("categories")
        catalog.stream_new_categories(
            tables.stream("snapshots"), *lookup_dfs, output
        ).awaitTermination()

    with stop_before_publishing("new_categories"):
        run(2, "Amps")
    with recorded_plans(spark) as plans:
        run(1, "Amps", "Timers")
    scan_locations = re.findall(r"Location: .*", "".join(plans))
    assert scan_locations and not [
        location for location in scan_locations if "/new_categories/" in location
    ]
    result_df = catalog.new_category_store(spark, output).read_batches()
    assert collect_sorted_rows(result_df.select("category", "batch")) == [
        ("Amps", 0),
        ("Timers", 1),
    ]


def test_inventory_stream_writes_each_part_exactly_once_across_failures(
    spark, tables, output, monkeypatch
):
    append_file(
        tables, "offers", [(part, 4, "5", "M", "B", "X", NOON) for part in "abc"]
    )
    csv_store = inventory_csv(spark, output)

    def run(parts):
        append_file(tables, "watchlist", [(1, part, NOON) for part in parts])
        market.stream_inventory(
            tables.stream("watchlist"),
            tables.read("offers"),
            tables.read("demand"),
            TODAY,
            output,
        ).awaitTermination()

    def append_then_fail(store, df, batch):
        monkeypatch.undo()
        store.append(df, batch)
        raise OSError("stopped after the write")

    with stop_before_publishing("inventory"):
        run("aa")
    monkeypatch.setattr(type(csv_store), "append", append_then_fail)
    with pytest.raises(Exception, match="stopped after the write"):
        run("ab")
    with recorded_plans(spark) as plans:
        run("abc")
    assert re.search(
        r"PartitionFilters: \[\(+shard#\d+ (=|IN) \(?\dof\d", "".join(plans)
    )
    assert "demand.parquet" not in "".join(plans)
    assert collect_sorted_rows(csv_store.read().select("part_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_demand_scores_apply_corrections_and_ignore_stale_charts(spark, tables, output):
    for count, second, rating in [
        (5, 10, 5),
        (2, 20, 2),
        (9, 15, 2),
        (3, 20, 3),
        (None, 30, 3),
    ]:
        append_file(tables, "demand", [("a", TODAY, count, at(second))])
        market.stream_demand_scores(
            tables.stream("demand"), TODAY, output
        ).awaitTermination()
        assert collect_sorted_rows(
            market.read_demand_scores(spark, output).select("rating")
        ) == [(rating,)]


def test_current_stock_uses_only_latest_visit(spark, tables, output):
    def run(row_no, second):
        append_file(
            tables, "offers", [("a", row_no, "5", "", "B", "X", at(second))] * 2
        )
        market.stream_current_stock(tables.stream("offers"), output).awaitTermination()
        return sorted(
            row.row_no for row in market.read_current_stock(spark, output).collect()
        )

    assert run(row_no=4, second=10) == [4]
    assert run(row_no=5, second=10) == [4, 5]
    assert run(row_no=1, second=30) == []
    assert run(row_no=6, second=20) == []


@pytest.mark.parametrize(("max_delay", "late_windows"), [(None, 7), ("3 days", 0)])
def test_late_requests_are_counted_unless_max_delay_is_set(
    spark, tables, output, max_delay, late_windows
):
    month_ago = at(-30 * 86_400)
    for request_ids, event_time in [
        ((1, 2), NOON),
        ((2, 3), NOON),
        ((4, 5, 6), month_ago),
    ]:
        append_file(
            tables,
            "watchlist",
            [(request_id, "a", event_time) for request_id in request_ids],
        )
        requests_df = tables.stream("watchlist")
        monitoring.stream_request_windows(
            requests_df, output, max_delay=max_delay
        ).awaitTermination()
    windows = monitoring.read_request_windows(spark, output).collect()
    assert [window.requests for window in windows] == [3] * (7 + late_windows)
    assert {window.window_start.hour for window in windows} == {0}


def test_late_page_merges_two_sessions(spark, tables, output):
    def run(*captures):
        pages = [
            site.snapshot("listing", "u", html, seq, second)
            for seq, second, html in captures
        ]
        append_file(tables, "snapshots", pages)
        monitoring.stream_capture_sessions(
            tables.stream("snapshots"), output
        ).awaitTermination()
        return sorted(
            map(tuple, monitoring.read_capture_sessions(spark, output).collect())
        )

    assert run((1, 0, "x"), (3, 120, None)) == [
        ("u", at(0), at(0), 1, 0),
        ("u", at(120), at(120), 1, 1),
    ]
    with stop_before_publishing("capture_sessions"):
        run((2, 1, ""))
    assert run((1, 0, "x")) == [("u", at(0), at(120), 3, 2)]


def test_requests_and_visits_match_regardless_of_arrival_order(spark, tables, output):
    def run(requests, visits):
        append_file(
            tables, "watchlist", [(second, "a", at(second)) for second in requests]
        )
        append_file(
            tables,
            "offers",
            [{"part_id": "a", "captured_at": at(visit)} for visit in visits],
        )
        monitoring.stream_request_fulfilment(
            tables.stream("watchlist"), tables.stream("offers"), output
        ).awaitTermination()
        fulfilment_df = monitoring.read_request_fulfilment(spark, output).sort(
            "request_id"
        )
        return [row.served_at for row in fulfilment_df.collect()]

    assert run(requests=[-1, 0], visits=[]) == [None, None]
    with stop_before_publishing("request_fulfilment"):
        run(requests=[], visits=[600])
    assert run(requests=[0, 600, 601], visits=[]) == [None, at(600), at(600), None]
    assert run(requests=[], visits=[0]) == [at(0), at(0), at(600), None]


def test_replay_splits_single_file_table_into_micro_batches(spark, data_dir, output):
    offers_df = replay(Tables(spark, data_dir), "offers", batches=4)
    query = market.stream_current_stock(offers_df, output)
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
