"""Tests for loading successive capture runs of another host into the reports' input tables."""

from datetime import datetime
from threading import Barrier

from partdemand.cli import main
from partdemand.jobs import market
from partdemand.jobs.catalog import listing_report
from partdemand.jobs.market import append_market_run
from partdemand.operators.catalog import diff_latest_loads
from tests import sample_pages as site
from tests.support import (
    NOON,
    TODAY,
    at,
    days_ago,
    read_latest_version,
    make_tables,
    collect_sorted_rows,
    stop_before_publishing,
)

AMPS = "https://other.example/amps"
TIMERS = "https://other.example/timers"


def make_capture_run(
    offset_seconds: int, price: str, quantity: str, search_count: int
) -> dict[str, list]:
    pages = [
        (
            "search",
            "Acme",
            site.search_page(("Amps", "/amps", "(1)"), ("Timers", "timers", "(9)")),
        ),
        ("listing", AMPS, site.listing_page(site.product_row("1", price))),
        ("listing", TIMERS, site.listing_page(site.product_row("2"), has_next=True)),
        (
            "offers",
            "M1",
            site.offers_page(site.offer_row(quantity, "Acme", "Broker", "Peru")),
        ),
        ("chart", "M1", site.chart_page(site.chart_record(TODAY, search_count))),
    ]
    return {
        "manufacturers": [("Acme",)],
        "snapshots": [
            site.snapshot(*page, second=offset_seconds) for page in pages * 2
        ],
    }


def test_successive_runs_record_price_and_stock_changes(spark, tmp_path):
    def run_cli(tables, *args):
        main([*args, "--input", tables.root, "--output", str(tmp_path), "--show", "0"])

    first_run = make_tables(
        spark, tmp_path / "first", **make_capture_run(0, "1.5", "10", 4)
    )
    second_run = make_tables(
        spark, tmp_path / "second", **make_capture_run(60, "1.8", "7", 5)
    )
    catalog_command = ("append-catalog-run", "--base-url", "https://other.example/")
    with stop_before_publishing("listing_status"):
        run_cli(first_run, *catalog_command)
    for tables in (first_run, second_run):
        run_cli(tables, *catalog_command)
        run_cli(tables, "append-market-run", "--as-of", str(TODAY), "--months", "3")

    def read_output(name):
        return first_run.with_location(name, f"{tmp_path}/{name}").read(name)

    assert collect_sorted_rows(
        read_output("catalog_rows").select("price_text", "loaded_at")
    ) == [("1.5", NOON), ("1.8", at(60))]
    assert collect_sorted_rows(diff_latest_loads(read_output("catalog_rows"))) == [
        (AMPS, "1", "changed", "M1", "M1", "1.5", "1.8", "Active", "Active")
    ]
    assert collect_sorted_rows(listing_report(spark, str(tmp_path))) == [
        (AMPS, "complete", 1, None, False),
        (TIMERS, "incomplete", None, None, False),
    ]
    assert collect_sorted_rows(
        read_output("offers").filter("row_no = 4").select("quantity")
    ) == [("10",), ("7",)]
    assert collect_sorted_rows(read_output("demand")) == [
        ("M1", TODAY, 4, NOON),
        ("M1", TODAY, 5, at(60)),
    ]


def test_interrupted_market_run_resumes_and_failed_page_keeps_existing_offers(
    spark, tmp_path
):
    offers_html = site.offers_page(site.offer_row("5", "M", "B", "X"))
    chart_html = site.chart_page(
        site.chart_record(days_ago(100), 31), site.chart_record(TODAY, 62)
    )
    earlier_ts = datetime(2021, 6, 1)
    tables = make_tables(
        spark,
        tmp_path,
        offers=[
            ("failed", 4, "9", "M", "B", "X", earlier_ts),
            ("known", 4, "8", "M", "B", "X", NOON),
        ],
        snapshots=[
            site.snapshot("offers", "failed", offers_html),
            site.snapshot("offers", "failed", None, seq=2),
            *(
                site.snapshot("offers", part, offers_html)
                for part in ("known", "new", "")
            ),
            site.snapshot("chart", "new", chart_html),
        ],
    )
    with stop_before_publishing("demand"):
        append_market_run(tables, TODAY, str(tmp_path))
    assert collect_sorted_rows(
        append_market_run(tables, TODAY, str(tmp_path), months=3)
    ) == [
        ("failed", 0, 0, 0, 0, earlier_ts, 1, 9, None),
        ("known", 0, 0, 0, 0, NOON, 1, 8, None),
        ("new", 0, 1, 0, 2, NOON, 1, 5, 62),
    ]
    assert read_latest_version(spark, tmp_path / "offers").count() == 2 + 4
    assert collect_sorted_rows(
        read_latest_version(spark, tmp_path / "empty_pages")
    ) == [("offers", "failed", NOON, 2)]


def test_offers_and_charts_are_loaded_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=60)
    original_last_pages = market._last_pages

    def get_last_pages_after_barrier(parsed_df):
        barrier.wait()
        return original_last_pages(parsed_df)

    monkeypatch.setattr(market, "_last_pages", get_last_pages_after_barrier)
    tables = make_tables(
        spark,
        tmp_path,
        offers=[("not captured", 4, "8", "M", "B", "X", NOON)],
        snapshots=[
            site.snapshot(
                "offers", "a", site.offers_page(site.offer_row("5", "M", "B", "X"))
            ),
            site.snapshot("chart", "a", site.chart_page(site.chart_record(TODAY, 62))),
        ],
    )
    result_df = append_market_run(tables, TODAY, str(tmp_path))
    assert collect_sorted_rows(result_df) == [("a", 1, 1, 4, 1, NOON, 1, 5, 62)]
