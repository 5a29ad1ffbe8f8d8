"""Tests for batch job outputs and idempotency."""

import pytest

from partdemand.jobs import catalog, categories, full_run, ingest, inventory, registry
from tests import sample_pages as site
from tests.hostile_tables import generate_adversarial_tables
from tests.support import (
    NOON,
    TODAY,
    assert_same_rows,
    at,
    make_df,
    read_latest_version,
    make_tables,
    collect_sorted_rows,
    stop_before_publishing,
)


def names(spark, *values):
    return make_df(spark, "manufacturers", [(value,) for value in values])


def test_adding_and_deleting_manufacturers(spark, tmp_path):
    tables = make_tables(
        spark,
        tmp_path,
        manufacturers=[("A",), ("A",), (None,)],
        categories=[("A", "Amps")],
    )
    output = str(tmp_path)
    additions_df = names(spark, "A", "B", "B", "")
    assert collect_sorted_rows(
        registry.add_manufacturers(tables, additions_df, output)
    ) == [("A", False), ("B", True)]
    assert collect_sorted_rows(
        registry.add_manufacturers(tables, additions_df, output)
    ) == [("A", False), ("B", False)]

    deletions_df = names(spark, "A", "b")
    first_run_df = registry.delete_manufacturers(tables, deletions_df, output)
    assert collect_sorted_rows(first_run_df) == [("A", True, 1), ("B", False, 0)]
    assert collect_sorted_rows(
        registry.delete_manufacturers(tables, deletions_df, output)
    ) == [("B", False, 0)]


def test_edit_log_replay_is_idempotent(spark, tmp_path):
    edits = [
        (3, "add", "B", at(0)),
        (2, "delete", "B", at(0)),
        (1, "delete", "A", at(9)),
    ]
    edits += [(4, "rename", "A", at(0))]
    tables = make_tables(
        spark, tmp_path, manufacturers=[("A",)], manufacturer_edits=edits
    )
    for _ in range(2):
        registry.apply_manufacturer_edits(tables, str(tmp_path))
        assert collect_sorted_rows(
            read_latest_version(spark, tmp_path / "manufacturers")
        ) == [("B",)]
    assert (
        collect_sorted_rows(read_latest_version(spark, tmp_path / "invalid_edits"))
        == edits[-1:]
    )


def test_ingest_is_idempotent_and_reads_prune_partitions_by_kind(spark, tmp_path):
    pages = [
        ("chart", "a", "x"),
        ("search", "a", "y"),
        ("login", "", None),
        ("chart", "b", ""),
    ]
    tables = make_tables(
        spark, tmp_path, snapshots=[site.snapshot(*page) for page in pages * 2]
    )
    for _ in range(2):
        result_df = ingest.ingest_snapshots(tables, str(tmp_path))
        outcomes = sorted(row.outcome for row in result_df.collect())
        assert outcomes == ["no_html", "stored", "stored", "unknown_kind"]
    for search_file in tmp_path.glob("snapshots/*/*/kind=search/part-*"):
        search_file.write_text("Made unreadable for the test.")
    charts = tables.with_location("snapshots", f"{tmp_path}/snapshots").pages("chart")
    assert collect_sorted_rows(charts) == [("chart", "a", 1, NOON, None, "x")]


def test_category_discovery_is_insert_only_and_refresh_updates(spark, tmp_path):
    page = site.search_page(
        ("Amps", "/new", "(7)"), ("Timers", "/t", "?"), ("Timers", "/u", "(1)")
    )
    tables = make_tables(
        spark,
        tmp_path,
        manufacturers=[("A",)],
        categories=[("A", "Amps", "/old", 5), ("B", "Timers", "/b", 1)],
        snapshots=[site.snapshot("search", "A", page)],
    )
    output = str(tmp_path)
    new_category = ("A", "Timers", "https://shop.example/t", None)
    assert collect_sorted_rows(categories.discover_categories(tables, output)) == [
        new_category
    ]
    assert (
        collect_sorted_rows(categories.discover_categories(tables, output, "A")) == []
    )
    stored_df = categories.category_store(tables, output).read()
    assert_same_rows(stored_df, [*tables.read("categories").collect(), new_category])

    def refresh():
        return [
            row[-1]
            for row in collect_sorted_rows(
                categories.refresh_categories(tables, output)
            )
        ]

    assert refresh() == ["updated", "unchanged", "unseen"]
    assert refresh() == ["unchanged", "unchanged", "unseen"]


def test_stores_only_complete_listings_and_reports_the_rest(spark, tmp_path):
    without_product_cell = site.listing_page("<tr>" + "<td></td>" * 4 + "</tr>")
    pages = [
        site.listing("whole", 1, "12", True),
        site.listing("whole", 4095, "21", False),
        site.listing("whole", 4096, "", False),
        site.listing("whole", 9000, "12", False),
        site.listing("whole", 9001, "23", True),
        site.listing("whole", 50_000, "12", False),
        site.listing("whole", 50_001, "9", False),
        site.listing("cut", 1, "1", True),
        site.listing("broken", 1, "1", False),
        site.snapshot("listing", "broken", without_product_cell, seq=2),
        site.snapshot("listing", "failed", None),
        site.listing("unwanted", 1, "1", False),
    ]
    category_rows = [
        ("A", url, url)
        for url in ("whole", "whole", "cut", "broken", "failed", "missing")
    ]
    tables = make_tables(spark, tmp_path, categories=category_rows, snapshots=pages * 2)

    stored_df = catalog.build_catalog(tables, str(tmp_path)).select(
        "product_id", "price"
    )
    assert collect_sorted_rows(stored_df) == [("1", 50_000), ("2", 50_000), ("3", 9001)]
    assert collect_sorted_rows(catalog.build_catalog(tables, str(tmp_path))) == []
    assert collect_sorted_rows(catalog.listing_report(spark, str(tmp_path))) == [
        ("broken", "broken", None, None, False),
        ("cut", "incomplete", None, None, False),
        ("failed", "incomplete", None, None, False),
        ("missing", "not_captured", None, None, None),
        ("whole", "complete", 50_000, None, False),
    ]


def test_edge_case_markup_on_first_page_does_not_drop_products(spark, tmp_path):
    cells = [
        "<svg><title/></svg>",
        "<script>x</script/>",
        "<svg><style/></svg>",
        "<template><template></template></table></template>",
        "<b><div></b></div>",
    ]
    pages = []
    for cell in cells:
        rows = site.product_row("1", f"{cell}1.25"), site.product_row("2")
        pages.append(
            site.snapshot("listing", cell, site.listing_page(*rows, has_next=True))
        )
        pages += [site.listing(cell, 2, "34", True), site.listing(cell, 3, "56", False)]
    category_rows = [("A", "Amps", cell) for cell in cells]
    tables = make_tables(spark, tmp_path, categories=category_rows, snapshots=pages)
    stored_df = catalog.build_catalog(tables, str(tmp_path))[
        "listing_url", "product_id", "price"
    ]
    prices = list(zip("123456", [1.25, 1.5, 2.0, 2.0, 3.0, 3.0]))
    assert_same_rows(
        stored_df, [(cell, *product) for cell in cells for product in prices]
    )


@pytest.mark.parametrize(
    ("strict", "verdict", "products"),
    [(False, ("complete", 1), 3), (True, ("cut_off", None), 2)],
)
def test_truncated_listing_is_reported_and_rejected_in_strict_mode(
    spark, tmp_path, strict, verdict, products
):
    first_page = site.listing_page(site.product_row("1"), has_next=True)
    pages = [
        site.snapshot("listing", "cut", first_page.partition("</tbody>")[0]),
        site.snapshot("listing", "harmless", f"{first_page}<script>"),
        *(site.listing(url, 2, "2", False) for url in ("cut", "harmless")),
    ]
    category_rows = [("A", url, url) for url in ("cut", "harmless")]
    tables = make_tables(spark, tmp_path, categories=category_rows, snapshots=pages)
    assert (
        catalog.build_catalog(tables, str(tmp_path), strict=strict).count() == products
    )
    assert collect_sorted_rows(catalog.listing_report(spark, str(tmp_path))) == [
        ("cut", *verdict, "table", True),
        ("harmless", "complete", 2, "script", False),
    ]


def test_deeply_nested_cell_drops_no_rows_and_report_is_committed_after_rows(
    spark, tmp_path
):
    nested_row = site.product_row(
        "3", "<table><tr><td>" * 11 + "1" + "</td></tr></table>" * 11
    )
    middle_page = site.listing_page(nested_row, site.product_row("4"), has_next=True)
    pages = [site.listing("u", 1, "12", True), site.listing("u", 3, "56", False)]
    pages.append(site.snapshot("listing", "u", middle_page, seq=2))
    tables = make_tables(
        spark, tmp_path, categories=[("A", "Amps", "u")], snapshots=pages
    )
    output = str(tmp_path)
    with stop_before_publishing("listing_status"):
        catalog.build_catalog(tables, output)
    assert collect_sorted_rows(catalog.listing_report(spark, output)) == []
    assert collect_sorted_rows(catalog.build_catalog(tables, output)) == []
    assert collect_sorted_rows(
        catalog.listing_report(spark, output).select("status")
    ) == [("complete",)]
    assert collect_sorted_rows(
        catalog.catalog_store(spark, output).read().select("product_id")
    ) == collect_sorted_rows("123456")


@pytest.mark.parametrize(
    ("merge", "table", "time"),
    [
        (catalog.upsert_catalog, "catalog_rows", "loaded_at"),
        (ingest.merge_demand_history, "demand", "captured_at"),
    ],
)
def test_merges_are_order_independent_and_idempotent(
    spark, tmp_path, merge, table, time
):
    df = make_df(spark, table, generate_adversarial_tables(seed=2)[table])
    is_latest = f"{time} = TIMESTAMP_NTZ '{max(row[time] for row in df.collect())}'"
    for batch in (
        df.filter(is_latest),
        df.filter(f"NOT {is_latest}"),
        df.filter(f"NOT {is_latest}"),
    ):
        merged_df = merge(batch, f"{tmp_path}/in-pieces")
    assert_same_rows(merged_df, merge(df, f"{tmp_path}/at-once"))


def test_rate_inventory_appends_only_new_parts(spark, tmp_path):
    offers = [
        (part, row_no, "5", "", "B", "X", NOON) for part in "ab" for row_no in (4, 5)
    ]
    tables = make_tables(spark, tmp_path, offers=offers, demand=[("a", TODAY, 3, NOON)])
    for parts in ("a", "ab", "ab"):
        parts_df = make_df(spark, "part_id string", parts)
        inventory.rate_inventory(tables, parts_df, TODAY, str(tmp_path))
    stored_df = (
        inventory.inventory_csv(spark, str(tmp_path)).read().select("part_id", "rating")
    )
    assert collect_sorted_rows(stored_df) == [
        ("a", 3),
        ("a", 3),
        ("b", None),
        ("b", None),
    ]
    assert collect_sorted_rows(read_latest_version(spark, tmp_path / "hot_parts")) == [
        ("a", 3, 2)
    ]


@pytest.mark.parametrize("stopped_at", ["catalog", "inventory", "hottest_parts"])
def test_interrupted_full_run_completes_on_retry(spark, tmp_path, stopped_at):
    tables = make_tables(spark, tmp_path, **site.small_capture_run())
    output = str(tmp_path)
    with stop_before_publishing(stopped_at):
        full_run.find_hottest_parts(tables, TODAY, output)
    assert collect_sorted_rows(full_run.find_hottest_parts(tables, TODAY, output)) == [
        ("M1", 1, 4, 1, 1)
    ]
    assert categories.category_store(tables, output).read().count() == 1
    assert catalog.catalog_store(spark, output).read().count() == 2
    assert inventory.inventory_csv(spark, output).read().count() == 2
