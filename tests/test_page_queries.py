"""Compare the HTML queries with brute-force reference implementations on the same pages."""

import json
import re
from collections import Counter
from datetime import timedelta

import pytest

from partdemand.plans import catalog, inventory, market, pages, registry, streams
from partdemand.plans.defaults import AS_OF, MANUFACTURER
from tests import brute_force, standard_tree
from tests.support import NOON, assert_same_rows


@pytest.fixture(scope="module")
def capture(data_dir):
    return brute_force.CaptureOracle(data_dir)


@pytest.fixture(scope="module")
def listing_rows(capture):
    """Return a (row key, parsed page) pair for every well-formed listing row."""
    parsed = [
        (url, seq, brute_force.Listing(html))
        for url, seq, html in capture.each("listing")
    ]
    return [
        ((url, seq, row_no), page) for url, seq, page in parsed for row_no in page.rows
    ]


def iter_numbered_records(capture, kind, parse):
    for key, seq, html in capture.each(kind):
        for record_no, record in enumerate(parse(html), 1):
            if record:
                yield key, seq, record_no, *record


def test_category_links_and_counts(spark, data_dir, capture):
    links = list(iter_numbered_records(capture, "search", brute_force.category_links))
    assert_same_rows(
        pages.extract_categories(spark, data_dir), [(*r[:5], r[6]) for r in links]
    )
    assert_same_rows(
        pages.parse_item_counts(spark, data_dir), [(*r[:4], *r[5:]) for r in links]
    )


def test_offer_rows(spark, data_dir, capture):
    expected = iter_numbered_records(capture, "offers", brute_force.offer_rows)
    assert_same_rows(pages.extract_offers(spark, data_dir), expected)


def test_chart_points_dates_and_labels(spark, data_dir, capture):
    points = list(iter_numbered_records(capture, "chart", brute_force.chart_records))
    assert_same_rows(pages.extract_demand(spark, data_dir), points)

    raw_records = list(
        iter_numbered_records(capture, "chart", brute_force.written_records)
    )
    dates = Counter(record[4] for record in raw_records if record[4])
    expected = [
        (",".join(day), count, brute_force.parse_chart_date(day))
        for day, count in dates.items()
    ]
    assert_same_rows(pages.parse_chart_dates(spark, data_dir), expected)

    labels = {
        (part, seq, label, label == re.sub("[^A-Za-z0-9,]", "", part))
        for part, seq, _, label, *_ in raw_records
    }
    assert_same_rows(pages.clean_chart_tokens(spark, data_dir), labels)


def test_listing_cells(spark, data_dir, listing_rows):
    expected = [
        (*key, *cell)
        for key, page in listing_rows
        for cell in page.texts(key[2]).items()
    ]
    assert_same_rows(pages.extract_listing_cells(spark, data_dir), expected)


def test_multiline_cells(spark, data_dir, listing_rows):
    expected = [
        (*key, header, *line)
        for key, page in listing_rows
        for header, cell in dict(zip(page.headers, page.rows[key[2]])).items()
        for line in enumerate(page.lines(cell), 1)
    ]
    assert_same_rows(pages.extract_multiline_cells(spark, data_dir), expected)


def test_product_fields_and_supplier_links(spark, data_dir, listing_rows):
    expected = [
        (*key, page.has_next, *page.fields(key[2])) for key, page in listing_rows
    ]
    assert_same_rows(pages.extract_product_fields(spark, data_dir), expected)

    suppliers = [(*row[:3], row[-1]) for row in expected if row[-1] is not None]
    assert_same_rows(pages.extract_supplier_links(spark, data_dir), suppliers)


def test_listing_rows_include_all_cells(spark, data_dir, listing_rows):
    rows = pages.extract_listing_rows(spark, data_dir).collect()
    assert {row[:3]: json.loads(row.attrs) for row in rows} == {
        key: page.texts(key[2]) for key, page in listing_rows
    }


def test_page_yield(spark, data_dir, capture):
    def validate_listing_rows(html):
        page = brute_force.Listing(html)
        return [row_no in page.rows for row_no in range(1, len(page.body) + 1)]

    validators = {
        "search": lambda html: [
            link[3] is not None for link in brute_force.category_links(html)
        ],
        "listing": validate_listing_rows,
        "offers": lambda html: [
            brute_force.is_valid_offer(*r) for r in brute_force.offer_rows(html)
        ][3:],
        "chart": lambda html: [
            bool(record) for record in brute_force.chart_records(html)
        ],
    }
    statuses = {
        (): "empty",
        (False,): "rejected",
        (False, True): "partial",
        (True,): "ok",
    }
    expected = []
    for kind, validate in validators.items():
        for key, seq, html in capture.each(kind):
            valid_flags = validate(html)
            status = statuses[tuple(sorted(set(valid_flags)))]
            expected.append(
                (kind, key, seq, len(valid_flags), sum(valid_flags), status)
            )
    assert_same_rows(pages.audit_page_yield(spark, data_dir), expected)


def test_category_discovery(spark, data_dir, capture):
    for query, manufacturers in [
        (registry.discover_categories, capture.values("manufacturers", "manufacturer")),
        (registry.discover_manufacturer_categories, {MANUFACTURER}),
        (registry.new_categories, set(capture.pages["search"])),
    ]:
        assert_same_rows(query(spark, data_dir), capture.new_categories(manufacturers))


def test_category_refresh(spark, data_dir, capture):
    def dedup_sort_key(row):
        product_count = row["num_of_products"]
        url = row["url"]
        return product_count is None, -(product_count or 0), url is None, url or ""

    merged = {}
    for row in sorted(capture.table("categories"), key=dedup_sort_key):
        key = row["manufacturer"], row["category"]
        if None not in key:
            merged.setdefault(key, (row["url"], row["num_of_products"], "unseen"))
    for key, incoming in capture.seen_categories(set(capture.pages["search"])).items():
        if key not in merged:
            merged[key] = (*incoming, "inserted")
            continue
        values = tuple(
            old if new is None else new for old, new in zip(merged[key], incoming)
        )
        merged[key] = (*values, "unchanged" if values == merged[key][:2] else "updated")
    expected = [(*key, *values) for key, values in merged.items()]
    assert_same_rows(registry.refresh_categories(spark, data_dir), expected)


def test_catalog_of_all_categories(spark, data_dir, capture):
    expected = capture.catalog(capture.values("categories", "url"))
    assert_same_rows(catalog.build_catalog(spark, data_dir), expected)


def test_catalog_of_one_manufacturer(spark, data_dir, capture):
    categories = [
        row
        for row in capture.table("categories")
        if row["manufacturer"] == MANUFACTURER
    ]
    expected = capture.catalog({row["url"] for row in categories})
    assert_same_rows(catalog.build_manufacturer_catalog(spark, data_dir), expected)


def test_resumed_catalog(spark, data_dir, capture):
    urls = capture.values("categories", "url")
    first_run = capture.catalog(urls, before=NOON)
    second_run = capture.catalog(urls - {row[0] for row in first_run})
    expected = []
    for run_no, rows in enumerate([first_run, second_run], 1):
        priced_counts = Counter(row[0] for row in rows if row[5] is not None)
        row_counts = Counter(row[0] for row in rows)
        expected += [
            (url, run_no, count, priced_counts[url])
            for url, count in row_counts.items()
        ]
    assert_same_rows(catalog.resume_catalog_build(spark, data_dir), expected)


def test_inventory_from_pages_and_union_with_tables(spark, data_dir, capture):
    from_pages = list(capture.inventory(capture.values("watchlist", "part_id"), AS_OF))
    assert_same_rows(inventory.rate_inventory_from_pages(spark, data_dir), from_pages)

    from_tables = inventory.rate_inventory(spark, data_dir).collect()
    expected = [("pages", *row) for row in from_pages] + [
        ("tables", *row) for row in from_tables
    ]
    assert_same_rows(inventory.union_inventory(spark, data_dir), expected)


def test_end_to_end_pipeline(spark, data_dir, capture):
    discovered = capture.new_categories(capture.values("manufacturers", "manufacturer"))
    products = capture.catalog(
        capture.values("categories", "url") | {row[2] for row in discovered}
    )
    offers = capture.inventory({row[3] for row in products} - {""}, AS_OF)
    offer_counts = Counter((row[5], row[4]) for row in offers if row[4] is not None)
    top_parts = sorted(offer_counts, key=lambda part: (-round(part[1], 6), part[0]))[
        :20
    ]

    def get_min_price(model):
        prices = [row[5] for row in products if row[3] == model and row[5] is not None]
        return min(prices, default=None)

    expected = [
        (part, rank, rating, offer_counts[part, rating], get_min_price(part))
        for rank, (part, rating) in enumerate(top_parts, 1)
    ]
    assert_same_rows(inventory.hottest_parts_from_pages(spark, data_dir), expected)


def test_catalog_run_appends_to_previous_loads(spark, data_dir, capture):
    discovered = capture.new_categories(capture.values("manufacturers", "manufacturer"))
    products = capture.catalog(
        capture.values("categories", "url") | {row[2] for row in discovered}
    )
    existing = {tuple(row.values()) for row in capture.table("catalog_rows")}
    appended = [
        (*row[:5], *row[6:], capture.ended_at[row[0]], True) for row in products
    ]
    assert_same_rows(
        catalog.append_catalog_run(spark, data_dir),
        appended + [(*row, False) for row in existing],
    )


def test_market_run_appends_rows_from_new_captures(spark, data_dir, capture):
    added = {}
    for source_index, (kind, table, parse) in enumerate(
        [
            ("offers", "offers", brute_force.offer_rows),
            ("chart", "demand", brute_force.chart_records),
        ]
    ):
        stored_keys = {
            (row["part_id"], row["captured_at"]) for row in capture.table(table)
        }
        for part, captures in capture.pages[kind].items():
            counts = added.setdefault(part, [0] * 4)
            for captured_at, html in {
                page["captured_at"]: page["html"] for page in captures.values()
            }.items():
                row_count = (
                    0
                    if (part, captured_at) in stored_keys
                    else sum(map(bool, parse(html)))
                )
                counts[source_index] += row_count > 0
                counts[source_index + 2] += row_count
    actual = market.append_market_run(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in actual], [(part, *added[part]) for part in added if part]
    )


def test_streamed_catalog(spark, data_dir, capture):
    urls = capture.values("categories", "url")
    expected = capture.catalog(urls, patience=timedelta(seconds=120))
    assert_same_rows(streams.stream_catalog(spark, data_dir), expected)


def test_streamed_categories(spark, data_dir, capture):
    actual = streams.stream_new_categories(spark, data_dir).collect()
    expected = capture.new_categories(capture.values("manufacturers", "manufacturer"))
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])

    links = iter_numbered_records(capture, "search", brute_force.category_links)
    assert set(map(tuple, actual)) <= {
        (link[0], link[3], link[4], link[6]) for link in links
    }


def test_listing_timeouts(spark, data_dir, capture):
    urls = capture.values("categories", "url")
    timeout = timedelta(seconds=120)
    expected = list(capture.timeouts(urls, timeout))
    assert_same_rows(streams.stream_listing_timeouts(spark, data_dir), expected)
    stored_urls = {row[0] for row in capture.catalog(urls, patience=timeout)}
    assert expected and not stored_urls & {row[0] for row in expected}


def test_truncated_pages(spark, data_dir, capture):
    expected = []
    for kind in ("search", "listing", "offers", "chart"):
        for key, seq, html in (page for page in capture.each(kind) if page[2]):
            ends_inside = standard_tree.ends_inside(html)
            page = brute_force.Listing(
                html if ends_inside and kind == "listing" else None
            )
            expected.append(
                (kind, key, seq, ends_inside, bool(page.rows) and not page.has_next)
            )
    assert_same_rows(pages.detect_cut_off_pages(spark, data_dir), expected)
