"""Tests that compare listing and rating reports on a small dataset with hand-calculated results."""

import pytest

from partdemand.plans.directory import discover_queries
from tests.support import NOON, TODAY, assert_same_rows, at, days_ago, make_tables

SECONDS_PER_DAY = 86_400


def listed(url, seq, row_no, has_next, product_id, model, price="1", replacement=""):
    headers = ["Price", "Replacement"]
    cells = [price, replacement]
    return (url, seq, row_no, NOON, has_next, headers, cells, product_id, model)


def make_catalog_row(product_id, model):
    return {
        "listing_url": model or "u",
        "product_id": product_id,
        "product_model": model,
    }


TABLES = {
    # Listing u has a banner row, a duplicate of page 1, and an extra capture after its last page (3).
    # Listing v has no last page, and w has a row without a product cell.
    "listing_rows": [
        listed("u", 1, 1, True, "10", "A", replacement=" B"),
        listed("u", 1, 2, True, "9", "\tB ", replacement="C"),
        (
            "u",
            1,
            3,
            NOON,
            True,
            ["Price", "Replacement"],
            ["On  sale"],
            None,
            None,
            " a\nb  c",
        ),
        listed("u", 2, 1, False, "9", "B", price="7"),
        listed("u", 2, 2, False, "10", "A", price="7"),
        *[listed("u", 3, 1, False, "9", "B", price="$2")] * 2,
        listed("u", 4, 1, False, "8", "D", replacement="E"),
        listed("v", 1, 1, True, "7", "E", replacement="E"),
        listed("w", 1, 1, False, None, None),
    ],
    "catalog_rows": [
        make_catalog_row(*pair) | {"loaded_at": NOON}
        for pair in [
            ("9", "A"),
            ("10", "A"),
            ("10", "B"),
            ("3", "B"),
            ("4", ""),
            ("5", None),
        ]
    ],
    "watchlist": [(request_id, part, NOON) for request_id, part in enumerate("abcd")],
    # Part d is out of stock as of its latest visit, and e is not on the watchlist.
    "offers": [
        *((part, 4, "5", "M", "X", "Peru", NOON) for part in "abce"),
        ("d", 4, "5", "M", "X", "Peru", at(-1)),
        ("d", 1, "Qty", "Mfg", "Company", "Country", NOON),
    ],
    # Part c has ten days with zero searches, so it is dormant despite today's spike.
    "demand": [
        ("a", days_ago(1), 2, at(-SECONDS_PER_DAY)),
        ("a", days_ago(1), 1, at(-SECONDS_PER_DAY)),
        ("a", days_ago(1), 9, at(-1)),
        ("a", days_ago(1), 8, NOON),
        ("b", days_ago(1), 4, at(-SECONDS_PER_DAY)),
        ("b", days_ago(1), 8, NOON),
        ("c", days_ago(5), 3, at(-6 * SECONDS_PER_DAY)),
        *(("c", days_ago(days), 0 if days else 99, NOON) for days in range(11)),
        ("d", TODAY, 50, NOON),
        ("e", days_ago(30), 0, NOON),
    ],
}

EXPECTED = {
    "keep_well_formed_rows": [
        ("u", 1, 1, "10", 2),
        ("u", 1, 2, "9", 2),
        ("u", 2, 1, "9", 2),
        ("u", 2, 2, "10", 2),
        ("u", 3, 1, "9", 2),
        ("u", 4, 1, "8", 2),
        ("v", 1, 1, "7", 2),
        ("w", 1, 1, None, 2),
    ],
    "normalize_listing_text": [
        ("u", 1, 1, "A", None, 1),
        ("u", 1, 2, "B", None, 0),
        ("u", 1, 3, None, "ab c", 1),
        ("u", 2, 1, "B", None, 0),
        ("u", 2, 2, "A", None, 0),
        ("u", 3, 1, "B", None, 0),
        ("u", 4, 1, "D", None, 0),
        ("v", 1, 1, "E", None, 0),
        ("w", 1, 1, None, None, 0),
    ],
    "drop_stale_pages": [
        ("u", 1, 2, "10,9", True),
        ("u", 2, 2, "10,9", False),
        ("u", 3, 1, "9", True),
        ("u", 4, 1, "8", True),
        ("v", 1, 1, "7", True),
    ],
    "keep_complete_listings": [("u", 1, 3), ("u", 3, 3)],
    "latest_product_rows": [
        ("u", "10", None, "A", None, 1.0, "1", None, None),
        ("u", "9", None, "B", None, None, "$2", None, None),
    ],
    "replacement_chains": [
        ("A", "B", "C", 2, False),
        ("B", "C", "C", 1, False),
        ("D", "E", None, None, True),
        ("E", "E", None, None, True),
    ],
    "product_identity_groups": [
        *((product_id, "10", 3, 2) for product_id in ("3", "9", "10")),
        ("4", "4", 1, 0),
        ("5", "5", 1, 0),
    ],
    "dormancy": [
        *((part, 0.0, 0.0, False) for part in "abd"),
        ("c", 10 / 11, 7 / 8, True),
        ("e", 1.0, None, False),
    ],
    "hottest_parts": [("a", 1, 8.0), ("b", 2, 8.0), ("c", 3, 0.0)],
    "demand_for_stocked_parts": [
        *((part, days_ago(1), 8) for part in "ab"),
        *(("c", days_ago(days), 0 if days else 99) for days in range(11)),
        ("e", days_ago(30), 0),
    ],
    "measure_chart_revisions": [
        (-1, 1, 1, 0, 1, 3, 0, None),
        (0, 2, 2, 2, 0, 6, 16, 0.375),
        (1, 1, 1, 0, 1, 9, 8, 1.125),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return make_tables(spark, tmp_path_factory.mktemp("worked"), **TABLES).root


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, side_by_side, name):
    side_by_side(
        lambda name: assert_same_rows(
            discover_queries()[name](spark, folder), EXPECTED[name]
        )
    )
