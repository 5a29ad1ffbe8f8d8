"""Tests for publishing the catalog as JSON documents."""

import json
from datetime import date, datetime

from partdemand.jobs.documents import document_store, publish_catalog_documents
from tests.support import make_df, collect_sorted_rows, stop_before_publishing

APRIL = datetime(2021, 4, 30, 23, 59, 59, 999_999)
MAY = datetime(2021, 5, 1)
# This local time does not exist in the test time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 1)
TEXTS = [None, "", " \t\r\n", '"\\', "null", "﻿Ω 😀\x00"]


def load(
    product_id: str,
    loaded_at: datetime,
    price: str | None = "1",
    text: str | None = "x",
):
    return ("u", product_id, text, text, text, price, text, text, loaded_at)


def test_documents_round_trip_as_plain_json(spark, tmp_path):
    prices = {
        " 0.30000000000000004 ": 0.1 + 0.2,
        "1e-7": 1e-7,
        "12": 12.0,
        "1e300": 1e300,
    }
    prices |= {text: text for text in [*TEXTS, "1e999", "NaN", "$0.45"]}
    rows = [
        load(str(n), DST_GAP_TIMESTAMP, price, TEXTS[n % len(TEXTS)])
        for n, price in enumerate(prices)
    ]
    published_df = publish_catalog_documents(
        make_df(spark, "catalog_rows", rows * 2), str(tmp_path)
    )

    def to_price_columns(price):
        return (price, None) if isinstance(price, float) else (None, price)

    expected = [
        (*row[:2], DST_GAP_TIMESTAMP, *[row[2]] * 5, *to_price_columns(prices[row[5]]))
        for row in rows
    ]
    assert collect_sorted_rows(published_df) == collect_sorted_rows(expected)
    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    documents = {
        document["product_id"]: document for document in map(json.loads, lines)
    }
    assert [documents[str(n)]["Price"] for n in range(len(lines))] == list(
        prices.values()
    )
    assert documents["0"] == {
        "listing_url": "u",
        "product_id": "0",
        "loaded_at": "2021-03-14T02:30:00.000001",
        **dict.fromkeys(
            ["Mfr Part #", "Product_Model", "Product_Name", "Part Status", "Supplier"]
        ),
        "Price": 0.1 + 0.2,
    }


def test_uncommitted_month_is_invisible_and_published_month_is_immutable(
    spark, tmp_path
):
    def publish(*timestamps, **options):
        catalog_df = make_df(
            spark, "catalog_rows", [load("1", timestamp) for timestamp in timestamps]
        )
        published_df = publish_catalog_documents(catalog_df, str(tmp_path), **options)
        return sorted(row.loaded_at for row in published_df.collect())

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.json")}

    assert publish(APRIL, MAY, before_month=date(2021, 5, 20)) == [APRIL]
    with stop_before_publishing("catalog_documents"):
        publish(APRIL, MAY)
    mtimes_before = get_file_mtimes()
    assert (
        len(mtimes_before) == 2
        and document_store(spark, str(tmp_path)).read().count() == 1
    )
    assert (
        publish(APRIL, MAY, DST_GAP_TIMESTAMP)
        == publish(APRIL, MAY)
        == [DST_GAP_TIMESTAMP, APRIL, MAY]
    )
    assert (
        mtimes_before.items() <= get_file_mtimes().items()
        and len(get_file_mtimes()) == 4
    )
