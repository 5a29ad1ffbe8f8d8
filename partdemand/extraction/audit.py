"""Audit the extraction yield of captured pages and detect truncated captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.charts import chart_points
from partdemand.extraction.listings import (
    has_next_page,
    product_table,
    well_formed_rows,
)
from partdemand.extraction.offers import offer_rows
from partdemand.extraction.pages import KINDS, PAGE_ID
from partdemand.extraction.reader import read_html
from partdemand.extraction.search import raw_links
from partdemand.functions.cells import is_well_formed
from partdemand.functions.common import let
from partdemand.functions.numbers import parse_item_count
from partdemand.functions.text import is_non_empty
from partdemand.operators.offers import FIRST_OFFER_ROW, is_complete


def detect_truncated_pages(pages: DataFrame) -> DataFrame:
    """Report where each distinct non-empty page was truncated (`ends_inside`, null if complete).

    The pagination bar follows a listing's rows, so a page truncated between the two looks like
    the listing's last page. Such pages are flagged with `false_end`.
    """
    page = F.col("document")
    is_truncated_listing = F.expr("kind = 'listing' AND ends_inside IS NOT NULL")
    looks_final = (
        F.array_size(well_formed_rows(page, lambda *_: {})) > 0
    ) & ~has_next_page(page)
    non_empty_pages = pages.filter(F.col("kind").isin(*KINDS) & is_non_empty("html"))
    return read_html(
        non_empty_pages.select(*PAGE_ID, "html"),
        ends_inside=F.col("ends_inside"),
        false_end=F.coalesce(F.when(is_truncated_listing, looks_final), F.lit(False)),
    ).distinct()


def keys_to_recapture(checked_pages: DataFrame) -> DataFrame:
    """Return each kind and key with a truncated page, given the output of `detect_truncated_pages`.

    `last_is_whole` is true if the key's latest capture is complete, e.g. after a successful retry.
    """
    return (
        checked_pages.groupBy("kind", "page_key")
        .agg(
            F.expr("count(ends_inside) AS cut_off_pages"),
            F.expr(
                "min(seq) FILTER (WHERE ends_inside IS NOT NULL) AS first_cut_off_seq"
            ),
            F.expr("bool_or(false_end) AS has_false_end"),
            F.expr("max_by(ends_inside IS NULL, seq) AS last_is_whole"),
        )
        .filter("cut_off_pages > 0")
    )


def audit_page_yield(pages: DataFrame) -> DataFrame:
    """Count total and usable records per page to detect failed captures and layout changes.

    `parse_error` indicates where a page was truncated. Its verdict can still be 'ok'.
    """
    return (
        read_html(
            pages.filter(F.col("kind").isin(*KINDS)),
            flags=F.coalesce(_usable_flags(F.col("document")), F.array()),
            parse_error=F.col("ends_inside"),
        )
        .selectExpr(
            *PAGE_ID,
            "parse_error",
            "bigint(size(flags)) AS records_found",
            "bigint(size(filter(flags, usable -> usable))) AS records_usable",
        )
        .distinct()
        .withColumn(
            "verdict",
            F.when(F.expr("records_found = 0"), "empty")
            .when(F.expr("records_usable = 0"), "rejected")
            .when(F.expr("records_usable < records_found"), "partial")
            .otherwise("ok"),
        )
    )


def _usable_flags(page: Column) -> Column:
    """Return an array of booleans indicating whether each record on the page is usable."""
    link_flags = F.transform(
        raw_links(page), lambda link: F.isnotnull(parse_item_count(link["count_text"]))
    )
    row_flags = let(
        product_table(page),
        lambda table: F.transform(
            table["rows"], lambda row: is_well_formed(table["headers"], row)
        ),
    )
    data_rows = F.filter(offer_rows(page), lambda _, i: i + 1 >= FIRST_OFFER_ROW)
    offer_flags = F.transform(data_rows, lambda offer: is_complete(offer.getField))
    point_flags = F.transform(
        chart_points("html"), lambda point: F.isnotnull(point["search_date"])
    )
    kind = F.col("kind")
    return (
        F.when(kind == "search", link_flags)
        .when(kind == "listing", row_flags)
        .when(kind == "offers", offer_flags)
        .when(kind == "chart", point_flags)
    )
