"""Parse distributor search pages, which list a manufacturer's categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.pages import page_records
from partdemand.extraction.reader import read_html
from partdemand.functions import markup
from partdemand.functions.common import let
from partdemand.functions.markup import Tag
from partdemand.functions.numbers import parse_item_count
from partdemand.functions.text import collapse_whitespace
from partdemand.functions.urls import SHOP_URL, resolve_url, normalize_url_path

# Selector for the cells of the result table.
RESULT_CELL = Tag().equals("class", "MuiTableCell-root MuiTableCell-body jss123")


def raw_links(page: Column, result_cell: Tag = RESULT_CELL) -> Column:
    """Extract a page's raw links as structs of `category`, `href` and `count_text`.

    The markup does not associate counts with links, so they are matched by position.
    """

    def zip_links_with_counts(cells: Column) -> Column:
        leading_cells = F.filter(
            cells, lambda _, i: (i == 0) | (F.get(cells, i - 1) == "")
        )
        links = markup.flat_map(cells, lambda cell: markup.descendants(cell, Tag("a")))
        spans = markup.flat_map(
            leading_cells, lambda cell: markup.outermost(cell, Tag("span"))
        )
        counts = markup.flat_map(
            spans, lambda span: markup.descendants(span, Tag("span"))
        )
        return F.array_compact(F.zip_with(links, counts, _raw_link))

    return let(markup.outermost_by_row(page, result_cell), zip_links_with_counts)


def _raw_link(link: Column, count: Column) -> Column:
    return F.when(
        F.isnotnull(link),
        F.struct(
            collapse_whitespace(markup.text(link)).alias("category"),
            markup.attribute(link, "href").alias("href"),
            collapse_whitespace(markup.text(count)).alias("count_text"),
        ),
    )


def category_links(
    page: Column, base_url: str = SHOP_URL, result_cell: Tag = RESULT_CELL
) -> Column:
    """Parse a page's links into structs of `category`, absolute `url` and `num_of_products`."""
    return F.transform(
        raw_links(page, result_cell),
        lambda link: F.struct(
            link["category"].alias("category"),
            resolve_url(normalize_url_path(link["href"]), base_url).alias("url"),
            parse_item_count(link["count_text"]).alias("num_of_products"),
        ),
    )


def extract_categories(
    search_pages: DataFrame, base_url: str = SHOP_URL, result_cell: Tag = RESULT_CELL
) -> DataFrame:
    """Return one row per category link. Missing or unparseable counts are null."""
    links = category_links(F.col("document"), base_url, result_cell)
    return page_records(
        read_html(search_pages, records=links), "manufacturer", "link_no"
    )


def extract_raw_links(search_pages: DataFrame) -> DataFrame:
    """Return one row per category link, with its raw `href` and `count_text`."""
    links = raw_links(F.col("document"))
    return page_records(
        read_html(search_pages, records=links), "manufacturer", "link_no"
    )
