"""Parse distributor listing pages, each containing one page of a category's product table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.reader import read_html
from partdemand.functions import markup
from partdemand.functions.cells import (
    CATALOG_HEADERS,
    get_cell_by_header,
    header_cell_pairs,
    is_well_formed,
)
from partdemand.functions.common import let
from partdemand.functions.markup import Tag
from partdemand.functions.text import clean_text
from partdemand.functions.urls import SHOP_URL, resolve_url

# Selectors for the elements of a listing page.
PRODUCT_TABLE = (
    Tag("table").equals("class", "MuiTable-root").contains("id", "data-table")
)
LINE_CONTAINER = Tag("span").lacks("class")
PRODUCT_CELL = Tag("td").equals("data-atag", "tr-product")
SUPPLIER_CELL = Tag("td").equals("data-atag", "tr-supplier")
LINK = Tag("a").has("href")
PRODUCT_LINK = LINK.has("data-product-id")
DESCRIPTION = Tag("div").contains("data-testid", "product-description")
DATASHEET = Tag("div").contains("track-data", "asset_type=Datasheet")
PRODUCT_IMAGE = Tag("img").has("src").contains("data-testid", "product-image")
PAGINATION = Tag("div").equals("data-testid", "pagination-container")
NEXT_BUTTON = Tag("button").equals("title", "Next Page")

PRODUCT_LINK_COLUMNS = ("product_url", "specs_url", "image_url")
LINK_COLUMNS = (*PRODUCT_LINK_COLUMNS, "supplier_url")

# Extracts fields from a row, given the page's cleaned headers and the row's cells as markup.
RowReader = Callable[[Column, Column], dict[str, Column]]


def product_table(page: Column, selector: Tag = PRODUCT_TABLE) -> Column:
    """Parse a page's table into a struct of cleaned `headers` and `rows` (arrays of cells)."""
    return let(
        markup.find(page, selector),
        lambda table: F.struct(
            F.transform(
                markup.cells(markup.head_row(table), "th"), _clean_element_text
            ).alias("headers"),
            F.transform(markup.body_rows(table), lambda row: markup.cells(row)).alias(
                "rows"
            ),
        ),
    )


def has_next_page(page: Column) -> Column:
    bars = markup.descendants(page, PAGINATION)
    return F.exists(
        bars, lambda bar: F.array_size(markup.children(bar, NEXT_BUTTON)) > 0
    )


def cell_lines(cell: Column) -> Column:
    """Return the cleaned lines of a multi-line cell, or an empty array for any other cell."""
    containers = markup.children(cell, LINE_CONTAINER)
    lines = markup.flat_map(
        containers, lambda container: markup.children(container, Tag("div"))
    )
    return F.transform(lines, _clean_element_text)


def cell_text(cell: Column) -> Column:
    """Return a cell's lines joined by newlines, falling back to its full text."""
    return let(
        cell_lines(cell),
        lambda lines: F.when(
            F.array_size(lines) > 0, F.array_join(lines, "\n")
        ).otherwise(_clean_element_text(cell)),
    )


def product_identity(cells: Column) -> Column:
    """Return a struct of product id, model and description, or null without a product cell.

    Missing fields are empty strings.
    """

    def extract_identity(cell: Column, link: Column) -> Column:
        fields = {
            "product_id": markup.attribute(link, "data-product-id"),
            "product_model": _clean_element_text(link),
            "product_name": _clean_element_text(markup.find(cell, DESCRIPTION)),
        }
        return _struct(
            {name: F.coalesce(value, F.lit("")) for name, value in fields.items()}
        )

    return _from_last_cell(
        cells,
        PRODUCT_CELL,
        lambda cell: let(
            markup.find(cell, PRODUCT_LINK), lambda link: extract_identity(cell, link)
        ),
    )


def product_links(cells: Column, base_url: str) -> Column:
    """Return the product, datasheet and image URLs, or null without a product cell.

    Missing URLs are empty strings.
    """

    def extract_urls(cell: Column) -> Column:
        datasheets = markup.descendants(cell, DATASHEET)
        datasheet_links = markup.flat_map(
            datasheets, lambda div: markup.children(div, LINK)
        )
        raw_urls = F.array(
            markup.attribute(markup.find(cell, PRODUCT_LINK), "href"),
            markup.attribute(F.get(datasheet_links, 0), "href"),
            markup.attribute(markup.find(cell, PRODUCT_IMAGE), "src"),
        )
        return F.transform(raw_urls, lambda url: _absolute_url(url, base_url))

    return _from_last_cell(cells, PRODUCT_CELL, extract_urls)


def supplier_link(cells: Column, base_url: str) -> Column:
    """Return the supplier URL: empty if the link is missing, null without a supplier cell."""

    def extract_url(cell: Column) -> Column:
        raw_url = markup.attribute(F.get(markup.children(cell, LINK), 0), "href")
        return let(raw_url, lambda href: _absolute_url(href, base_url))

    return _from_last_cell(cells, SUPPLIER_CELL, extract_url)


def well_formed_rows(
    page: Column, read_row: RowReader, selector: Tag = PRODUCT_TABLE
) -> Column:
    """Parse a page's rows with `read_row`, numbering them before dropping malformed rows."""

    def parse_table(table: Column) -> Column:
        headers = table["headers"]

        def parse_numbered_row(cells: Column, index: Column) -> Column:
            fields = {"row_no": index + 1, **read_row(headers, cells)}
            return F.when(is_well_formed(headers, cells), _struct(fields))

        return F.array_compact(F.transform(table["rows"], parse_numbered_row))

    return let(product_table(page, selector), parse_table)


def read_pages(
    listing_pages: DataFrame, read_row: RowReader, selector: Tag = PRODUCT_TABLE
) -> DataFrame:
    """Return one row per page, with `has_next`, its well-formed `rows` and `ends_inside`.

    There is no shuffle or deduplication, so this also supports streaming DataFrames.
    """
    page = F.col("document")
    return read_html(
        listing_pages.selectExpr(
            "page_key AS listing_url", "seq", "captured_at", "url", "html"
        ),
        has_next=has_next_page(page),
        rows=well_formed_rows(page, read_row, selector),
        ends_inside=F.col("ends_inside"),
    )


def read_rows(
    listing_pages: DataFrame, read_row: RowReader, selector: Tag = PRODUCT_TABLE
) -> DataFrame:
    """Deduplicate pages and return one row per well-formed table row."""
    return (
        read_pages(listing_pages, read_row, selector)
        .dropDuplicates(["listing_url", "seq"])
        .select("listing_url", "seq", "has_next", F.inline("rows"))
    )


def catalog_fields(headers: Column, cells: Column) -> dict[str, Column]:
    """Extract catalog fields. This `RowReader` skips cells that the catalog does not store."""
    catalog_cells = F.array(
        *(
            get_cell_by_header(header, headers, cells)
            for header in CATALOG_HEADERS.values()
        )
    )
    values = let(
        F.transform(catalog_cells, cell_text),
        lambda texts: _struct(
            {name: F.get(texts, i) for i, name in enumerate(CATALOG_HEADERS)}
        ),
    )
    return {"product": product_identity(cells), "values": values}


def product_fields(headers: Column, cells: Column) -> dict[str, Column]:
    """Extract only the product id. This `RowReader` is used to track crawl progress."""
    return {
        "product": product_identity(cells).dropFields("product_model", "product_name")
    }


def extract_listing_cells(
    listing_pages: DataFrame, table: Tag = PRODUCT_TABLE
) -> DataFrame:
    """Return one row per cell of each well-formed row, with its header."""
    rows = read_rows(listing_pages, lambda *row: {"pairs": _text_pairs(*row)}, table)
    return rows.selectExpr(
        "listing_url", "seq", "row_no", "inline(pairs) AS (header, cell_text)"
    )


def extract_multiline_cells(listing_pages: DataFrame) -> DataFrame:
    """Return one row per line of each multi-line cell, such as a product's packaging options."""

    def extract_lines(headers: Column, cells: Column) -> dict[str, Column]:
        return {"pairs": header_cell_pairs(headers, F.transform(cells, cell_lines))}

    key_columns = ("listing_url", "seq", "row_no")
    return (
        read_rows(listing_pages, extract_lines)
        .selectExpr(*key_columns, "inline(pairs)")
        .selectExpr(*key_columns, "header", "posexplode(cell) AS (position, line)")
        .selectExpr(*key_columns, "header", "position + 1 AS line_no", "line")
    )


def extract_product_fields(
    listing_pages: DataFrame, base_url: str = SHOP_URL, with_attributes: bool = False
) -> DataFrame:
    """Extract the product identity and links from each well-formed row.

    `with_attributes` adds `attrs`, a map from each of the page's headers to the cell's text.
    """

    def extract_fields(headers: Column, cells: Column) -> dict[str, Column]:
        fields = {
            "product": product_identity(cells),
            "links": product_links(cells, base_url),
            "supplier_url": supplier_link(cells, base_url),
        }
        if with_attributes:
            fields["attrs"] = F.map_from_entries(_text_pairs(headers, cells))
        return fields

    return read_rows(listing_pages, extract_fields).selectExpr(
        "listing_url",
        "seq",
        "row_no",
        "has_next",
        "product.*",
        *(f"links[{i}] AS {name}" for i, name in enumerate(PRODUCT_LINK_COLUMNS)),
        "supplier_url",
        *(["attrs"] if with_attributes else []),
    )


def extract_supplier_links(
    listing_pages: DataFrame, base_url: str = SHOP_URL
) -> DataFrame:
    """Extract the supplier URL from each well-formed row that has a supplier cell."""
    rows = read_rows(
        listing_pages, lambda _, row: {"supplier_url": supplier_link(row, base_url)}
    )
    return rows.drop("has_next").dropna(subset="supplier_url")


def _clean_element_text(element: Column) -> Column:
    return clean_text(markup.text(element))


def _text_pairs(headers: Column, cells: Column) -> Column:
    return header_cell_pairs(headers, F.transform(cells, cell_text))


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _absolute_url(url: Column, base_url: str) -> Column:
    return F.coalesce(resolve_url(url, base_url), F.lit(""))


def _from_last_cell(
    cells: Column, selector: Tag, read_cell: Callable[[Column], Column]
) -> Column:
    matching_cells = F.filter(cells, lambda cell: markup.matches(cell, selector))
    return F.try_element_at(F.transform(matching_cells, read_cell), F.lit(-1))
