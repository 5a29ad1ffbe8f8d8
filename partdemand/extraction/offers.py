"""Parse marketplace result pages, which list the brokers that stock a part."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.pages import page_records
from partdemand.extraction.reader import read_html
from partdemand.functions import markup
from partdemand.functions.markup import Tag
from partdemand.functions.text import collapse_whitespace

# Selector for the result table, and the 1-based cell position of each field.
RESULT_TABLE = Tag("table").equals("id", "searchResults")
QUANTITY_CELL = 4
MFG_CELL = 5
COUNTRY_CELL = 8
COMPANY_CELL = 10


def offer_rows(page: Column, table: Tag = RESULT_TABLE) -> Column:
    """Parse a page's result rows into structs of `quantity`, `mfg`, `company` and `country`.

    A missing element yields null, and an empty element yields an empty string.
    """
    rows = markup.body_rows(markup.find(page, table))
    return F.transform(F.transform(rows, lambda row: markup.cells(row)), _parse_offer)


def _parse_offer(cells: Column) -> Column:
    def get_cell_text(cell_no: int) -> Column:
        div = F.get(markup.children(F.get(cells, cell_no - 1), Tag("div")), 0)
        return collapse_whitespace(markup.text(div))

    divs = markup.outermost(F.get(cells, COUNTRY_CELL - 1), Tag("div"))
    spans = markup.flat_map(divs, lambda div: markup.outermost(div, Tag("span")))
    flag_images = markup.flat_map(
        spans, lambda span: markup.outermost(span, Tag("img"))
    )
    titles = F.transform(
        flag_images, lambda img: F.coalesce(markup.attribute(img, "title"), F.lit(""))
    )
    return F.struct(
        get_cell_text(QUANTITY_CELL).alias("quantity"),
        get_cell_text(MFG_CELL).alias("mfg"),
        get_cell_text(COMPANY_CELL).alias("company"),
        F.get(titles, 0).alias("country"),
    )


def extract_offers(offer_pages: DataFrame, table: Tag = RESULT_TABLE) -> DataFrame:
    """Extract every result row, including header and spacer rows."""
    parsed = read_html(offer_pages, records=offer_rows(F.col("document"), table))
    return page_records(parsed, "part_id", "row_no")
