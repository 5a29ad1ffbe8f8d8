"""Expressions for listing rows, held as parallel header and cell arrays because schemas vary."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName

# Maps each catalog column to its source header on the site.
CATALOG_HEADERS = {
    "mfr_part": "Mfr Part #",
    "price_text": "Price",
    "part_status": "Part Status",
    "supplier": "Supplier",
}


def is_well_formed(headers: ColumnOrName, cells: ColumnOrName) -> Column:
    """Check whether a row has one cell per header. Banner and spacer rows do not."""
    return (F.array_size(headers) > 0) & (F.array_size(headers) == F.array_size(cells))


def get_cell_by_header(
    header: str, headers: ColumnOrName, cells: ColumnOrName
) -> Column:
    """Return the cell under the last occurrence of `header`, or null if the header is missing."""
    position_from_end = F.array_position(F.reverse(headers), header).cast("int")
    return F.get(cells, F.array_size(cells) - position_from_end)


def header_cell_pairs(headers: ColumnOrName, cells: ColumnOrName) -> Column:
    """Zip headers and cells into structs of `header` and `cell`.

    Null headers are skipped. For duplicate headers, the last occurrence is kept.
    """
    pairs = F.zip_with(
        headers,
        cells,
        lambda header, cell: F.struct(header.alias("header"), cell.alias("cell")),
    )

    def is_last_occurrence(pair: Column, index: Column) -> Column:
        remaining_headers = F.slice(headers, index + 2, F.array_size(headers))
        return F.array_position(remaining_headers, pair["header"]) == 0

    return F.filter(pairs, is_last_occurrence)
