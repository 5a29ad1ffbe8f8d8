"""Builders for small page snapshots that match the source sites' HTML. All content is synthetic."""

from datetime import date

from tests.support import TODAY, at

CATALOG_HEADERS = ("Mfr Part #", "Price", "Part Status", "Supplier")
RESULT_CELL = '<td class="MuiTableCell-root MuiTableCell-body jss123">'


def snapshot(
    kind: str, page_key: str, html: str | None, seq: int = 1, second: float = 0
) -> dict:
    return {
        "kind": kind,
        "page_key": page_key,
        "seq": seq,
        "captured_at": at(second),
        "html": html,
    }


def search_page(*links: tuple[str, str, str]) -> str:
    """Build a search results page from (name, href, count text) tuples."""
    rows = (
        f'<tr>{RESULT_CELL}<a href="{href}">{name}</a><span><span>{count}</span></span></td></tr>'
        for name, href, count in links
    )
    return f"<table><tbody>{''.join(rows)}</tbody></table>"


def product_row(product_id: str, price: str = "1.5") -> str:
    link = f'<a data-product-id="{product_id}" href="/p/{product_id}">M{product_id}</a>'
    return (
        f'<tr><td data-atag="tr-product">{link}</td><td>{price}</td><td>Active</td>'
        '<td data-atag="tr-supplier"><a href="/s/acme">Acme</a></td></tr>'
    )


def listing_page(*rows: str, has_next: bool = False, headers=CATALOG_HEADERS) -> str:
    header_cells = "".join(f"<th>{header}</th>" for header in headers)
    button = '<button title="Next Page"></button>' if has_next else ""
    return (
        f'<table class="MuiTable-root" id="data-table-0"><thead><tr>{header_cells}</tr></thead>'
        f"<tbody>{''.join(rows)}</tbody></table>"
        f'<div data-testid="pagination-container">{button}</div>'
    )


def listing(
    url: str, seq: int, product_ids: str, has_next: bool, second: float = 0
) -> dict:
    """Build a listing snapshot with one product per character of `product_ids`, priced at `seq`."""
    rows = (product_row(product_id, str(seq)) for product_id in product_ids)
    return snapshot("listing", url, listing_page(*rows, has_next=has_next), seq, second)


def offer_row(quantity: str, mfg: str, company: str, country: str) -> str:
    cells = {
        4: f"<div>{quantity}</div>",
        5: f"<div>{mfg}</div>",
        8: f'<div><span><img title="{country}"></span></div>',
        10: f"<div>{company}</div>",
    }
    return (
        "<tr>"
        + "".join(f"<td>{cells.get(index, '')}</td>" for index in range(1, 11))
        + "</tr>"
    )


def offers_page(*rows: str) -> str:
    header_rows = offer_row("Qty", "Mfg", "Company", "Country") * 3
    return (
        f'<table id="searchResults"><tbody>{header_rows}{"".join(rows)}</tbody></table>'
    )


def chart_record(day: date | str, count: object, label: str = "AB-12/X") -> str:
    if isinstance(day, date):
        day = f"new Date({day.year}, {day.month - 1}, {day.day}, 0, 0, 0, 0)"
    return rf"{{\"Part\":\"{label}\",\"Date\":{day},\"Count\":{count}}}"


def chart_page(*records: str) -> str:
    return (
        '<script>draw({"_dataSource":"['
        + ",".join(records)
        + ']","_layout":1});</script>'
    )


def small_capture_run() -> dict[str, list]:
    """Build inputs with one manufacturer, one category and two stocked parts; M1 is rated 4."""
    offers_html = offers_page(offer_row("5", "Acme", "Broker", "Peru"))
    return {
        "manufacturers": [("Acme",)],
        "snapshots": [
            snapshot("search", "Acme", search_page(("Amps", "/amps", "(2 Items)"))),
            listing("https://shop.example/amps", 1, "12", has_next=False),
            snapshot("offers", "M1", offers_html),
            snapshot("offers", "M2", offers_html),
            snapshot("chart", "M1", chart_page(chart_record(TODAY, 9))),
            snapshot("chart", "M1", chart_page(chart_record(TODAY, 4)), seq=2),
        ],
    }
