"""Plain Python reference implementations of the HTML page jobs, used to verify the Spark jobs."""

import re
from collections import defaultdict
from datetime import date, timedelta
from urllib.parse import urljoin
from xml.etree.ElementTree import Element

import pandas as pd
import pyarrow.parquet as pq

from tests.standard_tree import parse

BASE_URL = "https://shop.example/"


def extract_clean_text(element: Element) -> str:
    text = re.sub("[\t\r\n]", "", "".join(element.itertext()))
    return " ".join(word for word in text.split(" ") if word)


def shown(element: Element | None) -> str | None:
    if element is None:
        return None
    return " ".join(re.findall("[^ \t\r\n]+", "".join(element.itertext())))


def price(text: str | None) -> float | None:
    try:
        return float(text) if re.fullmatch(r"[\s\d.eE+-]+", text or "") else None
    except ValueError:
        return None


def category_links(html):
    """Yield (category, URL, count text, count) for each category link."""
    cell_xpath = "*[@class='MuiTableCell-root MuiTableCell-body jss123']"
    page = parse(html)
    first_cells = (row.find(cell_xpath) for row in page.iter("tr"))
    counts = [
        shown(span)
        for cell in first_cells
        if cell is not None
        for span in dict.fromkeys(cell.findall(".//span//span"))
    ]
    for index, link in enumerate(page.findall(f".//{cell_xpath}//a")):
        text = counts[index] if index < len(counts) else None
        digits = re.sub("[()]", "", text or "").split(" ")[0].replace(",", "")
        url = urljoin(BASE_URL, link.get("href")) if "href" in link.attrib else None
        yield shown(link), url, text, int(digits) if digits.isdigit() else None


def offer_rows(html):
    """Yield (quantity, manufacturer, company, country) for each offer row."""
    for row in parse(html).findall(".//table[@id='searchResults']/tbody/tr"):
        flag = row.find("td[8]/div/span/img")
        texts = (shown(row.find(f"td[{column}]/div")) for column in (4, 5, 10))
        yield *texts, None if flag is None else flag.get("title", "")


def is_valid_offer(quantity, mfg, company, country) -> bool:
    return bool(quantity and company and country) and mfg is not None


def written_records(html):
    """Yield (cleaned label, date components, count text) for each raw chart record."""
    payload, terminator, _ = (
        (html or "").partition('"_dataSource":"[')[2].partition(',"_layout"')
    )
    for record in re.findall(r"{(.*?)}", payload if terminator else ""):
        label, date_text, count = re.split(r',?\\"\w+\\":', record)[1:]
        yield re.sub("[^A-Za-z0-9,]", "", label), tuple(
            re.findall(r"\d+", date_text)[:3]
        ), count


def parse_chart_date(date_parts) -> date | None:
    try:
        year, month, day = map(int, date_parts)
        return date(year, month + 1, day)
    except ValueError:
        return None


def chart_records(html):
    """Yield (label, date, count) for each chart record, or None if the record is invalid."""
    for label, date_parts, count in written_records(html):
        is_valid = parse_chart_date(date_parts) and re.fullmatch(r"-?\d+", count)
        yield (label, parse_chart_date(date_parts), int(count)) if is_valid else None


class Listing:
    """A parsed listing page. `rows` maps well-formed row numbers to cells in header order."""

    def __init__(self, html):
        page = parse(html)
        tables = page.findall(".//table[@class='MuiTable-root']")
        table = next(
            (el for el in tables if "data-table" in el.get("id", "")), Element("table")
        )
        self.headers = [
            extract_clean_text(cell) for cell in table.findall("thead/tr[1]/th")
        ]
        self.body = [row.findall("td") for row in table.findall("tbody/tr")]
        self.rows = {
            row_no: cells
            for row_no, cells in enumerate(self.body, 1)
            if self.headers and len(cells) == len(self.headers)
        }
        button_xpath = (
            ".//div[@data-testid='pagination-container']/button[@title='Next Page']"
        )
        self.has_next = page.find(button_xpath) is not None

    @staticmethod
    def lines(cell):
        spans = (span for span in cell.findall("span") if "class" not in span.attrib)
        return [
            extract_clean_text(line) for span in spans for line in span.findall("div")
        ]

    def texts(self, row_no):
        return {
            header: "\n".join(self.lines(cell) or [extract_clean_text(cell)])
            for header, cell in zip(self.headers, self.rows[row_no])
        }

    def fields(self, row_no):
        """Return the product ID, model, name, and product, datasheet, image and supplier URLs."""
        cells_by_tag = {cell.get("data-atag"): cell for cell in self.rows[row_no]}

        def first_url(elements, attribute="href"):
            return urljoin(BASE_URL, elements[0].get(attribute)) if elements else ""

        def find_by_attribute(path, attribute, substring):
            return [
                el for el in product.findall(path) if substring in el.get(attribute, "")
            ]

        product = cells_by_tag.get("tr-product")
        supplier = cells_by_tag.get("tr-supplier")
        supplier_url = (
            None if supplier is None else first_url(supplier.findall("a[@href]"))
        )
        if product is None:
            return *[None] * 6, supplier_url
        links = product.findall(".//a[@data-product-id][@href]")
        names = find_by_attribute(".//div", "data-testid", "product-description")
        datasheets = find_by_attribute(".//div", "track-data", "asset_type=Datasheet")
        return (
            links[0].get("data-product-id") if links else "",
            extract_clean_text(links[0]) if links else "",
            extract_clean_text(names[0]) if names else "",
            first_url(links),
            first_url(
                [
                    link
                    for datasheet in datasheets
                    for link in datasheet.findall("a[@href]")
                ]
            ),
            first_url(
                find_by_attribute(".//img[@src]", "data-testid", "product-image"), "src"
            ),
            supplier_url,
        )


def rating(points, as_of: date) -> float | None:
    """Compute the demand rating from (date, count) pairs."""

    def trailing_counts(**offset):
        start_date = (pd.Timestamp(as_of) - pd.DateOffset(**offset)).date()
        return pd.Series(
            [count for day, count in sorted(points) if start_date <= day <= as_of]
        )

    if trailing_counts(months=6).empty:
        return None
    if (trailing_counts(months=3) == 0).mean() > 0.9 and (
        trailing_counts(days=7) == 0
    ).mean() > 0.71:
        return 0.0
    return float(trailing_counts(months=6).ewm(span=30, adjust=False).mean().iloc[-1])


class CaptureOracle:
    """Compute the expected output of the page jobs from a directory of Parquet tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.ended_at = {}
        self.pages = defaultdict(lambda: defaultdict(dict))
        for page in sorted(self.table("snapshots"), key=lambda page: page["seq"]):
            self.pages[page["kind"]][page["page_key"]][page["seq"]] = page

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def values(self, table, column):
        return {row[column] for row in self.table(table)} - {None, ""}

    def each(self, kind):
        for key, pages in self.pages[kind].items():
            for seq, page in pages.items():
                yield key, seq, page["html"]

    def seen_categories(self, manufacturers):
        seen = {}
        for name, _, html in self.each("search"):
            for category, url, _, count in (
                category_links(html) if name in manufacturers else ()
            ):
                seen.setdefault((name, category), (url, count))
        return seen

    def new_categories(self, manufacturers):
        existing_keys = {
            (row["manufacturer"], row["category"]) for row in self.table("categories")
        }
        seen = self.seen_categories(manufacturers)
        return [
            (*key, *values) for key, values in seen.items() if key not in existing_keys
        ]

    def catalog(self, urls, before=None, patience=timedelta.max):
        return [row for url in urls for row in self._crawl(url, before, patience)]

    def _crawl(self, url, before, patience):
        captures = self.pages["listing"].get(url, {}).values()
        pages = [
            (capture["captured_at"], Listing(capture["html"]))
            for capture in captures
            if before is None or capture["captured_at"] < before
        ]
        if any(page.fields(row)[0] is None for _, page in pages for row in page.rows):
            return []
        products = {}
        prev_ids = None
        prev_captured_at = None
        for captured_at, page in pages:
            ids = sorted(page.fields(row)[0] for row in page.rows)
            if not ids or ids == prev_ids:
                continue
            if prev_captured_at and captured_at - prev_captured_at >= patience:
                break
            prev_ids, prev_captured_at = ids, captured_at
            for row in page.rows:
                product_id, model, name = page.fields(row)[:3]
                part, *attrs = map(
                    page.texts(row).get,
                    ("Mfr Part #", "Price", "Part Status", "Supplier"),
                )
                products[product_id] = (
                    url,
                    product_id,
                    part,
                    model,
                    name,
                    price(attrs[0]),
                    *attrs,
                )
            if not page.has_next:
                self.ended_at[url] = captured_at
                return products.values()
        return []

    def timeouts(self, urls, patience):
        now = max(page["captured_at"] for page in self.table("snapshots"))
        for url in urls & set(self.pages["listing"]):
            captures = self.pages["listing"][url].values()
            deadline = min(capture["captured_at"] for capture in captures) + patience
            crawled_pages = []
            last_url = None
            finished = False
            for capture in captures:
                page = Listing(capture["html"])
                ids = [page.fields(row)[0] for row in page.rows]
                if None in ids or finished:
                    break
                if not ids or [sorted(ids)] == crawled_pages[-1:]:
                    continue
                if crawled_pages and capture["captured_at"] >= deadline:
                    break
                crawled_pages.append(sorted(ids))
                deadline = capture["captured_at"] + patience
                last_url = capture["url"]
                finished = not page.has_next
            if not finished and deadline <= now:
                n_lost = len(set().union(*crawled_pages))
                yield url, deadline, len(crawled_pages), n_lost, (
                    url if last_url is None else last_url
                )

    def inventory(self, parts, as_of):
        def get_latest_html(kind, part):
            pages = self.pages[kind].get(part)
            return pages[max(pages)]["html"] if pages else None

        for part in parts:
            rows = list(offer_rows(get_latest_html("offers", part)))[3:]
            records = filter(None, chart_records(get_latest_html("chart", part)))
            score = rating([record[1:] for record in records], as_of) if rows else None
            for row_no, (quantity, mfg, company, country) in enumerate(rows, 4):
                if is_valid_offer(quantity, mfg, company, country):
                    yield quantity, mfg or "N/A", company, country, score, part, row_no
