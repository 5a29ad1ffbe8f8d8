"""Tests for HTML extraction edge cases. All malformed markup in this module is synthetic."""

import random
from datetime import date
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from partdemand.extraction.audit import audit_page_yield
from partdemand.extraction.charts import extract_demand, extract_written_points
from partdemand.extraction.listings import extract_listing_cells, extract_product_fields
from partdemand.extraction.offers import extract_offers
from partdemand.extraction.reader import read_html
from partdemand.extraction.search import extract_categories
from partdemand.functions import markup
from partdemand.functions.markup import Tag
from tests import brute_force
from tests import sample_pages as site
from tests.support import make_df, collect_sorted_rows


def run_selector(spark, pages, selector) -> dict:
    """Apply `selector` to each page's root element and return the results keyed by page."""
    pages_df = make_df(
        spark, "page string, html string", [(html, html) for html in pages]
    )
    return dict(read_html(pages_df, found=selector(F.col("document"))).collect())


def run_extractor(spark, extractor, kind: str, *pages: str | None) -> list[tuple]:
    """Return extracted rows without the page key and sequence number. Each input is duplicated."""
    snapshots = [
        site.snapshot(kind, "key", html, seq) for seq, html in enumerate(pages)
    ]
    return [
        row[2:]
        for row in collect_sorted_rows(
            extractor(make_df(spark, "snapshots", snapshots * 2))
        )
    ]


def test_text_and_entities(spark):
    cases = {
        "a<b>b</b><br>c": "abc",
        "1 < 2 > 0 & <3": "1 < 2 > 0 & <3",
        "a<!-- <b>x</b> -->b<script>if (1<2) '</b>'</script>c<style>p{}</style>": "abc",
        "<!DOCTYPE html><img alt='a > b' title=\"<!--\">c<!-- cut off": "c",
        "&amp;lt; &lt;b&gt; &nbsp;&quot;&apos; &Omega;&micro;": "&lt; <b> \xa0\"' Ωµ",
        "&#937;&#x3a9;&#X1F600;&#39;&#150;&#65 ": "ΩΩ😀'–A ",
        "&#0;&#xD800;&#x110000;&#99999999999;": "\ufffd" * 4,
        "&unknown; &# &; a&b=c &amp x": "&unknown; &# &; a&b=c & x",
        "&ohm;&plus;&half;&AMP;&comma; 5&microF &deg &notit;": "Ω+½&, 5µF ° ¬it;",
        "".join(f"&{name} " for name in html5): "".join(
            f"{text} " for text in html5.values()
        ),
        "a\x02b\x03c&#2;d\x04\x05\x00o": "a\x02b\x03c\x02d\x04\x05o",
        "x<textarea rows='>'>\n<b>&lt;</textarea>y": "x<b><y",
        "": "",
        None: None,
    }
    assert run_selector(spark, cases, markup.text) == cases


def test_attributes(spark):
    cases = {
        '<a href="x">': "x",
        "<A data-href='no' HREF = 'it\"s'>": 'it"s',
        "<a href=/p/1?a=b&amp;c>": "/p/1?a=b&c",
        '<a title=" href=no" href="&quot;1&quot; > 0" href="second">': '"1" > 0',
        "<a href>": "",
        "<a href='?a&copy=1&region&deg&equals;2'>": "?a&copy=1&region°=2",
        '<a hreflang="en">': None,
        '<abbr href="x"><i title="<a href=y>">': None,
    }
    actual = run_selector(
        spark, cases, lambda root: markup.attribute(markup.find(root, Tag("a")), "href")
    )
    assert actual == cases


def test_children_returns_only_direct_children(spark):
    cases = {
        "<div>a<div>b</div>c</div><div>d</div>": ["abc", "d"],
        "<b><div>a</div></b><img><my-tag><div>b</div></my-tag><div>c</div>": ["c"],
        "<span><span></span><div>a</div></span><div>b": ["b"],
        "<p>a<div>b</div>": ["b"],
        "<div><b>a</div><div>b</div>": ["a", "b"],
        "<p><span><div>a</div></span><ul><li><div>b<li>c</ul><div>d": ["a", "d"],
        "</div><div>a</span></body>b</div></div><div/>c": ["ab", "c"],
        **{
            f"{'<div>' * depth}a{'</div>' * depth}<div>b</div>": ["a", "b"]
            for depth in range(1, 12)
        },
        f"<div>{'<span>' * 300}a</i></div><div>b</div>": ["a", "b"],
    }
    actual = run_selector(
        spark,
        cases,
        lambda root: F.transform(markup.children(root, Tag("div")), markup.text),
    )
    assert actual == cases


def test_tables(spark):
    def extract_cell_texts(root):
        rows = markup.body_rows(markup.find(root, Tag("table").equals("id", "t")))
        return F.transform(
            rows, lambda row: F.transform(markup.cells(row), markup.text)
        )

    nested = "<table><thead><tr><td>x<table><tr><td>y</table></table>"
    cases = {
        "<TABLE ID=t><TR><TD>a<TD>b<TR><TH>h<TD>c</TABLE><td>d": [["a", "b"], ["c"]],
        f"<table id='t'><tr><td>{nested}z</td><td>b</td></tr></table>": [["xyz", "b"]],
        "<table><tr><td><table id=t><tr><td>a</table><td>b</table>": [["a"]],
        "<table id=t><thead><tr><td>h<tbody><tr><td>a<tbody><tr><tfoot><tr><td>f": [
            ["a"],
            [],
        ],
        "<table id=t><tr><td>cut o": [["cut o"]],
        "<table id=t><td>a<td><div>b</tr><td>c<tr><table><tr><td>d": [
            ["a", "b"],
            ["c"],
            [],
        ],
        "<table id=T><tr><td>a</table>": None,
    }
    assert run_selector(spark, cases, extract_cell_texts) == cases


@pytest.mark.parametrize("depth", [11, 50, 500])
def test_deeply_nested_markup_is_fully_extracted(spark, depth):
    nested_tables = f"{'<table><tr><td>' * depth}1{'</td></tr></table>' * depth}.5"
    page = site.listing_page(*map(site.product_row, "abc", ["1", nested_tables, "3"]))
    cells = run_extractor(spark, extract_listing_cells, "listing", page)
    assert [text for _, header, text in cells if header == "Price"] == ["1", "1.5", "3"]

    offer = site.offer_row("5", f"{'<div>' * depth}M{'</div>' * depth}icro", "B", "X")
    offers = run_extractor(spark, extract_offers, "offers", site.offers_page(offer))
    assert offers[3:] == [(4, "5", "Micro", "B", "X")]


def test_unclosed_and_unmatched_tags_in_multiline_cells(spark):
    cases = {
        "<span><div><span>a</div><div>b</div></span><div>out</div>": "a\nb",
        "<span><div>a</div></div><div>b</div></span>": "a\nb",
        "<span><div>a</span>z</div><div>b</div></span>": "az\nb",
    }
    page = site.listing_page(
        *(f"<tr><td>{cell}</td></tr>" for cell in cases), headers=["A"]
    )
    cells = run_extractor(spark, extract_listing_cells, "listing", f"<div><span>{page}")
    assert [text for _, _, text in cells] == list(cases.values())


def test_large_page_is_not_truncated(spark):
    rows = [
        site.product_row(str(number), "<i>9</i>" * (number % 7))
        for number in range(3000)
    ]
    page = site.listing_page(*rows, site.product_row("last", "<b>1&amp;</b> " * 50_000))
    cells = run_extractor(spark, extract_listing_cells, "listing", page)
    assert len(cells) == 3001 * 4
    assert (3001, "Price", " ".join(["1&"] * 50_000)) in cells


def test_repeated_unclosed_markup_does_not_hang_or_overflow_stack(spark):
    openers = [
        "<",
        "<!",
        "<!--",
        "<a ",
        '<a b="',
        "<div>",
        "<table>",
        "<tr>",
        "&#9",
        "{",
        '\\"',
    ]
    pages = [
        site.snapshot(kind, opener, page)
        for opener in openers
        for malformed in [opener * 100_000]
        for kind, page in [
            ("search", site.search_page((malformed, "/c", "(1)"))),
            ("listing", site.listing_page(site.product_row("1", malformed))),
            ("offers", site.offers_page(site.offer_row(malformed, "M", "B", "X"))),
            ("chart", site.chart_page(malformed)),
        ]
    ]
    assert len(audit_page_yield(make_df(spark, "snapshots", pages)).collect()) == len(
        pages
    )


def test_category_links_are_paired_with_counts_by_position(spark):
    page = (
        f"<table><tr>{site.RESULT_CELL}<a> No\n href </a></td></tr>"
        f'<tr>{site.RESULT_CELL}<a href="b">B</a>'
        "<span><b><span>(1,234 Items)</span></b></span></td>"
        f'{site.RESULT_CELL}<a href="">C</a><span><span>(9)</span></span></td></tr>'
        '<tr><td class="other"><a href="x">X</a><span><span>(8)</span></span></td></tr></table>'
    )
    assert run_extractor(
        spark, extract_categories, "search", page, None, "<h1>Error</h1>"
    ) == [
        (1, "No href", None, 1234),
        (2, "B", "https://shop.example/b", None),
        (3, "C", "https://shop.example/", None),
    ]


def test_listing_cells(spark):
    page = site.listing_page(
        "<tr><td>banner</td></tr>",
        "<tr><td>lost</td><td>x<span><div>Tape <b>Reel</b></div><div> Cut\n</div></span></td>"
        '<td> a <span class=""><div>b</div></span></td></tr>',
        headers=["Twice", "Pack\taging", " Twice "],
    )
    without_headers = site.listing_page("<tr></tr>", headers=[])
    assert run_extractor(
        spark, extract_listing_cells, "listing", page, without_headers
    ) == [
        (2, "Packaging", "Tape Reel\nCut"),
        (2, "Twice", "a b"),
    ]


def test_product_fields(spark):
    product_html = (
        '<div track-data="x;asset_type=Datasheet">'
        '<b><a href="no"></a></b><a href="//cdn/d"></a></div>'
        '<img data-testid="product-image"><img data-testid="a-product-image" src="i.png">'
        '<a data-product-id="0">no href</a><a href="" data-product-id="1"><b>AB</b>-1</a>'
        '<a href="/2" data-product-id="2"></a><div data-testid="product-description">IC  AMP</div>'
    )
    page = site.listing_page(
        f'<tr><td data-atag="tr-product">first</td><td data-atag="tr-product">{product_html}</td></tr>',
        '<tr><td data-atag="tr-product"></td>'
        '<td data-atag="tr-supplier"><b><a href="s"></a></b></td>',
        '<tr><td></td><td data-atag="tr-supplier"><a href="s?a&amp;b"></a></td></tr>',
        headers=["A", "B"],
    )
    page += '<div class="carousel"><button title="Next Page"></button></div>'
    base_url = "https://shop.example/"
    assert run_extractor(spark, extract_product_fields, "listing", page) == [
        (
            1,
            False,
            "1",
            "AB-1",
            "IC AMP",
            base_url,
            "https://cdn/d",
            f"{base_url}i.png",
            None,
        ),
        (2, False, *[""] * 7),
        (3, False, *[None] * 6, f"{base_url}s?a&b"),
    ]


def random_markup(rng: random.Random, depth: int, in_link: bool = False) -> str:
    """Generate nested elements with the attributes the selectors match, varying case and quotes."""
    leaves = [
        "x",
        " y\n",
        "&amp;",
        "&lt;td&gt;",
        "&#937;",
        "<br>",
        "<!-- </td> -->",
        "1 < 2",
    ]
    leaves += [
        "<script>'</div>'</script>",
        "<img data-testid=product-image alt='<b>' src=i.png>",
    ]
    if depth == 0 or rng.random() < 0.25:
        return rng.choice(leaves)
    name = rng.choice(
        ["div", "div", "span", "span", "b", "table", *([] if in_link else "aa")]
    )
    content = "".join(
        random_markup(rng, depth - 1, in_link or name == "a")
        for _ in range(rng.randrange(4))
    )
    if name == "table":
        content = f"<tbody><tr><td data-atag=tr-product>{content}</td></tr></tbody>"
    attribute_values = {
        "class": "tip",
        "href": f"/p/{rng.randrange(99)}?a&amp;b",
        "data-product-id": rng.randrange(99),
        "data-testid": "row-product-description",
        "track-data": "asset_type=Datasheet",
    }
    quote, name = rng.choice(['"', "'", ""]), rng.choice([name, name.upper()])
    sampled_keys = rng.sample(list(attribute_values), rng.randrange(5))
    attributes = "".join(
        f" {key}={quote}{attribute_values[key]}{quote}" for key in sampled_keys
    )
    return f"<{name}{attributes}>{content}</{name}>"


def tag_soup(rng: random.Random, depth: int) -> str:
    """Interleave well-formed markup with random, possibly unbalanced start and end tags."""
    names = [
        "div",
        "div",
        "span",
        "span",
        "span",
        "label",
        "p",
        "ul",
        "li",
        "a",
        "b",
        "i",
    ]
    tags = (
        f"<{rng.choice(['', '', '/'])}{rng.choice(names)}>" for _ in range(2 * depth)
    )
    return "".join(
        tag + random_markup(rng, rng.randrange(3)) * rng.randrange(2) for tag in tags
    )


@pytest.mark.parametrize(
    "make",
    [random_markup, tag_soup, lambda *args: tag_soup(*args).replace("<p>", "<span>")],
)
def test_random_cells_match_reference_parser(spark, make):
    rng = random.Random(0)

    def make_cell(tag):
        return f"<td data-atag={tag}>{make(rng, 5)}{make(rng, 3)}</td>"

    rows = [
        f"<tr>{make_cell('tr-product')}{make_cell('tr-supplier')}</tr>"
        for _ in range(1500)
    ]
    html = site.listing_page(*rows, headers=["A", "B"])
    reference = brute_force.Listing(html)
    assert len(reference.rows) == len(rows)
    assert run_extractor(
        spark, extract_listing_cells, "listing", html
    ) == collect_sorted_rows(
        (row_no, *text)
        for row_no in reference.rows
        for text in reference.texts(row_no).items()
    )
    assert run_extractor(
        spark, extract_product_fields, "listing", html
    ) == collect_sorted_rows(
        (row_no, False, *reference.fields(row_no)) for row_no in reference.rows
    )


def test_offers_distinguish_null_from_empty_string(spark):
    page = site.offers_page(
        site.offer_row(" 1,000\n", "", "<a>A &amp;\tB</a>", "Côte d&#39;Or"),
        "<tr><td>spacer</td></tr>",
        site.offer_row("5", "x", "B", "")
        .replace(' title=""', "")
        .replace("<div>x</div>", "x"),
    )
    assert run_extractor(spark, extract_offers, "offers", page, "", None)[3:] == [
        (4, "1,000", "", "A & B", "Côte d'Or"),
        (5, None, None, None, None),
        (6, "5", None, "B", ""),
    ]


def test_invalid_chart_records_are_dropped_without_renumbering(spark):
    day = date(2021, 1, 5)
    page = site.chart_page(
        site.chart_record(day, 3),
        site.chart_record("new Date(2021, 1, 30, 0, 0, 0, 0)", 1),
        site.chart_record("null", 1),
        site.chart_record(day, 1.5),
        site.chart_record(day, ""),
        site.chart_record(day, "9" * 19),
        site.chart_record("new Date(2021,11,31)", -2, label=r"a,{b}:\\\"c"),
    )
    truncated_page = page.partition(',"_layout"')[0]
    assert run_extractor(
        spark, extract_demand, "chart", page, truncated_page, site.chart_page(), None
    ) == [
        (1, "AB12X", day, 3),
        (7, "a,bc", date(2021, 12, 31), -2),
    ]


def test_labels_dates_and_counts_are_parsed_independently(spark):
    page = site.chart_page(
        site.chart_record("new Date(2021, 1, 30, 0)", 1.5, "a"),
        site.chart_record("null", 7, "b"),
    )
    assert run_extractor(spark, extract_written_points, "chart", page) == [
        (1, r"\"a\"", "2021,1,30", ""),
        (2, r"\"b\"", "", "7"),
    ]
