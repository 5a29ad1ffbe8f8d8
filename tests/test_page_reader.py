"""Test the reader's native and repair paths and truncation detection. All markup is synthetic."""

import random
import re
import subprocess
import sys
import time
from xml.etree.ElementTree import tostring

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from partdemand.extraction.audit import audit_page_yield, detect_truncated_pages
from partdemand.extraction.listings import extract_listing_cells, extract_product_fields
from partdemand.extraction.offers import extract_offers
from partdemand.extraction.reader import read_html
from partdemand.extraction.search import extract_categories
from partdemand.functions import markup, tree_repair
from partdemand.jobs.ingest import check_captures
from partdemand.sources.tables import Tables
from tests import sample_pages as site
from tests import standard_tree
from tests.support import make_df, read_latest_version, make_tables, collect_sorted_rows
from tests.test_extraction import run_extractor

# Pages that native Spark expressions parse without repair, mapped to their expected trees.
TOKENIZER_STATES = {
    "a<script>x</script/>b<style>y</STYLE media='>'>c": "abc",
    "a<script>x</scripts></script\n>b<script src=x />y</script>c": "abc",
    "a<script><!-- <script></script> --></script>b": "ab",
    "a<script><!-- </script>b<script><!--><script></script>c": "abc",
    "a<noembed><b></noembed>b<textarea>\n<i></textarea/>c": "ab<i>c",
    "<svg><title/></svg>a": "<svg></svg>a",
    "<b><svg><g><path d='M0'/><title>Up</title></g></svg></b>a": "<b><svg>Up</svg></b>a",
    "<title>a &amp; b</title>c": "<title>a & b</title>c",
    "a<template>1<template>2</template>3</template>b": "ab",
    "<div>a<template></div><!--</template>--><td></template>b</div>": "<div>ab</div>",
    "<table><tr><td><b>a</td><td>b": "<table><tr><td><b>a</b></td><td>b</td></tr></table>",
    "<a>a<span>b<a>c": "<a>a<span>b</span></a><a>c</a>",
    "<div><select><option>a<select>b</div>c": "<div><select><option>a</option></select>b</div>c",
    "<p><select><option>a<input></p>b": "<p><select><option>a</option></select><input></p>b",
}
# Pages that need repair, mapped to expected trees derived from the HTML standard.
REPAIRS = {
    "<p>1<b>2<i>3</b>4</i>5</p>": "<p>1<b>2<i>3</i></b><i>4</i>5</p>",
    "<b>1<p>2</b>3</p>": "<b>1</b><p><b>2</b>3</p>",
    "<a>1<div>2<a>3</a></div>": "<a>1</a><div><a>2</a><a>3</a></div>",
    "<b><i><span><div>1</b>2": "<b><i><span></span></i></b><i><div><b>1</b>2</div></i>",
    "<div><b>1</div>2": "<div><b>1</b></div><b>2</b>",
    "<p><b><b><b><b><p>1": "<p><b><b><b><b></b></b></b></b></p><p><b><b><b>1</b></b></b></p>",
    "<table><tr><td>b</td></tr>a</table>": "a<table><tr><td>b</td></tr></table>",
    "<table><b><tr><td>a</td></tr>b</table>c": (
        "<b></b><b>b</b><table><tr><td>a</td></tr></table><b>c</b>"
    ),
    "<div><tr><td>a</td></tr></div>": "<div>a</div>",
    "<form><div><form>a</form>b</div>c": "<form><div>ab</div></form>c",
    "<svg><style/><script/></svg>a<svg/>b": "<svg></svg>a<svg></svg>b",
    "<svg><title>a</svg>b<svg><path><div>c": "<svg>a</svg>b<svg></svg><div>c</div>",
    "<svg><![CDATA[<b>]]><foreignObject><script/></svg></script>a": (
        "<svg><b><foreignobject>a</foreignobject></svg>"
    ),
    "<math><mi><b>a</b></mi><mspace/></math>": "<math><mi><b>a</b></mi><mspace></mspace></math>",
    f"a{'<template>x' * 50}{'y</template>' * 50}b": "ab",
    "a<template><svg><style/></svg></template>b<template>c": "ab",
    "<title>a<b></title><xmp>&lt;</xmp>": "<title>a<b></title><xmp>&lt;</xmp>",
    "<svg><font id=1 COLOR=red>a</font>b": "<svg></svg><font>a</font>b",
    "<svg><font bgcolor=red id='a size'>a</font>b": "<svg><font>a</font>b</svg>",
    "<math><annotation-xml encoding='Text/HTML'><p>a</p></annotation-xml></math>b": (
        "<math><annotation-xml><p>a</p></annotation-xml></math>b"
    ),
    "<math><annotation-xml encoding=text/html5><p>a": (
        "<math><annotation-xml></annotation-xml></math><p>a</p>"
    ),
    "<math><annotation-xml><svg><desc><p>a": (
        "<math><annotation-xml><svg><p>a</p></svg></annotation-xml></math>"
    ),
    "<span><IMAGE src=x>a</image>b</span>": "<span><img>ab</span>",
}
# Builders for pages of any size that maximize searching or copying in repair. `x` is a text node.
PATHOLOGICAL_PAGES = {
    "misnested siblings": lambda n: "<b><div>x</b></div>" * n,
    "unlike formatting": lambda n: "".join(f"<i id={i}>x" for i in range(n))
    + "</b>" * n,
    "reopened formatting": lambda n: "".join(
        f"<p><font id={i}>x" for i in range(n // 8)
    ),
    "ends out of reach": lambda n: f"<svg>{'<g>' * n}<foreignObject><div>{'x</svg>' * n}",
}
TRUNCATION_CASES = {
    "<div><table><tr><td>a</table></div>": None,
    "<p><span><b>a <": None,
    "<div></div></": None,
    "<!-- <div> --><script>'<table>'</script><i title='<div>'><!DOCTYPE ht": None,
    "<table><tr><td><SCRIPT>x<!-- </scr": "script",
    "<style>p{}</style ": "script",
    "<svg><style>": "script",
    "<table><!-- <script> -": "comment",
    "<div><!": "comment",
    "<table><tr><td": "tag",
    "<div></d": "tag",
    "<script src='a>": "tag",
    "<div><TABLE><tr><td><div>a": "table",
    "<table>a<textarea></table>": "table",
    "<div><table><tr><td></div></table>": "div",
    "<b><div>a</b>": "div",
    "<div><noscript></div>": "div",
}


def to_normalized_html(document: str) -> str:
    """Serialize a parsed page as HTML with explicit end tags and no attributes or `tbody`."""
    fragments, open_tags = [], []
    token_pattern = r"\x02(/?)(?:\d+ )?([^\s/\x03]*)[^\x03]*\x03([^\x02]*)"
    for slash, name, text in re.findall(token_pattern, document):
        name = name.lower()
        if name[:1].isalpha() and name not in ("tbody", "colgroup"):
            fragments.append(f"<{slash}{name}>")
            if slash:
                assert open_tags.pop() == name
            elif name not in ("br", "col", "hr", "img", "input"):
                open_tags.append(name)
        fragments.append(text)
    return "".join(fragments + [f"</{name}>" for name in reversed(open_tags)])


def scan_pages(spark, pages) -> dict:
    df = make_df(spark, "html string", [(html,) for html in pages]).repartition(8)
    return dict(df.select("html", markup.scan("html")).collect())


def read(spark, pages, column: str) -> dict:
    df = make_df(spark, "page string, html string", [(html, html) for html in pages])
    return dict(read_html(df, found=F.col(column)).collect())


def generate_tag_soup(rng: random.Random, tags: list[str], extras: list[str]) -> str:
    sampled = rng.sample(tags, 6)
    tokens = [
        *(f"<{slash}{tag}>" for tag in sampled for slash in ("", "", "/")),
        "x",
        "y",
        " ",
    ]
    tokens += rng.sample(extras, 2)
    return "".join(rng.choices(tokens, k=rng.randrange(1, 16)))


def test_known_pages_produce_expected_trees_and_repair_flags(spark):
    cases = TOKENIZER_STATES | REPAIRS
    assert {
        html: to_normalized_html(page)
        for html, page in read(spark, cases, "document").items()
    } == cases
    flagged = {
        html for html, page in scan_pages(spark, cases).items() if page.needs_repair
    }
    assert flagged == set(REPAIRS)
    assert {
        html: to_normalized_html(tree_repair.repair(html)[0]) for html in cases
    } == cases


def test_repair_matches_reference_parser():
    rng = random.Random(0)
    tags = ["a", "a", "b", "b", "i", "div", "div", "p", "span", "li", "ul", "button"]
    for _ in range(20_000):
        html = "".join(
            generate_tag_soup(rng, [*tags, "table", "tr", "td", "thead"], [*"zw"])
            for _ in "12"
        )
        tree = tostring(
            standard_tree.parse(html), "unicode", short_empty_elements=False
        )
        assert to_normalized_html(tree_repair.repair(html)[0]) == re.sub(
            "</?(root|tbody)>", "", tree
        ), html


@pytest.mark.parametrize("name", PATHOLOGICAL_PAGES)
def test_repair_scales_linearly_with_page_size(name):
    def measure(size: int) -> tuple[float, int]:
        page = PATHOLOGICAL_PAGES[name](size)
        start_time = time.thread_time()
        document, _ = tree_repair.repair(page)
        assert document.count("x") == page.count("x")
        return time.thread_time() - start_time, len(document)

    (small_secs, small_len), (large_secs, large_len) = measure(1000), min(
        measure(16_000), measure(16_000)
    )
    assert large_len < 24 * small_len and large_secs < 2 + 64 * small_secs


def test_link_is_preserved_when_active_formatting_limit_is_exceeded():
    fonts = "".join(f"<font id={i}>" for i in range(100))
    last_paragraph = to_normalized_html(
        tree_repair.repair(f"<p><a>{fonts}a<p>b")[0]
    ).rpartition("<p>")[2]
    assert last_paragraph.startswith(
        f"<a>{'<font>' * (tree_repair.MAX_ACTIVE_FORMATTING - 1)}b"
    )


def test_unflagged_pages_parse_identically_with_and_without_repair(spark):
    tags = "a b i nobr div div p span li ul dd button form h1 h2 select option object".split()
    tags += "table table tr td th tbody thead caption colgroup svg title path template".split()
    extras = [
        "<tr><td>t</td> </tr>",
        "<tr>u<td></td></tr>",
        "<div><b><a>v</a></b></div>",
        "<col>",
    ]
    extras += [
        "<table><tr><td>",
        "<svg><g/><title>w</title></svg>",
        "<script>",
        "</script>",
    ]
    extras += ["<hr>", "<svg><style/>", "<template><template></template>"]
    extras += [
        "<!--",
        "-->",
        "<style/>",
        "<title/>",
        "&am",
        "p;",
        "&#2;",
        "<br>",
        "<textarea>",
    ]
    rng = random.Random(1)
    pages = [generate_tag_soup(rng, tags, extras) for _ in range(20_000)]
    pages += [page[: rng.randrange(len(page))] for page in pages[:4000]]
    unflagged = {
        html: page
        for html, page in scan_pages(spark, pages).items()
        if not page.needs_repair
    }
    assert len(unflagged) > len(pages) / 4
    mismatches = [
        html
        for html, page in unflagged.items()
        for document, ends_inside in [tree_repair.repair(html)]
        if (to_normalized_html(page.document), page.ends_inside)
        != (to_normalized_html(document), ends_inside)
    ]
    assert not mismatches, sorted(mismatches, key=len)[:10]


def test_repair_udf_receives_only_flagged_pages(spark, data_dir, monkeypatch):
    monkeypatch.setattr(tree_repair, "repair", lambda page: ("repaired", None))
    pages = (
        Tables(spark, data_dir)
        .pages()
        .withColumn("flag", markup.scan("html")["needs_repair"])
    )
    results = read_html(
        pages, repaired=F.col("document").eqNullSafe("repaired")
    ).collect()
    assert all(page.flag == page.repaired for page in results)
    assert sum(page.flag for page in results) < 0.03 * len(results)
    assert set(read(spark, REPAIRS, "document").values()) == {"repaired"}


def test_pickled_repair_runs_without_the_package_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['partdemand'] = None;"
        "repair, pages = pickle.load(sys.stdin.buffer); print(len(list(map(repair, pages))))"
    )
    payload = cloudpickle.dumps(
        (tree_repair.repair, [*REPAIRS, "<a href='&amp;'>&#65;"])
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert int(stdout) == len(REPAIRS) + 1


def test_entities_and_attributes_match_on_native_and_repair_paths(spark):
    link = (
        "<a href='?a&copy=1&deg&amp;&#39;'>&notit; &#x3a9;&#150;&#2;\x03&#0;&#"
        + "9" * 5000
    )
    df = make_df(spark, "html string", [(link,), (f"<td>{link}",)])
    element = markup.find(F.col("document"), markup.Tag("a"))
    result_df = read_html(
        df, href=markup.attribute(element, "href"), text=markup.text(element)
    )
    assert collect_sorted_rows(result_df) == [("?a&copy=1°&'", "¬it; Ω–\x02\x03��")] * 2


def test_misnested_cell_values_match_browser_parsing(spark):
    product = (
        '<a data-product-id="1" href="/p"><div>AB-1</a>'
        '<div data-testid="product-description">RES 10K</div>'
    )
    page = site.listing_page(
        f'<tr><td data-atag="tr-product">{product}</td></tr>', headers=["A"]
    )
    # Repair leaves the first link empty and moves the model text into a clone of it.
    (row,) = run_extractor(spark, extract_product_fields, "listing", page)
    assert row[2:5] == ("1", "", "RES 10K")

    cases = {
        "<span><b><div>a</b></div><div>b</div></span>": "a\nb",
        "<table><tr><td>b</td></tr>a</table>": "ab",
    }
    page = site.listing_page(
        *(f"<tr><td>{cell}</td></tr>" for cell in cases), headers=["A"]
    )
    cells = run_extractor(spark, extract_listing_cells, "listing", page)
    assert [text for _, _, text in cells] == list(cases.values())

    offer = site.offer_row("Q", "M", "B", "X").replace(
        "<div>Q</div>", "<b><div>500</b></div>"
    )
    offers = run_extractor(spark, extract_offers, "offers", site.offers_page(offer))
    assert offers[3:] == [(4, "500", "M", "B", "X")]

    page = site.search_page(
        ("<b>Amps</a>", "https://shop.example/a/../c/./x?..", "(7)")
    )
    assert run_extractor(spark, extract_categories, "search", page) == [
        (1, "Amps", "https://shop.example/c/x?..", 7)
    ]


def test_reports_unclosed_construct_at_end_of_page(spark):
    assert read(spark, TRUNCATION_CASES, "ends_inside") == TRUNCATION_CASES
    assert {
        html: tree_repair.repair(html)[1] for html in TRUNCATION_CASES
    } == TRUNCATION_CASES


@pytest.mark.parametrize("cell", ["1", "<b><div>1</b></div>"])
def test_listing_truncation_is_detected_at_every_offset(spark, cell):
    page = f"<div>{site.listing_page(site.product_row('1', cell), has_next=True)}</div>"
    prefixes = [
        site.snapshot("listing", "u", page[:size], size)
        for size in range(2, len(page) + 1)
    ]
    actual = (
        detect_truncated_pages(make_df(spark, "snapshots", prefixes * 2))
        .sort("seq")
        .collect()
    )
    assert [row.seq for row in actual if row.ends_inside is None] == [len(page)]
    last_cell_pos, button_pos = (
        page.index(tag) + len(tag) for tag in ('"tr-supplier">', 'Next Page">')
    )
    assert [row.seq for row in actual if row.false_end] == list(
        range(last_cell_pos, button_pos)
    )


def test_truncated_pages_are_audited_and_listed_for_recapture(spark, tmp_path):
    listing = site.listing_page(site.product_row("1"), has_next=True).partition(
        "</tbody>"
    )[0]
    pages = [
        site.snapshot("listing", "u", listing, 4),
        site.snapshot("chart", "a", site.chart_page()[:-3], 1),
        site.snapshot("chart", "a", site.chart_page(), 2),
        site.snapshot("offers", "a", site.offers_page()),
        site.snapshot("search", "A", ""),
        site.snapshot("search", "B", None),
        site.snapshot("login", "", "<div>"),
    ]
    tables = make_tables(spark, tmp_path, snapshots=pages * 2)
    assert collect_sorted_rows(check_captures(tables, str(tmp_path))) == [
        ("chart", "a", 1, "script", False),
        ("chart", "a", 2, None, False),
        ("listing", "u", 4, "table", True),
        ("offers", "a", 1, None, False),
    ]
    assert collect_sorted_rows(read_latest_version(spark, tmp_path / "recapture")) == [
        ("chart", "a", 1, 1, False, True),
        ("listing", "u", 1, 4, True, False),
    ]
    assert collect_sorted_rows(
        audit_page_yield(tables.pages()).filter("parse_error IS NOT NULL")
    ) == [
        ("chart", "a", 1, "script", 0, 0, "empty"),
        ("listing", "u", 4, "table", 1, 1, "ok"),
    ]
