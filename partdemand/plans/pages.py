"""Queries that ingest captured pages and extract data from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.extraction import audit, charts, listings, offers, pages, search
from partdemand.functions.text import is_non_empty
from partdemand.jobs import ingest
from partdemand.operators import cleaning
from partdemand.operators.categories import get_category_urls
from partdemand.sources.scratch import new_scratch_path
from partdemand.sources.tables import Tables

_HTML_BYTES = "bigint(octet_length(html)) AS html_bytes"


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load captured pages into the page store or quarantine, and return each page's outcome."""
    ingested = ingest.ingest_snapshots(
        Tables(spark, data_dir), new_scratch_path(spark, "ingest")
    )
    return ingested.selectExpr(*pages.PAGE_ID, "captured_at", "outcome", _HTML_BYTES)


def scan_snapshots(
    spark: SparkSession, data_dir: str, kind: str = "listing"
) -> DataFrame:
    """List the captured pages of the given kind with their HTML size in bytes."""
    snapshots = Tables(spark, data_dir).pages(kind)
    return snapshots.selectExpr(
        *pages.PAGE_ID, "captured_at", "url", _HTML_BYTES
    ).distinct()


def pages_for_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured listing pages whose key matches a stored category URL."""
    tables = Tables(spark, data_dir)
    snapshots = tables.read("snapshots").filter("kind = 'listing'")
    urls = get_category_urls(tables.read("categories")).toDF("page_key")
    return pages.pages_for_keys(
        urls, snapshots, lambda df: df.drop("kind", "html").distinct()
    )


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract category links and their item counts from all search pages."""
    return search.extract_categories(Tables(spark, data_dir).pages("search"))


def parse_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's raw item count text and its parsed value."""
    links = search.extract_raw_links(Tables(spark, data_dir).pages("search"))
    return cleaning.parse_item_counts(links.drop("href"), "count_text")


def extract_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each well-formed listing row, with its cells as a JSON object keyed by header."""
    listing_pages = Tables(spark, data_dir).pages("listing")
    listing_rows = listings.extract_product_fields(listing_pages, with_attributes=True)
    return listing_rows.withColumn("attrs", F.to_json("attrs"))


def extract_listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the header and text of each cell in well-formed listing rows."""
    return listings.extract_listing_cells(Tables(spark, data_dir).pages("listing"))


def extract_multiline_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the individual lines of multiline listing cells."""
    return listings.extract_multiline_cells(Tables(spark, data_dir).pages("listing"))


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product ID, model, description and links from each listing row."""
    return listings.extract_product_fields(Tables(spark, data_dir).pages("listing"))


def extract_supplier_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the supplier link from each listing row that has a supplier cell."""
    return listings.extract_supplier_links(Tables(spark, data_dir).pages("listing"))


def extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quantity, manufacturer, broker and country from each offer page row."""
    return offers.extract_offers(Tables(spark, data_dir).pages("offers"))


def extract_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily search counts from all chart pages."""
    return charts.extract_demand(Tables(spark, data_dir).pages("chart"))


def parse_chart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct chart date string with its record count and parsed date, if valid."""
    raw_points = charts.extract_written_points(Tables(spark, data_dir).pages("chart"))
    dated_points = raw_points.filter(is_non_empty("date_text"))
    date_counts = dated_points.groupBy("date_text").agg(F.count("*").alias("records"))
    return cleaning.parse_chart_dates(date_counts, "date_text")


def clean_chart_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each chart's labels and flag whether they match the requested part."""
    raw_points = charts.extract_written_points(Tables(spark, data_dir).pages("chart"))
    labels = raw_points.filter(is_non_empty("label")).selectExpr(
        "part_id", "seq", "label AS chart_part", "part_id AS asked_for"
    )
    return (
        cleaning.clean_chart_tokens(labels.distinct(), ["chart_part", "asked_for"])
        .selectExpr(
            "part_id", "seq", "chart_part", "chart_part = asked_for AS label_matches"
        )
        .distinct()
    )


def audit_page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and usable records on each page."""
    return audit.audit_page_yield(Tables(spark, data_dir).pages(*pages.KINDS)).drop(
        "parse_error"
    )


def detect_cut_off_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated pages and flag those that could be mistaken for a listing's last page."""
    return ingest.check_captures(
        Tables(spark, data_dir), new_scratch_path(spark, "capture-check")
    )
