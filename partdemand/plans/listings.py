"""Queries that clean and validate listing rows extracted at capture time."""

from pyspark.sql import DataFrame, SparkSession

from partdemand.extraction.listings import LINK_COLUMNS
from partdemand.operators import cleaning, listing_rows
from partdemand.operators.listing_rows import ROW_KEY
from partdemand.operators.pagination import PAGE_KEY
from partdemand.sources.tables import Tables


def _read_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("listing_rows")


def keep_well_formed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have exactly one cell per header."""
    valid_rows = listing_rows.keep_well_formed_rows(_read_listing_rows(spark, data_dir))
    return valid_rows.selectExpr(
        *ROW_KEY, "product_id", "size(cells) AS cell_count"
    ).distinct()


def normalize_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in each row's model and name, and count the cells needing cleanup."""
    return listing_rows.normalize_listing_text(_read_listing_rows(spark, data_dir))


def resolve_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row's product, datasheet, image and supplier links to absolute URLs."""
    links = (
        _read_listing_rows(spark, data_dir).select(*ROW_KEY, *LINK_COLUMNS).distinct()
    )
    return cleaning.resolve_urls(links, LINK_COLUMNS)


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project well-formed rows onto the catalog schema, without page-level validation."""
    valid_rows = listing_rows.keep_well_formed_rows(_read_listing_rows(spark, data_dir))
    return listing_rows.project_catalog(valid_rows, "seq", "row_no").distinct()


def page_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each page by its sorted product IDs and flag pages missing a product cell."""
    pages = listing_rows.page_fingerprints(_read_listing_rows(spark, data_dir)).filter(
        "row_count > 0"
    )
    return pages.select(*PAGE_KEY, "row_count", "fingerprint", "has_next", "broken")


def drop_stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page `accepted` unless it duplicates the previous one. Skip broken listings."""
    return listing_rows.mark_stale_pages(_read_listing_rows(spark, data_dir))


def keep_complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted pages of fully crawled listings."""
    return listing_rows.get_complete_listing_pages(_read_listing_rows(spark, data_dir))


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known listing's crawl status. Any status but `complete` requires a recrawl."""
    categories = Tables(spark, data_dir).read("categories")
    return listing_rows.listing_completeness(
        categories, _read_listing_rows(spark, data_dir)
    )


def latest_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalog row per product in each complete listing."""
    return listing_rows.latest_product_rows(_read_listing_rows(spark, data_dir))


def listing_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage, completeness and cardinality of each listing column."""
    return listing_rows.listing_header_profile(_read_listing_rows(spark, data_dir))


def cheapest_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest active product with the same technical attributes as each retired one."""
    return listing_rows.cheapest_equivalents(_read_listing_rows(spark, data_dir))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced model to the final model in its replacement chain."""
    return listing_rows.replacement_chains(_read_listing_rows(spark, data_dir))
