"""Queries that maintain the manufacturer registry and its categories."""

from pyspark.sql import DataFrame, SparkSession

from partdemand.jobs import categories as category_jobs
from partdemand.jobs import registry as registry_jobs
from partdemand.operators import categories
from partdemand.operators.registry import ADD, DELETE, requested_names
from partdemand.plans.defaults import MANUFACTURER
from partdemand.sources.scratch import new_scratch_path
from partdemand.sources.tables import Tables


def add_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all 'add' requests and return the updated manufacturer registry."""
    tables = Tables(spark, data_dir)
    names = requested_names(tables.read("manufacturer_edits"), ADD)
    return registry_jobs.add_manufacturers(
        tables, names, new_scratch_path(spark, "registry")
    )


def delete_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all 'delete' requests and return the outcome for each registered manufacturer."""
    tables = Tables(spark, data_dir)
    names = requested_names(tables.read("manufacturer_edits"), DELETE)
    return registry_jobs.delete_manufacturers(
        tables, names, new_scratch_path(spark, "registry")
    )


def apply_manufacturer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply adds and deletes in request order and return the outcome for each manufacturer."""
    output_path = new_scratch_path(spark, "registry")
    return registry_jobs.apply_manufacturer_edits(Tables(spark, data_dir), output_path)


def stored_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the categories table as is, using its declared schema."""
    return Tables(spark, data_dir).read("categories")


def category_urls(
    spark: SparkSession, data_dir: str, manufacturer: str | None = None
) -> DataFrame:
    """Return the listing URLs to crawl, optionally filtered by manufacturer."""
    return categories.get_category_urls(
        stored_categories(spark, data_dir), manufacturer
    )


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search page categories missing from the categories table, without storing them."""
    tables = Tables(spark, data_dir)
    extracted_categories = categories.seen_categories(tables.pages("search"))
    return categories.new_categories(extracted_categories, tables.read("categories"))


def discover_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the new categories of all registered manufacturers."""
    output_path = new_scratch_path(spark, "categories")
    return category_jobs.discover_categories(Tables(spark, data_dir), output_path)


def discover_manufacturer_categories(
    spark: SparkSession, data_dir: str, manufacturer: str = MANUFACTURER
) -> DataFrame:
    """Store and return the new categories of one manufacturer, registered or not."""
    output_path = new_scratch_path(spark, "categories")
    return category_jobs.discover_categories(
        Tables(spark, data_dir), output_path, manufacturer
    )


def refresh_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored URLs and product counts, and return the outcome for each category."""
    output_path = new_scratch_path(spark, "categories")
    return category_jobs.refresh_categories(Tables(spark, data_dir), output_path)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's advertised product count with its stored product count."""
    tables = Tables(spark, data_dir)
    return categories.category_coverage(
        tables.read("categories"), tables.read("catalog_rows")
    )
