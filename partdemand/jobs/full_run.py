"""End-to-end pipeline from a capture run to the top-rated parts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.functions.urls import SHOP_URL
from partdemand.jobs.catalog import build_catalog, catalog_store
from partdemand.jobs.categories import category_store, discover_categories
from partdemand.jobs.inventory import rate_inventory_from_pages
from partdemand.operators.inventory import hottest_parts, get_rated_parts
from partdemand.sources.store import publish
from partdemand.sources.tables import Tables


def find_hottest_parts(
    tables: Tables,
    as_of: date,
    output: str,
    count: int = 20,
    months: int = 12,
    base_url: str = SHOP_URL,
) -> DataFrame:
    """Discover categories, build the catalog, rate its models, and write and return the top parts.

    Every stage is incremental, so rerunning with the same arguments resumes an interrupted run.
    """
    discover_categories(tables, output, base_url=base_url)
    build_catalog(
        tables.with_location("categories", category_store(tables, output).path), output
    )
    models = (
        catalog_store(tables.spark, output)
        .read()
        .groupBy(F.col("product_model").alias("part_id"))
        .agg(F.min("price").alias("min_price"))
    )
    rated_parts = get_rated_parts(
        rate_inventory_from_pages(tables, models, as_of, output, months)
    )
    return publish(
        hottest_parts(rated_parts.join(models, "part_id"), count),
        f"{output}/hottest_parts",
    )
