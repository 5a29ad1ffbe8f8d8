"""Jobs that maintain the category store. A new store is seeded from the `categories` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.functions.urls import SHOP_URL
from partdemand.operators import categories
from partdemand.sources import schemas
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store
from partdemand.sources.tables import Tables


def category_store(tables: Tables, output: str) -> Store:
    store = Store(tables.spark, f"{output}/categories", schemas.CATEGORIES)
    return store.seed(tables.read("categories"))


def discover_categories(
    tables: Tables,
    output: str,
    manufacturer: str | None = None,
    base_url: str = SHOP_URL,
) -> DataFrame:
    """Append and return newly discovered categories.

    Covers all registered manufacturers by default, or only the given `manufacturer`, which does not
    have to be registered.
    """
    store = category_store(tables, output)
    pages = tables.pages("search")
    if manufacturer is None:
        manufacturers = tables.read("manufacturers")
        new_categories = categories.discover_categories(
            manufacturers, pages, store.read(), base_url
        )
    else:
        seen_categories = categories.seen_categories(
            pages.filter(F.col("page_key") == manufacturer), base_url
        )
        new_categories = categories.new_categories(seen_categories, store.read())
    return store.append(new_categories)


def refresh_categories(
    tables: Tables, output: str, base_url: str = SHOP_URL
) -> DataFrame:
    """Write a new version with current URLs and sizes. Return it with each category's `outcome`."""
    store = category_store(tables, output)
    merged = categories.refresh_categories(
        store.read(), tables.pages("search"), base_url
    )
    merged = materialize(merged, "refreshed-categories")
    store.replace(merged)
    return merged
