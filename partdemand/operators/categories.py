"""Discover and refresh categories, which link a manufacturer to its product listings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.pages import pages_for_keys
from partdemand.extraction.search import extract_categories
from partdemand.functions.urls import SHOP_URL
from partdemand.operators.ordering import first_per_key, last_per_key
from partdemand.operators.registry import distinct_names

CATEGORY_KEY = ["manufacturer", "category"]


def get_category_urls(
    categories: DataFrame, manufacturer: str | None = None
) -> DataFrame:
    """Return the distinct listing URLs, optionally filtered by manufacturer."""
    if manufacturer is not None:
        categories = categories.filter(F.col("manufacturer") == manufacturer)
    return categories.select("url").dropna().distinct()


def deduplicate_category_links(links: DataFrame) -> DataFrame:
    """Keep the first extracted link for each manufacturer and category."""
    return first_per_key(links, CATEGORY_KEY, ["seq", "link_no"]).drop("seq", "link_no")


def seen_categories(search_pages: DataFrame, base_url: str = SHOP_URL) -> DataFrame:
    return deduplicate_category_links(extract_categories(search_pages, base_url))


def new_categories(candidates: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the candidates whose (manufacturer, category) key is not stored yet."""
    return candidates.join(
        categories.select(*CATEGORY_KEY).distinct(), CATEGORY_KEY, "left_anti"
    )


def discover_categories(
    manufacturers: DataFrame,
    search_pages: DataFrame,
    categories: DataFrame,
    base_url: str = SHOP_URL,
) -> DataFrame:
    """Return the categories on the given manufacturers' search pages that are not stored yet."""
    parse_pages = partial(seen_categories, base_url=base_url)
    extracted = pages_for_keys(distinct_names(manufacturers), search_pages, parse_pages)
    return new_categories(extracted, categories)


def refresh_categories(
    categories: DataFrame, search_pages: DataFrame, base_url: str = SHOP_URL
) -> DataFrame:
    """Upsert extracted categories into the stored ones, returning one row per key with its `outcome`.

    A value missing from the page does not overwrite the stored one, and no category is deleted.
    """
    dedup_order = [F.desc_nulls_last("num_of_products"), F.asc_nulls_last("url")]
    values = F.struct("url", "num_of_products")
    stored = first_per_key(
        categories.dropna(subset=CATEGORY_KEY), CATEGORY_KEY, dedup_order
    )
    extracted = seen_categories(search_pages, base_url)
    return (
        stored.select(*CATEGORY_KEY, values.alias("stored"))
        .join(
            extracted.select(*CATEGORY_KEY, values.alias("seen")), CATEGORY_KEY, "full"
        )
        .withColumn("url", F.coalesce("seen.url", "stored.url"))
        .withColumn(
            "num_of_products",
            F.coalesce("seen.num_of_products", "stored.num_of_products"),
        )
        .withColumn(
            "outcome",
            F.when(F.isnull("stored"), "inserted")
            .when(F.isnull("seen"), "unseen")
            .when(values.eqNullSafe(F.col("stored")), "unchanged")
            .otherwise("updated"),
        )
        .drop("stored", "seen")
    )


def category_coverage(categories: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Compare each listing's advertised product count with the count in its latest load."""
    advertised_counts = (
        categories.dropna(subset="url")
        .groupBy("url")
        .agg(F.max("num_of_products").alias("advertised"))
    )
    load_counts = catalog_rows.groupBy(
        F.col("listing_url").alias("url"), F.col("loaded_at").alias("last_loaded_at")
    ).agg(F.count_distinct("product_id").alias("stored_products"))
    return (
        advertised_counts.join(
            last_per_key(load_counts, ["url"], ["last_loaded_at"]), "url", "left"
        )
        .fillna({"stored_products": 0})
        .selectExpr(
            "*",
            "advertised - stored_products AS shortfall",
            "if(advertised > 0, stored_products / advertised, NULL) AS coverage",
        )
    )
