"""Queries that build the catalog, track its changes and join it with marketplace data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.functions.urls import SHOP_URL
from partdemand.jobs import catalog as catalog_jobs
from partdemand.jobs import documents
from partdemand.operators import catalog, catalog_demand, cleaning, identity
from partdemand.operators.offers import current_offers
from partdemand.operators.scoring import compute_ratings
from partdemand.plans.defaults import AS_OF, MANUFACTURER
from partdemand.sources import schemas
from partdemand.sources.catalog_documents import DOCUMENT_ID, to_documents
from partdemand.sources.scratch import materialize, new_scratch_path
from partdemand.sources.store import Store, publish
from partdemand.sources.tables import Tables


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("catalog_rows")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog of all complete listings in the stored categories."""
    return catalog_jobs.build_catalog(
        Tables(spark, data_dir), new_scratch_path(spark, "catalog")
    )


def build_manufacturer_catalog(
    spark: SparkSession, data_dir: str, manufacturer: str = MANUFACTURER
) -> DataFrame:
    """Write and return the catalog for one manufacturer's categories."""
    output_path = new_scratch_path(spark, "catalog")
    return catalog_jobs.build_catalog(
        Tables(spark, data_dir), output_path, manufacturer
    )


def resume_catalog_build(
    spark: SparkSession, data_dir: str, stopped_at: str = f"{AS_OF} 12:00:00"
) -> DataFrame:
    """Build the catalog up to `stopped_at`, resume it, and return the listings each run wrote."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "catalog")
    catalog_jobs.build_catalog(tables, output_path, captured_before=stopped_at)
    catalog_jobs.build_catalog(tables, output_path)
    return catalog_jobs.stored_listings(spark, output_path)


def append_catalog_run(
    spark: SparkSession, data_dir: str, base_url: str = SHOP_URL
) -> DataFrame:
    """Append the captured crawl to the existing catalog loads and return all loads."""
    output_path = new_scratch_path(spark, "catalog")
    return catalog_jobs.append_catalog_run(
        Tables(spark, data_dir), output_path, base_url
    )


def _split_loads(loads: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("loaded_at") < F.lit(day).cast("timestamp_ntz")
    return loads.filter(is_before_cutoff), loads.filter(~is_before_cutoff)


def append_catalog_loads(
    spark: SparkSession, data_dir: str, new_from: date = date(2021, 5, 1)
) -> DataFrame:
    """Write the loads to an append-only archive in two batches, split at `new_from`."""
    archive = Store(
        spark, new_scratch_path(spark, "catalog-archive"), schemas.CATALOG_ROWS
    )
    for loads in _split_loads(_read_loads(spark, data_dir), new_from):
        archive.append(loads)
    return archive.read()


def upsert_catalog(
    spark: SparkSession, data_dir: str, new_from: date = date(2021, 5, 1)
) -> DataFrame:
    """Write a current catalog from loads before `new_from`, upsert the rest and return it."""
    output_path = new_scratch_path(spark, "catalog")
    initial_loads, new_loads = _split_loads(_read_loads(spark, data_dir), new_from)
    catalog_jobs.upsert_catalog(initial_loads, output_path)
    return catalog_jobs.upsert_catalog(new_loads, output_path)


def publish_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: publish loads as JSON, stop during the last month, then rerun.

    Returns the final documents, flagging those that were visible to readers after the interruption.
    """
    loads = _read_loads(spark, data_dir)
    output_path = new_scratch_path(spark, "documents")
    last_month = max(documents.get_load_months(loads), default=AS_OF)
    documents.publish_catalog_documents(loads, output_path, before_month=last_month)
    store = documents.document_store(spark, output_path)
    partial_batch = to_documents(
        documents.filter_by_load_month(loads, last_month)
    ).sample(0.5, seed=0)
    store.write_attempt(partial_batch, documents.month_to_batch_id(last_month))
    visible_docs = materialize(
        store.read().selectExpr(*DOCUMENT_ID, "true AS seen_after_stop"), "seen"
    )

    published = documents.publish_catalog_documents(loads, output_path)
    return published.join(visible_docs, DOCUMENT_ID, "left").fillna(
        {"seen_after_stop": False}
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded price as text and, if it is a plain number, as a double."""
    prices = _read_loads(spark, data_dir).select(
        *catalog.PRODUCT_KEY, "loaded_at", "price_text"
    )
    return cleaning.parse_prices(prices.distinct())


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each product's price and status."""
    return catalog.build_price_history(_read_loads(spark, data_dir))


def catalog_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each listing's latest load."""
    return catalog.diff_latest_loads(_read_loads(spark, data_dir))


def supplier_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's monthly like-for-like price change."""
    return catalog.compute_price_index(_read_loads(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles of each supplier's current products."""
    return catalog.compute_price_quantiles(_read_loads(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that refer to the same product across renames and listings."""
    return identity.product_identity_groups(_read_loads(spark, data_dir))


def watchlist_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist of parts to rate from the catalog's part numbers."""
    watchlist = Tables(spark, data_dir).read("watchlist")
    return catalog_demand.watchlist_from_catalog(
        _read_loads(spark, data_dir), watchlist
    )


def rated_catalog(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write and return the current catalog with each product's rating and broker stock."""
    tables = Tables(spark, data_dir)
    rated_products = catalog_demand.rated_catalog(
        tables.read("catalog_rows"),
        compute_ratings(tables.read("demand"), as_of),
        current_offers(tables.read("offers")),
    )
    return publish(rated_products, new_scratch_path(spark, "rated-catalog"))


def hottest_parts_per_category(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top three parts by demand rating in each category."""
    tables = Tables(spark, data_dir)
    return catalog_demand.hottest_parts_per_category(
        tables.read("categories"),
        _read_loads(spark, data_dir),
        compute_ratings(tables.read("demand"), as_of),
    )


def manufacturer_demand_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate demand for catalog models by supplier and status, with subtotals."""
    ratings = compute_ratings(Tables(spark, data_dir).read("demand"), as_of)
    return catalog_demand.manufacturer_demand_rollup(
        _read_loads(spark, data_dir), ratings
    )


def retirement_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change in searches for each retired model with the market-wide change."""
    demand = Tables(spark, data_dir).read("demand")
    return catalog_demand.compute_retirement_demand_shift(
        _read_loads(spark, data_dir), demand
    )
