"""Rate watchlist parts and append their offers to the inventory CSV directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.jobs.market_tables import open_market
from partdemand.operators import inventory, scoring
from partdemand.sources.inventory_csv import InventoryCsv
from partdemand.sources.scratch import materialize
from partdemand.sources.store import publish
from partdemand.sources.tables import Tables


def inventory_csv(spark: SparkSession, output: str) -> InventoryCsv:
    return InventoryCsv(spark, f"{output}/inventory")


def append_inventory_csv(rated_offers: DataFrame, as_of: date, output: str) -> None:
    """Append rated offers, skipping parts already written for the `as_of` date."""
    csv_store = inventory_csv(rated_offers.sparkSession, output)
    new_offers = rated_offers.join(
        csv_store.written_parts(as_of), "part_id", "left_anti"
    )
    csv_store.append(new_offers.withColumn("as_of", F.lit(as_of)))


def rate_inventory(
    tables: Tables, parts: DataFrame, as_of: date, output: str, months: int = 12
) -> DataFrame:
    """Rate parts using the `offers` and `demand` tables, then write and return their offers."""
    offers = tables.read("offers")
    demand = tables.read("demand")
    return _export_and_report(
        inventory.rate_inventory(parts, offers, demand, as_of, months), as_of, output
    )


def rate_stored_market(
    parts: DataFrame, as_of: date, output: str, buckets: int | None = None
) -> DataFrame:
    """Rate parts using the tables written by `store_market`, then write and return their offers."""
    market = open_market(parts.sparkSession, output, buckets)
    return _export_and_report(market.rate_inventory(parts, as_of), as_of, output)


def rate_inventory_from_pages(
    tables: Tables, parts: DataFrame, as_of: date, output: str, months: int = 12
) -> DataFrame:
    """Rate parts using their captured pages, then write and return their offers."""
    offer_pages = tables.pages("offers")
    chart_pages = tables.pages("chart")
    rated_offers = inventory.rate_inventory_from_pages(
        parts, offer_pages, chart_pages, as_of, months
    )
    return _export_and_report(rated_offers, as_of, output)


def _export_and_report(rated_offers: DataFrame, as_of: date, output: str) -> DataFrame:
    """Append the offers to the CSV directory and publish the run's `hot_parts` report."""
    rated_offers = materialize(rated_offers, "inventory")
    append_inventory_csv(rated_offers, as_of, output)
    publish(
        inventory.get_rated_parts(rated_offers.filter(scoring.is_hot())),
        f"{output}/hot_parts",
    )
    return rated_offers
