"""Queries on brokers and their stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from partdemand.jobs import ingest, market
from partdemand.operators import aliases, brokers, offers, phantom, scoring, supply
from partdemand.operators.inventory import offers_for_parts
from partdemand.operators.recommendations import recommend_parts
from partdemand.plans.defaults import AS_OF
from partdemand.sources.scratch import new_scratch_path
from partdemand.sources.tables import Tables


def _read_raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("offers")


def _read_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.current_offers(_read_raw_offers(spark, data_dir))


def _read_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.clean_offers(_read_raw_offers(spark, data_dir))


def _compute_ratings(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return scoring.compute_ratings(Tables(spark, data_dir).read("demand"), as_of)


def default_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw offers, with empty manufacturers set to 'N/A'."""
    return offers.fill_default_manufacturer(
        _read_raw_offers(spark, data_dir).distinct()
    )


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the valid offers from all visits, quarantining incomplete rows."""
    return ingest.validate_offers(
        Tables(spark, data_dir), new_scratch_path(spark, "offers")
    )


def append_market_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Append captured offer and chart data to the stored tables and report the result per part."""
    output_path = new_scratch_path(spark, "market")
    return market.append_market_run(Tables(spark, data_dir), as_of, output_path, months)


def scarce_hot_parts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return high-demand parts with no supply or with supply concentrated in very few brokers."""
    return supply.scarce_hot_parts(
        _compute_ratings(spark, data_dir, as_of), _read_current_offers(spark, data_dir)
    )


def supply_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current stock by country, by manufacturer, by both and in total."""
    return supply.supply_cube(_read_current_offers(spark, data_dir))


def stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock changes between consecutive visits for each broker and part."""
    return supply.stock_changes(_read_raw_offers(spark, data_dir))


def fill_missing_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a manufacturer for each current offer that is missing one."""
    catalog_rows = Tables(spark, data_dir).read("catalog_rows")
    return supply.fill_missing_manufacturers(
        _read_current_offers(spark, data_dir), catalog_rows
    )


def approx_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct part and broker counts per country, by month and overall."""
    return supply.estimate_market_breadth(_read_offer_history(spark, data_dir))


def broker_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each broker's current total, high-demand and sole-source part counts."""
    return brokers.broker_scorecard(
        _read_current_offers(spark, data_dir), _compute_ratings(spark, data_dir, as_of)
    )


def broker_centrality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each broker's demand-weighted centrality in the broker-part graph."""
    return brokers.broker_centrality(
        _read_current_offers(spark, data_dir), _compute_ratings(spark, data_dir, as_of)
    )


def approx_dominant_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brokers that account for at least 0.5% of all historical offers."""
    return brokers.find_dominant_brokers(_read_offer_history(spark, data_dir))


def mirrored_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker pairs with near-duplicate part lists, which may indicate shared stock."""
    return brokers.find_similar_brokers(_read_offer_history(spark, data_dir))


def shortlist_brokers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cover the high-demand watchlist parts with a small set of brokers, assigning one per part."""
    watchlist_offers = offers_for_parts(
        *map(Tables(spark, data_dir).read, ("watchlist", "offers"))
    )
    return brokers.shortlist_brokers(
        watchlist_offers, _compute_ratings(spark, data_dir, as_of)
    )


def recommend_parts_to_brokers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend to each broker five high-demand parts that it lacks but similar brokers stock."""
    return recommend_parts(
        _read_current_offers(spark, data_dir), _compute_ratings(spark, data_dir, as_of)
    )


def resolve_manufacturer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manufacturer alias used by brokers to its registered manufacturer."""
    tables = Tables(spark, data_dir)
    return aliases.resolve_manufacturer_aliases(
        _read_offer_history(spark, data_dir),
        tables.read("manufacturers"),
        tables.read("catalog_rows"),
    )


def flag_phantom_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each current offer on indicators of phantom (nonexistent) stock."""
    catalog_rows = Tables(spark, data_dir).read("catalog_rows")
    return phantom.flag_phantom_stock(_read_raw_offers(spark, data_dir), catalog_rows)
