"""Backfills: each replays stored tables through a streaming job and returns its final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from partdemand.jobs.inventory import inventory_csv
from partdemand.plans.defaults import AS_OF
from partdemand.sources.scratch import new_scratch_path
from partdemand.sources.tables import Tables
from partdemand.streaming import catalog, market, monitoring
from partdemand.streaming.runner import replay

# Parsing is expensive, so split even small page batches into multiple files for parallelism.
_PAGE_FILES_PER_BATCH = 6


def _replay_pages(tables: Tables, kind: str) -> DataFrame:
    return replay(
        tables,
        "snapshots",
        where=f"kind = '{kind}'",
        files_per_batch=_PAGE_FILES_PER_BATCH,
    )


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from listings that completed without timing out."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    pages = _replay_pages(tables, "listing")
    catalog.stream_catalog(
        pages, tables.read("categories"), output_path
    ).awaitTermination()
    return catalog.read_catalog(spark, output_path)


def stream_listing_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that timed out (no new page for two minutes), with their resume URLs."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    pages = replay(tables, "snapshots", files_per_batch=_PAGE_FILES_PER_BATCH)
    catalog.stream_listing_timeouts(
        pages, tables.read("categories"), output_path
    ).awaitTermination()
    return catalog.read_recrawl_queue(spark, output_path)


def stream_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new categories discovered in the search page stream."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    pages = _replay_pages(tables, "search")
    lookup_tables = tables.read("manufacturers"), tables.read("categories")
    catalog.stream_new_categories(pages, *lookup_tables, output_path).awaitTermination()
    return catalog.new_category_store(spark, output_path).read()


def stream_inventory(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Append each requested part's rated offers to the CSV sink and return its contents."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    market.stream_inventory(
        replay(tables, "watchlist"),
        tables.read("offers"),
        tables.read("demand"),
        as_of,
        output_path,
    ).awaitTermination()
    return inventory_csv(spark, output_path).read().drop("as_of")


def stream_demand_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Replay all chart points, including corrections, and return the final demand scores."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    market.stream_demand_scores(
        replay(tables, "demand"), as_of, output_path
    ).awaitTermination()
    return market.read_demand_scores(spark, output_path)


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all visits and return the current offers for each part."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    market.stream_current_stock(
        replay(tables, "offers"), output_path
    ).awaitTermination()
    return market.read_current_stock(spark, output_path)


def stream_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day sliding windows in which a part was requested at least three times."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    monitoring.stream_request_windows(
        replay(tables, "watchlist"), output_path
    ).awaitTermination()
    return monitoring.read_request_windows(spark, output_path)


def stream_capture_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's page captures using a two-minute inactivity gap."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    pages = replay(tables, "snapshots", where="kind = 'listing'")
    monitoring.stream_capture_sessions(pages, output_path).awaitTermination()
    return monitoring.read_capture_sessions(spark, output_path)


def stream_request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the visit that fulfilled it within ten minutes, if any."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    monitoring.stream_request_fulfilment(
        replay(tables, "watchlist"), replay(tables, "offers"), output_path
    ).awaitTermination()
    return monitoring.read_request_fulfilment(spark, output_path)
