"""Ingest raw captures into stores and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.extraction import audit
from partdemand.extraction.pages import KINDS, PAGE_ID, with_outcome
from partdemand.functions.numbers import parse_units
from partdemand.operators import offers, scoring
from partdemand.operators.joins import prefilter
from partdemand.operators.ordering import last_per_key
from partdemand.operators.sizing import spread, estimate_task_count
from partdemand.sources import schemas, upserts
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store, publish
from partdemand.sources.tables import Tables

_POINT_KEY = ["part_id", "search_date"]


def ingest_snapshots(tables: Tables, output: str) -> DataFrame:
    """Append new valid pages to `snapshots`, partitioned by kind, and invalid ones to `quarantine`.

    Returns the pages of both stores with their `outcome`.
    """
    snapshot_store = Store(
        tables.spark, f"{output}/snapshots", schemas.SNAPSHOTS, partition_by=["kind"]
    )
    quarantine = Store(
        tables.spark, f"{output}/quarantine", f"{schemas.SNAPSHOTS}, outcome string"
    )
    pages = with_outcome(tables.read("snapshots"))
    is_valid = F.col("outcome") == "stored"
    for store, df in (
        (snapshot_store, pages.filter(is_valid)),
        (quarantine, pages.filter(~is_valid)),
    ):
        store.append_missing(df, PAGE_ID)
    return (
        snapshot_store.read()
        .withColumn("outcome", F.lit("stored"))
        .unionByName(quarantine.read())
    )


def check_captures(tables: Tables, output: str) -> DataFrame:
    """Write and return each page's truncation status, and write affected keys to `recapture`."""
    page_endings = publish(
        audit.detect_truncated_pages(tables.pages(*KINDS)), f"{output}/page_endings"
    )
    publish(audit.keys_to_recapture(page_endings), f"{output}/recapture")
    return page_endings


def audit_pages(tables: Tables, output: str) -> DataFrame:
    """Write and return `page_yield`: each page's usable record count and truncation status."""
    return publish(audit.audit_page_yield(tables.pages(*KINDS)), f"{output}/page_yield")


def validate_offers(tables: Tables, output: str) -> DataFrame:
    """Write the valid offers of all visits with parsed `units`, and incomplete rows separately."""
    raw_offers = tables.read("offers")
    publish(offers.incomplete_offers(raw_offers), f"{output}/incomplete_offers")
    valid_offers = offers.clean_offers(raw_offers).withColumn(
        "units", parse_units("quantity")
    )
    return publish(valid_offers, f"{output}/clean_offers")


def _history_store(spark: SparkSession, output: str) -> Store:
    return upserts.sharded_store(spark, f"{output}/demand_history", schemas.DEMAND)


def read_demand_history(spark: SparkSession, output: str) -> DataFrame:
    return upserts.latest(
        spread(_history_store(spark, output).read_batches(), _POINT_KEY), _POINT_KEY
    )


def merge_demand_history(demand: DataFrame, output: str) -> DataFrame:
    """Upsert chart points into the daily `demand_history` store and return the full history.

    The latest capture takes precedence regardless of arrival order, and only changed days are
    written. Rows without a date or a count are quarantined in `unusable_demand`.
    """
    spark = demand.sparkSession
    quarantine = Store(spark, f"{output}/unusable_demand", schemas.DEMAND)
    # Joining on a struct is null-safe. The merge hint prevents a broadcast based on file size.
    row_struct = F.struct(*quarantine.schema.names).alias("row")
    invalid_rows = (
        demand.filter(f"NOT ({scoring.IS_VALID_POINT})").select(row_struct).distinct()
    )
    new_invalid_rows = invalid_rows.join(
        quarantine.read().select(row_struct).hint("merge"), "row", "left_anti"
    )
    quarantine.append(new_invalid_rows.select("row.*"))
    history = _history_store(spark, output)
    upserts.upsert(history, _changed_points(history.read(), demand), _POINT_KEY)
    return read_demand_history(spark, output)


def _changed_points(history: DataFrame, demand: DataFrame) -> DataFrame:
    """Return the latest incoming point per part and day, if it is new or supersedes the stored one.

    Incoming and stored points are compared in a single shuffle.
    """
    parts = materialize(demand.select("part_id").distinct(), "charted-parts")
    (existing,) = prefilter(
        [upserts.prune_shards(history, parts, _POINT_KEY)], parts, "part_id"
    )
    incoming = demand.filter(scoring.IS_VALID_POINT).withColumn(
        "is_stored", F.lit(False)
    )
    points = existing.withColumn("is_stored", F.lit(True)).unionByName(incoming)
    points = spread(points, _POINT_KEY, estimate_task_count(existing, demand))
    latest_points = last_per_key(
        points, _POINT_KEY, ["captured_at", "searches", "is_stored"]
    )
    return latest_points.filter("NOT is_stored").drop("is_stored")
