"""Update ratings, stock and the inventory incrementally from streaming marketplace data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partdemand.functions.text import is_non_empty
from partdemand.jobs.inventory import inventory_csv
from partdemand.operators import inventory, scoring
from partdemand.operators.offers import (
    current_offers,
    fill_default_manufacturer,
    is_offer,
    get_latest_visit_rows,
)
from partdemand.sources import schemas, upserts
from partdemand.sources.store import Store
from partdemand.streaming.runner import start

_PART_KEY = ["part_id"]
_POINTS_DDL = (
    "points array<struct<search_date date, searches bigint, captured_at timestamp_ntz>>"
)


def stream_inventory(
    watchlist: DataFrame,
    offers: DataFrame,
    demand: DataFrame,
    as_of: date,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a part's rated offers to the CSV output when the part is first requested.

    Offers are rated once per `as_of` and written to a static Parquet table, partitioned by shard
    and reused on restart. Each batch is joined with only the shards that contain its parts.
    """
    spark = watchlist.sparkSession
    csv_store = inventory_csv(spark, output)
    offer_store = upserts.sharded_store(
        spark, f"{output}/rated_offers/{as_of}", schemas.INVENTORY
    )
    rated_offers = inventory.attach_rating(
        current_offers(offers), scoring.compute_ratings(demand, as_of)
    )
    upserts.extend(offer_store, rated_offers, _PART_KEY, batch=0)
    stored_offers = offer_store.read().withColumn("as_of", F.lit(as_of))
    first_requests = (
        watchlist.select("part_id").filter(is_non_empty("part_id")).dropDuplicates()
    )

    def write_batch(parts: DataFrame, batch_id: int) -> None:
        csv_store.append(
            upserts.filter_by_keys(stored_offers, parts, _PART_KEY), batch_id
        )

    return start(first_requests, csv_store, write_batch, every)


def _score_store(spark: SparkSession, output: str) -> Store:
    return upserts.sharded_store(
        spark, f"{output}/demand_scores", f"{schemas.SCORES}, {_POINTS_DDL}"
    )


def stream_demand_scores(
    demand: DataFrame, as_of: date, output: str, every: str | None = None
) -> StreamingQuery:
    """Recompute scores for the parts with new or corrected data points in each batch.

    Each part's row stores its six months of data points, so no batch rescans the raw history.
    """
    store = _score_store(demand.sparkSession, output)
    in_window = F.col("search_date").between(scoring.window_starts(as_of)["6m"], as_of)

    def write_batch(points: DataFrame, batch_id: int) -> None:
        existing_points = upserts.read_latest_for_keys(store, points, _PART_KEY).select(
            "part_id", F.inline("points")
        )
        series = scoring.build_daily_series(points.unionByName(existing_points))
        timelines = scoring.build_timelines(series, extra=["captured_at"])
        upserts.upsert(store, scoring.with_score(timelines, as_of), _PART_KEY, batch_id)

    return start(demand.filter(in_window), store, write_batch, every)


def read_demand_scores(spark: SparkSession, output: str) -> DataFrame:
    scores = _score_store(spark, output).read_batches().drop("points")
    return upserts.latest(scores, _PART_KEY)


def _stock_store(spark: SparkSession, output: str) -> Store:
    return upserts.sharded_store(spark, f"{output}/latest_visits", schemas.OFFERS)


def stream_current_stock(
    offers: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the rows of each part's latest visit, replacing all rows from earlier visits.

    Heading rows are retained because they are the only record of a visit that found no stock. They
    prevent an older, late-arriving visit from restoring stale offers.
    """
    store = _stock_store(offers.sparkSession, output)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        latest_visits = get_latest_visit_rows(
            df.unionByName(upserts.read_latest_for_keys(store, df, _PART_KEY))
        )
        upserts.upsert(store, latest_visits.distinct(), _PART_KEY, batch_id)

    return start(offers, store, write_batch, every)


def read_current_stock(spark: SparkSession, output: str) -> DataFrame:
    visits = upserts.latest(_stock_store(spark, output).read_batches(), _PART_KEY)
    stock = fill_default_manufacturer(visits.filter(is_offer()))
    return stock.select(
        "part_id", "row_no", "captured_at", "quantity", "mfg", "company", "country"
    )
