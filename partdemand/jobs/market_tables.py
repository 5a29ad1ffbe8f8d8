"""Precomputed market tables for stock, daily demand and scores, bucketed by part.

The raw tables are skewed, so they are first deduplicated to one visit per part and one point per
part and day. Later queries use bucketed joins, so only the watchlist is shuffled. The upfront cost
pays off when several watchlists are rated against the same capture run.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.operators import inventory, scoring
from partdemand.operators.offers import OFFER_COLUMNS, current_offers
from partdemand.operators.sizing import spread, estimate_task_count
from partdemand.sources import schemas
from partdemand.sources.bucket_tables import BucketTable
from partdemand.sources.store import Store
from partdemand.sources.tables import Tables

BUCKETS = 8


@dataclass(frozen=True)
class Market:
    """Bucketed market tables under `folder`. Use `estimate_bucket_count` to choose `buckets`."""

    spark: SparkSession
    folder: str
    buckets: int = BUCKETS

    def store_offers(self, raw_offers: DataFrame) -> DataFrame:
        return self._offers().replace(current_offers(raw_offers))

    def store_demand(self, demand: DataFrame) -> DataFrame:
        partitioned_demand = spread(demand, ["part_id", "search_date"])
        return self._series().replace(scoring.build_daily_series(partitioned_demand))

    def store_scores(self, as_of: date, months: int = 12) -> DataFrame:
        """Score the stored demand. Each bucket is read, scored and written by one task."""
        start_date = F.greatest(
            scoring.history_start(as_of, months), scoring.window_starts(as_of)["6m"]
        )
        series = _read_stored_table(self._series()).filter(
            F.col("search_date").between(start_date, as_of)
        )
        return self._scores(as_of).replace(
            scoring.with_score(scoring.build_timelines(series), as_of)
        )

    def rated_offers(self, as_of: date) -> DataFrame:
        """Return every current offer with its part's rating, which is null for unrated parts."""
        ratings = _read_stored_table(self._scores(as_of)).select("part_id", "rating")
        return (
            _read_stored_table(self._offers())
            .select(*OFFER_COLUMNS)
            .join(ratings, "part_id", "left")
        )

    def stocked_demand(self) -> DataFrame:
        """Return the daily demand series for parts with at least one offer."""
        return _read_stored_table(self._series()).join(
            _read_stored_table(self._offers()), "part_id", "left_semi"
        )

    def rate_inventory(self, watchlist: DataFrame, as_of: date) -> DataFrame:
        """Return rated offers for the watchlist, repartitioning it to match the tables' buckets."""
        parts = inventory.get_watched_parts(watchlist).repartition(
            self.buckets, "part_id"
        )
        return (
            self.rated_offers(as_of)
            .join(parts, "part_id")
            .select(*inventory.INVENTORY_COLUMNS)
        )

    def _offers(self) -> BucketTable:
        return self._table("current_offers", schemas.OFFERS)

    def _series(self) -> BucketTable:
        return self._table(
            "daily_demand", "part_id string, search_date date, searches bigint"
        )

    def _scores(self, as_of: date) -> BucketTable:
        return self._table(f"scores/{as_of}", schemas.SCORES)

    def _table(self, name: str, schema: str) -> BucketTable:
        return BucketTable(
            self.spark, f"{self.folder}/{name}", schema, "part_id", self.buckets
        )


def estimate_bucket_count(offers: DataFrame, demand: DataFrame) -> int:
    """Scale the bucket count with the input size so that a single task can sort each bucket."""
    return max(estimate_task_count(offers, demand), BUCKETS)


def open_market(spark: SparkSession, output: str, buckets: int | None = None) -> Market:
    """Open the market tables under `output`, defaulting to the bucket count of the last write."""
    if buckets is None:
        (buckets,) = _layout_store(spark, output).read().first() or (BUCKETS,)
    return Market(spark, f"{output}/market", buckets)


def store_market(
    tables: Tables,
    as_of: date,
    output: str,
    months: int = 12,
    buckets: int | None = None,
) -> DataFrame:
    """Write new versions of the bucketed offers, demand and scores, and return the scores.

    If `buckets` is not given, it is estimated from the input size.
    """
    spark = tables.spark
    offers = tables.read("offers")
    demand = tables.read("demand")
    market = open_market(
        spark, output, buckets or estimate_bucket_count(offers, demand)
    )
    market.store_offers(offers)
    market.store_demand(demand)
    scores = market.store_scores(as_of, months)
    _layout_store(spark, output).replace(
        spark.range(1).select(F.lit(market.buckets).alias("buckets"))
    )
    return scores


def _layout_store(spark: SparkSession, output: str) -> Store:
    return Store(spark, f"{output}/market/layout", "buckets int")


def _read_stored_table(table: BucketTable) -> DataFrame:
    if table.last_batch() < 0:
        raise FileNotFoundError(
            f"{table.path} is not there yet. Store the market first."
        )
    return table.read()
