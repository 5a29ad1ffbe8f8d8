"""Queries on watchlist requests and the rated offers for the requested parts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.jobs import full_run
from partdemand.jobs import inventory as inventory_jobs
from partdemand.jobs.market_tables import store_market, open_market
from partdemand.operators import cleaning, fulfilment, inventory, requests
from partdemand.operators.joins import prefilter
from partdemand.operators.offers import current_offers
from partdemand.operators.rating_quality import month_ends_before, score_as_of_dates
from partdemand.operators.scoring import compute_ratings
from partdemand.plans.defaults import AS_OF
from partdemand.sources.scratch import materialize, new_scratch_path
from partdemand.sources.tables import Tables


def parse_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's JSON parameters, returning nulls for malformed input."""
    return requests.parse_request_params(Tables(spark, data_dir).read("watchlist"))


def check_request_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's parameters are valid JSON and list the top-level keys."""
    request_params = (
        Tables(spark, data_dir)
        .read("watchlist")
        .select("request_id", "params")
        .distinct()
    )
    keys_expr = "map_keys(try_variant_get(params, '$', 'map<string, variant>'))"
    return cleaning.parse_json_column(request_params, "params").selectExpr(
        "request_id",
        "params IS NOT NULL AS is_json",
        f"array_join(sort_array({keys_expr}), ',') AS members",
    )


def match_watchlist_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requested part numbers to catalog models, ignoring case, spacing and punctuation."""
    tables = Tables(spark, data_dir)
    return requests.match_to_catalog(
        tables.read("watchlist"), tables.read("catalog_rows")
    )


def suggest_part_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog models at edit distance 1 from each unknown requested part number."""
    tables = Tables(spark, data_dir)
    return requests.suggest_part_numbers(
        tables.read("watchlist"), tables.read("catalog_rows")
    )


def plan_next_visits(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Select the watchlist parts for the next marketplace crawl, with a reason for each."""
    watchlist, offers, demand = map(
        Tables(spark, data_dir).read, ("watchlist", "offers", "demand")
    )
    return fulfilment.plan_next_visits(
        watchlist, offers, compute_ratings(demand, as_of), as_of
    )


def offers_for_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offers for watchlist parts."""
    tables = Tables(spark, data_dir)
    return inventory.offers_for_parts(tables.read("watchlist"), tables.read("offers"))


def attach_rating(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the bucketed market tables and use them to join part ratings to current offers."""
    output_path = new_scratch_path(spark, "market")
    store_market(Tables(spark, data_dir), as_of, output_path)
    return open_market(spark, output_path).rated_offers(as_of)


def rate_inventory(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return the rated offers for watchlist parts, using the stored tables."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "inventory")
    return inventory_jobs.rate_inventory(
        tables, tables.read("watchlist"), as_of, output_path
    )


def rate_inventory_from_pages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return the rated offers for watchlist parts, using the captured pages."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "inventory")
    return inventory_jobs.rate_inventory_from_pages(
        tables, tables.read("watchlist"), as_of, output_path
    )


def append_inventory_csv(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Append offers rated at the prior month end and at `as_of` to a CSV directory and read it."""
    demand = Tables(spark, data_dir).read("demand")
    output_path = new_scratch_path(spark, "inventory")
    offers = materialize(offers_for_parts(spark, data_dir), "watched-offers")
    (demand,) = prefilter([demand], offers.select("part_id").distinct(), "part_id")
    rating_dates = [*month_ends_before(as_of, 1), as_of]
    scores = score_as_of_dates(demand, rating_dates, as_of).select(
        "part_id", "as_of", "rating"
    )
    scores = materialize(scores, "scores")
    for rating_date in rating_dates:
        rated_offers = inventory.attach_rating(
            offers, scores.filter(F.col("as_of") == rating_date)
        )
        inventory_jobs.append_inventory_csv(rated_offers, rating_date, output_path)
    return inventory_jobs.inventory_csv(spark, output_path).read().drop("as_of")


def union_inventory(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Union the rated inventories built from the stored tables and from the captured pages."""
    tables = Tables(spark, data_dir)
    watchlist, offers, demand = map(tables.read, ("watchlist", "offers", "demand"))
    return inventory.union_inventory(
        tables=inventory.rate_inventory(watchlist, offers, demand, as_of),
        pages=inventory.rate_inventory_from_pages(
            watchlist, tables.pages("offers"), tables.pages("chart"), as_of
        ),
    )


def hot_parts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return all hot parts with a watchlist flag and their current offer count."""
    watchlist, offers, demand = map(
        Tables(spark, data_dir).read, ("watchlist", "offers", "demand")
    )
    return inventory.hot_parts(
        compute_ratings(demand, as_of), watchlist, current_offers(offers)
    )


def hottest_parts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, count: int = 20
) -> DataFrame:
    """Return the top `count` in-stock watchlist parts by rating."""
    stocked_parts = offers_for_parts(spark, data_dir).select("part_id").distinct()
    ratings = compute_ratings(Tables(spark, data_dir).read("demand"), as_of)
    return inventory.hottest_parts(ratings.join(stocked_parts, "part_id"), count)


def hottest_parts_from_pages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, count: int = 20
) -> DataFrame:
    """Run discovery, catalog build and rating on captured pages and return the top-rated parts."""
    output_path = new_scratch_path(spark, "full-run")
    return full_run.find_hottest_parts(
        Tables(spark, data_dir), as_of, output_path, count
    )
