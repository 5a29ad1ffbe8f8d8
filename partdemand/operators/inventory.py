"""Build the inventory: current offers for watched parts, enriched with demand ratings."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.charts import chart_points
from partdemand.extraction.offers import extract_offers
from partdemand.extraction.pages import pages_for_keys
from partdemand.functions.text import is_non_empty
from partdemand.operators import scoring
from partdemand.operators.joins import lookup, prefilter
from partdemand.operators.offers import (
    current_offers,
    fill_default_manufacturer,
    is_offer,
)
from partdemand.sources.scratch import materialize

INVENTORY_COLUMNS = (
    "quantity",
    "mfg",
    "company",
    "country",
    "rating",
    "part_id",
    "row_no",
)


def get_watched_parts(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-empty part numbers on the watchlist."""
    return watchlist.select("part_id").filter(is_non_empty("part_id")).distinct()


def offers_for_parts(watchlist: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Return the current offers for watched parts. Repeated requests do not duplicate offers.

    Only one visit per part remains before the join, so it can reuse the existing partitioning.
    """
    return current_offers(result_rows).join(get_watched_parts(watchlist), "part_id")


def attach_rating(offers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join each part's rating onto its offers; `rating` is null for unrated parts."""
    return lookup(offers, ratings.select("part_id", "rating"), "part_id", "left")


def rate_inventory(
    watchlist: DataFrame,
    offers: DataFrame,
    demand: DataFrame,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Build the inventory from the stored tables, scoring only watched parts that are in stock."""
    (offers,) = prefilter([offers], get_watched_parts(watchlist), "part_id")
    watched_offers = materialize(offers_for_parts(watchlist, offers), "watched-offers")
    ratings = scoring.compute_ratings_for_parts(
        watched_offers.select("part_id").distinct(), demand, as_of, months
    )
    return attach_rating(watched_offers, ratings).select(*INVENTORY_COLUMNS)


def rate_inventory_from_pages(
    watchlist: DataFrame,
    offer_pages: DataFrame,
    chart_pages: DataFrame,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Build the inventory from each watched part's latest captured offer page and chart.

    A part whose latest offer page failed has no offers, so its chart is skipped.
    """
    latest_visits = _get_latest_captures(get_watched_parts(watchlist), offer_pages)
    result_rows = pages_for_keys(latest_visits, offer_pages, extract_offers)
    offers = materialize(
        fill_default_manufacturer(result_rows.filter(is_offer())), "watched-offers"
    )
    latest_charts = _get_latest_captures(
        offers.select("part_id").distinct(), chart_pages
    )
    score_pages = partial(_score_chart_pages, as_of=as_of, months=months)
    ratings = pages_for_keys(latest_charts, chart_pages, score_pages)
    return attach_rating(offers, ratings).select(*INVENTORY_COLUMNS)


def _get_latest_captures(parts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the `part_id` and `seq` of each part's latest page without reading any HTML."""
    latest_captures = pages.groupBy(F.col("page_key").alias("part_id")).agg(
        F.max("seq").alias("seq")
    )
    return materialize(latest_captures.join(parts, "part_id"), "last-captures")


def _score_chart_pages(chart_pages: DataFrame, as_of: date, months: int) -> DataFrame:
    """Compute the rating for each distinct page. Dates repeated in a chart are not deduplicated.

    A page contains a complete chart, so it is scored map-side and only the rating is shuffled.
    """
    start_date = scoring.history_start(as_of, months)
    points = F.filter(
        chart_points("html"), lambda point: point["search_date"] >= start_date
    )
    parsed_charts = chart_pages.select(
        F.col("page_key").alias("part_id"), "seq", F.sort_array(points).alias("points")
    )
    return (
        scoring.with_score(parsed_charts, as_of)
        .select("part_id", "seq", "rating")
        .distinct()
    )


def union_inventory(**batches: DataFrame) -> DataFrame:
    """Union the named inventories by column name, tagging each row with its `batch`."""
    tagged_batches = [
        df.select(F.lit(name).alias("batch"), "*") for name, df in batches.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), tagged_batches)


def hot_parts(
    ratings: DataFrame,
    watchlist: DataFrame,
    offers: DataFrame,
    threshold: float = scoring.HOT_RATING,
) -> DataFrame:
    """Return the parts rated above the threshold, with a `watched` flag and `offer_count`."""
    watched_parts = watchlist.selectExpr("part_id", "true AS watched").distinct()
    offer_counts = offers.groupBy("part_id").agg(F.count("*").alias("offer_count"))
    return (
        ratings.filter(scoring.is_hot(threshold=threshold))
        .join(watched_parts, "part_id", "left")
        .join(offer_counts, "part_id", "left")
        .fillna({"watched": False, "offer_count": 0})
    )


def get_rated_parts(inventory: DataFrame) -> DataFrame:
    """Return the rated parts in an inventory, each with its `offer_count`."""
    return (
        inventory.groupBy("part_id")
        .agg(F.max("rating").alias("rating"), F.count("*").alias("offer_count"))
        .filter("rating IS NOT NULL")
    )


def hottest_parts(parts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` highest-rated parts, ranked in `place`, breaking ties by part number."""
    value_columns = [name for name in parts.columns if name != "part_id"]
    ranking = F.sort_array(
        F.collect_list(F.struct("coldness", "part_id", *value_columns))
    )
    return (
        parts.withColumn("coldness", -scoring.round_rating())
        .orderBy("coldness", "part_id")
        .limit(top_n)
        .agg(ranking.alias("ranking"))
        .selectExpr("posexplode(ranking) AS (position, part)")
        .selectExpr(
            "part.part_id",
            "position + 1 AS place",
            *(f"part.{name}" for name in value_columns),
        )
    )
