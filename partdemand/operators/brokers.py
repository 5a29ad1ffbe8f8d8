"""Broker profiles and relationships between brokers. All functions take cleaned offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.operators import scoring
from partdemand.operators.joins import lookup
from partdemand.operators.offers import with_units
from partdemand.operators.set_cover import greedy_cover
from partdemand.operators.set_similarity import find_similar_sets
from partdemand.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def stock_lists(offers: DataFrame) -> DataFrame:
    """Return the distinct (`company`, `part_id`) pairs."""
    return offers.select("company", "part_id").distinct()


def broker_scorecard(offers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each broker's offer, part, hot part and sole-source counts, units and main country."""
    broker_parts = stock_lists(offers)
    parts = (
        broker_parts.groupBy("part_id")
        .agg(F.count("*").alias("brokers"))
        .join(ratings, "part_id", "left")
    )
    part_counts = (
        lookup(broker_parts, parts, "part_id")
        .groupBy("company")
        .agg(
            F.count("*").alias("part_count"),
            F.count_if(scoring.is_hot()).alias("hot_part_count"),
            F.expr("count_if(brokers = 1) AS sole_source_parts"),
        )
    )
    offer_stats = (
        with_units(offers)
        .groupBy("company", "country")
        .agg(F.count("*").alias("offers"), F.sum("units").alias("units"))
        .groupBy("company")
        .agg(
            F.sum("offers").alias("offer_count"),
            F.sum("units").alias("units"),
            F.expr("min(struct(-offers, country)).country AS main_country"),
        )
    )
    return offer_stats.join(part_counts, "company").select(
        "company", "offer_count", *part_counts.columns[1:], "units", "main_country"
    )


def broker_centrality(
    offers: DataFrame,
    ratings: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank on the broker-part graph, with restarts weighted by part rating.

    Centralities sum to 1. If no stocked part has a positive rating, parts are weighted uniformly.
    """
    edges = materialize(stock_lists(offers), "stock-lists")
    parts = edges.groupBy("part_id").count().join(ratings, "part_id", "left")
    parts = materialize(
        parts.selectExpr(
            "part_id", "count AS brokers", "greatest(rating, 0D) AS rating"
        ),
        "weights",
    )
    total_rating, part_count = parts.agg(F.sum("rating"), F.count("*")).first()
    weight = (
        F.col("rating") / total_rating
        if total_rating
        else F.lit(1 / max(part_count, 1))
    )
    weight_shares = parts.select("part_id", (weight / F.col("brokers")).alias("share"))

    def propagate(shares: DataFrame, source: str, target: str) -> DataFrame:
        """Propagate each source's `share` to its targets, returning one row per edge."""
        return lookup(edges, shares, source).select(target, "share")

    brokers = materialize(
        propagate(weight_shares, "part_id", "company")
        .groupBy("company")
        .agg(F.count("*").alias("part_count"), F.sum("share").alias("centrality")),
        "centrality",
    )
    # A broker's restart contribution is constant across iterations, so compute it only once.
    restart_contributions = brokers.select(
        "company", F.col("centrality").alias("restarted")
    )
    centrality = F.sum("restarted") * restart_prob + F.sum("share") * (1 - restart_prob)
    for iteration in range(1, iterations):
        shares = brokers.selectExpr("company", "centrality / part_count AS share")
        shares_by_part = propagate(shares, "company", "part_id").groupBy("part_id")
        brokers = (
            propagate(
                shares_by_part.agg(F.avg("share").alias("share")), "part_id", "company"
            )
            .unionByName(restart_contributions, allowMissingColumns=True)
            .groupBy("company")
            .agg(F.count("share").alias("part_count"), centrality.alias("centrality"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            brokers = materialize(brokers, "centrality")
    return brokers


def find_dominant_brokers(offers: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the brokers that account for at least `min_share` of all offers.

    Counts are partially aggregated before the shuffle and cost no more than a sketch would, so
    `estimated_offers` is exact despite its name.
    """
    counts = materialize(offers.groupBy("company").count(), "offer-counts")
    return counts.select(
        "company",
        F.col("count").alias("estimated_offers"),
        counts.agg(F.sum("count")).scalar().alias("total_offers"),
    ).filter(F.expr("estimated_offers / total_offers") >= min_share)


def find_similar_brokers(
    offers: DataFrame, threshold: float = 0.7, min_parts: int = 5
) -> DataFrame:
    """Return all broker pairs whose part sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        stock_lists(offers).toDF("owner", "item"), threshold, min_parts
    )
    return pairs.toDF("company_a", "company_b", "shared_parts", "similarity")


def shortlist_brokers(offers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Use greedy set cover to select a small set of brokers covering every hot part on offer.

    Returns each part's `rating`, its number of `brokers` and the shortlisted `company`.
    """
    hot_parts = ratings.filter(scoring.is_hot())
    broker_parts = materialize(
        lookup(stock_lists(offers), hot_parts, "part_id"), "hot-stock"
    )
    parts = broker_parts.groupBy("part_id", "rating").agg(F.count("*").alias("brokers"))
    cover = greedy_cover(broker_parts.selectExpr("company AS owner", "part_id AS item"))
    return parts.join(
        cover.selectExpr("item AS part_id", "owner AS company"), "part_id"
    )
