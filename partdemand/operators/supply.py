"""Analyze broker inventory. Functions expect cleaned offers unless stated otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.functions.dates import time_slot
from partdemand.functions.text import is_non_empty
from partdemand.operators import scoring
from partdemand.operators.joins import lookup
from partdemand.operators.offers import UNKNOWN_MFG, VISIT_KEY, clean_offers, with_units
from partdemand.operators.ordering import first_per_key, with_previous


def scarce_hot_parts(
    ratings: DataFrame,
    offers: DataFrame,
    max_brokers: int = 2,
    dominant_percent: int = 80,
) -> DataFrame:
    """Return hot parts that have few brokers or whose stock is concentrated in one broker."""
    stock_stats = (
        with_units(offers)
        .groupBy("part_id", "company")
        .agg(F.sum("units").alias("held"))
        .groupBy("part_id")
        .agg(
            F.count("*").alias("brokers"),
            F.sum("held").alias("units"),
            F.max("held").alias("top"),
        )
    )
    country_counts = offers.groupBy("part_id").agg(
        F.count_distinct("country").alias("countries")
    )
    is_concentrated = F.col("top").cast("decimal(19, 0)") * 100 >= (
        F.col("units").cast("decimal(19, 0)") * dominant_percent
    )
    return (
        ratings.filter(scoring.is_hot())
        .join(stock_stats.join(country_counts, "part_id"), "part_id", "left")
        .fillna(0, ["brokers", "countries", "units"])
        .filter(
            (F.col("brokers") <= max_brokers) | (is_concentrated & (F.col("units") > 0))
        )
        .selectExpr(
            "part_id",
            "rating",
            "brokers",
            "countries",
            "units",
            "try_divide(top, units) AS top_broker_share",
        )
    )


def supply_cube(offers: DataFrame) -> DataFrame:
    """Count offers, parts, brokers and units by country, by manufacturer, by both and overall."""
    grain = F.get(
        F.lit(["both", "country", "mfg", "total"]), F.grouping_id().cast("int")
    )
    return (
        with_units(offers)
        .cube("country", "mfg")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("offer_count"),
            F.count_distinct("part_id").alias("part_count"),
            F.count_distinct("company").alias("brokers"),
            F.sum("units").alias("units"),
        )
        .select(
            "grain", "country", "mfg", "offer_count", "part_count", "brokers", "units"
        )
    )


def stock_changes(raw_offers: DataFrame) -> DataFrame:
    """Return changes in each broker's stock of a part between consecutive visits.

    Expects raw result rows, because a visit with no offers marks all stock as withdrawn.
    """
    visits = raw_offers.select(*VISIT_KEY).distinct()
    hour_bucket = time_slot("captured_at", 3600)
    # Each visit is the new side of its own comparison and the old side of the next one.
    comparison_sides = (
        with_previous(visits, ["part_id"], ["captured_at"], hour_bucket, "captured_at")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "part_id",
            "captured_at AS compared_at",
            "stack(2, previous, false, captured_at, true) AS (captured_at, is_new)",
        )
    )
    change_type = (
        F.when(F.isnull("old_units"), "listed")
        .when(F.isnull("new_units"), "withdrawn")
        .when(F.expr("new_units > old_units"), "up")
        .otherwise("down")
    )
    return (
        with_units(clean_offers(raw_offers))
        .join(comparison_sides, list(VISIT_KEY))
        .groupBy("part_id", F.col("compared_at").alias("captured_at"), "company")
        .agg(
            F.expr("sum(units) FILTER (WHERE NOT is_new) AS old_units"),
            F.expr("sum(units) FILTER (WHERE is_new) AS new_units"),
        )
        .filter("NOT old_units <=> new_units")
        .withColumn("change_type", change_type)
    )


def get_latest_suppliers(catalog_rows: DataFrame) -> DataFrame:
    """Return the latest non-empty catalog `supplier` for each `part_id`."""
    suppliers = catalog_rows.filter(is_non_empty("supplier")).selectExpr(
        "product_model AS part_id", "supplier", "loaded_at"
    )
    return first_per_key(
        suppliers, ["part_id"], [F.desc("loaded_at"), "supplier"]
    ).drop("loaded_at")


def fill_missing_manufacturers(offers: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Propose manufacturers for offers missing one, from the catalog or else by broker vote."""
    is_unknown_mfg = F.col("mfg") == UNKNOWN_MFG
    votes = (
        offers.filter(~is_unknown_mfg)
        .groupBy("part_id", F.col("mfg").alias("favourite"))
        .agg(F.count_distinct("company").alias("votes"))
    )
    most_common_mfgs = first_per_key(votes, ["part_id"], [F.desc("votes"), "favourite"])
    proposals = get_latest_suppliers(catalog_rows).join(
        most_common_mfgs, "part_id", "full"
    )
    basis = (
        F.when(F.isnotnull("supplier"), "catalog")
        .when(F.isnotnull("favourite"), "offers")
        .otherwise("none")
    )
    return lookup(offers.filter(is_unknown_mfg), proposals, "part_id", "left").select(
        "part_id",
        "row_no",
        "company",
        F.coalesce("supplier", "favourite").alias("proposed_mfg"),
        basis.alias("basis"),
    )


def estimate_market_breadth(offers: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct parts and brokers per country, by month and overall (period 'all').

    The estimates come from HyperLogLog sketches; 14 bits give a standard error below 1%.
    """
    month = F.left(
        F.col("captured_at").cast("date").cast("string"), F.lit(len("2021-06"))
    )
    part_count, broker_count = (
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), sketch_bits))
        for column in ("part_id", "company")
    )
    return (
        offers.withColumn("period_name", F.explode(F.array(month, F.lit("all"))))
        .groupBy("country", "period_name")
        .agg(
            F.count("*").alias("offer_count"),
            part_count.alias("part_count"),
            broker_count.alias("brokers"),
        )
    )
