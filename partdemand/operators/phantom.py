"""Detection of phantom stock: offers whose inventory probably does not exist.

There are no ground-truth labels, so the score is a weighted heuristic for ranking offers, not a
calibrated probability.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.numbers import parse_units
from partdemand.operators.catalog import get_current_products
from partdemand.operators.joins import lookup
from partdemand.operators.listing_rows import ACTIVE
from partdemand.operators.offers import current_offers, is_offer
from partdemand.sources.scratch import materialize

# The score that each signal produces on its own at full strength.
SIGNAL_WEIGHTS = {
    "outsized_lot": 0.9,
    "copied_lot": 0.7,
    "never_changes": 0.6,
    "vague_quantity": 0.3,
    "large_retired_lot": 0.3,
}

_LOT_KEY = ["part_id", "company", "quantity"]


def flag_phantom_stock(
    result_rows: DataFrame, catalog_rows: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each current offer with a `phantom_score` from 0 to 1, its features and `reasons`."""
    signals = {name: _clamp(strength) for name, strength in _signal_strengths().items()}
    genuine_score = reduce(
        mul, (1 - signals[name] * weight for name, weight in SIGNAL_WEIGHTS.items())
    )
    reasons = F.concat_ws(
        ",", *(F.when(signals[name] >= 0.5, name) for name in SIGNAL_WEIGHTS)
    )
    return (
        _build_offer_features(result_rows, catalog_rows)
        .select(
            "part_id",
            "row_no",
            "company",
            "quantity",
            "lot_copies",
            "visits_listed",
            "times_typical",
            "retired",
            reasons.alias("reasons"),
            F.round(1 - genuine_score, 6).alias("phantom_score"),
        )
        .withColumn("flagged", F.col("phantom_score") >= threshold)
    )


def _clamp(strength: Column) -> Column:
    return F.least(F.greatest(strength, F.lit(0.0)), F.lit(1.0))


def _signal_strengths() -> dict[str, Column]:
    # One of the brokers listing the same lot may own it. Multiples of 100 can also match by chance.
    duplication = F.expr("lot_copies / (lot_copies + 1) * if(units % 100 = 0, 0.5, 1)")
    # A lot that is unchanged on every visit becomes more suspicious as the visit count grows.
    staleness = F.expr(
        "(1 - pow(0.5, visits_listed - 1)) * pow(visits_listed / visits, 2)"
    )
    return {
        "outsized_lot": F.log10("times_typical") - 2,
        "copied_lot": duplication,
        "never_changes": staleness,
        "vague_quantity": F.isnull("units").cast("double"),
        "large_retired_lot": F.when(F.col("retired"), F.log10("times_typical") / 2),
    }


def _build_offer_features(result_rows: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    offers = current_offers(result_rows).select(*_LOT_KEY, "row_no")
    offers = materialize(
        offers.withColumn("units", parse_units("quantity")), "current-offers"
    )
    duplicate_counts = offers.groupBy("part_id", "units").agg(
        (F.count_distinct("company") - 1).alias("lot_copies")
    )
    lot_visit_counts = (
        result_rows.filter(is_offer())
        .groupBy(*_LOT_KEY)
        .agg(F.count_distinct("captured_at").alias("visits_listed"))
    )
    return (
        offers.transform(lookup, duplicate_counts, ["part_id", "units"], "left")
        .transform(lookup, lot_visit_counts, _LOT_KEY)
        .transform(
            lookup, _build_part_profiles(offers, result_rows, catalog_rows), "part_id"
        )
        .fillna({"lot_copies": 0, "retired": False})
        .withColumn("times_typical", F.try_divide("units", "typical_units"))
    )


def _build_part_profiles(
    offers: DataFrame, result_rows: DataFrame, catalog_rows: DataFrame
) -> DataFrame:
    """Return each part's `typical_units`, `visits` and `retired` (all its products inactive)."""
    median = F.percentile_approx("units", 0.5)
    # Fewer than three lots is too small a sample, so fall back to the global median.
    typical_units = (
        offers.groupBy("part_id")
        .agg(F.when(F.count("units") >= 3, median).alias("own"))
        .select(
            "part_id",
            F.coalesce("own", offers.agg(median).scalar()).alias("typical_units"),
        )
    )
    visit_counts = result_rows.groupBy("part_id").agg(
        F.count_distinct("captured_at").alias("visits")
    )
    retired_flags = (
        get_current_products(catalog_rows)
        .groupBy(F.col("product_model").alias("part_id"))
        .agg(F.bool_and(F.col("part_status") != ACTIVE).alias("retired"))
    )
    return typical_units.join(visit_counts, "part_id").join(
        retired_flags, "part_id", "left"
    )
