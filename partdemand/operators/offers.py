"""Validation of broker offers and selection of the current ones."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.functions.numbers import parse_units
from partdemand.functions.text import is_non_empty

# The marketplace puts three rows of headers and ads above the offers.
FIRST_OFFER_ROW = 4
# Placeholder for offers whose broker does not specify a manufacturer.
UNKNOWN_MFG = "N/A"

OFFER_COLUMNS = (
    "part_id",
    "captured_at",
    "row_no",
    "quantity",
    "mfg",
    "company",
    "country",
)
VISIT_KEY = ("part_id", "captured_at")


def _required_field_checks(get_field: Callable[[str], Column]) -> dict[str, Column]:
    return {
        "quantity": is_non_empty(get_field("quantity")),
        "mfg": F.isnotnull(get_field("mfg")),
        "company": is_non_empty(get_field("company")),
        "country": is_non_empty(get_field("country")),
    }


def is_complete(get_field: Callable[[str], Column] = F.col) -> Column:
    """Check that a result row has all required offer fields. Only the manufacturer may be empty."""
    return reduce(and_, _required_field_checks(get_field).values())


def is_offer(first_row: int = FIRST_OFFER_ROW) -> Column:
    """Check that a result row is a valid offer: complete and below the header rows."""
    return (F.col("row_no") >= first_row) & is_complete()


def fill_default_manufacturer(offers: DataFrame) -> DataFrame:
    """Replace an empty `mfg` with 'N/A'. Nulls indicate a missing element and are preserved."""
    return offers.replace("", UNKNOWN_MFG, subset=["mfg"])


def clean_offers(result_rows: DataFrame, first_row: int = FIRST_OFFER_ROW) -> DataFrame:
    """Return deduplicated valid offers from all visits. Any invalid field drops the entire row."""
    offers = result_rows.filter(is_offer(first_row))
    return fill_default_manufacturer(offers.select(*OFFER_COLUMNS).distinct())


def incomplete_offers(result_rows: DataFrame) -> DataFrame:
    """Return the non-header rows that fail validation, listing their `missing_fields`."""
    missing_fields = [
        F.when(is_valid, None).otherwise(name)
        for name, is_valid in _required_field_checks(F.col).items()
    ]
    return (
        result_rows.filter(F.col("row_no") >= FIRST_OFFER_ROW)
        .select(
            *OFFER_COLUMNS, F.concat_ws(",", *missing_fields).alias("missing_fields")
        )
        .filter(is_non_empty("missing_fields"))
        .distinct()
    )


def get_latest_visit_rows(result_rows: DataFrame) -> DataFrame:
    """Return the rows from each part's latest visit.

    Spark also applies the rank limit before the shuffle, so each input partition emits only one
    visit per part, even for frequently visited parts.
    """
    visit_rank = F.rank().over(
        Window.partitionBy("part_id").orderBy(F.desc("captured_at"))
    )
    return result_rows.withColumn("_age", visit_rank).filter("_age = 1").drop("_age")


def current_offers(result_rows: DataFrame) -> DataFrame:
    """Return the offers from each part's latest visit, or none if that visit found no stock."""
    return clean_offers(get_latest_visit_rows(result_rows))


def with_units(offers: DataFrame) -> DataFrame:
    """Add the numeric lot size as `units`, defaulting to 0 if the quantity cannot be parsed."""
    return offers.withColumn("units", F.coalesce(parse_units("quantity"), F.lit(0)))


def compute_stock_totals(offers: DataFrame) -> DataFrame:
    """Count the distinct `brokers` and sum the offered `units` for each part."""
    return (
        with_units(offers)
        .groupBy("part_id")
        .agg(
            F.count_distinct("company").alias("brokers"), F.sum("units").alias("units")
        )
    )
