"""Apply add and delete requests to the registry of manufacturers to search for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.dates import time_slot
from partdemand.functions.text import is_non_empty
from partdemand.operators.ordering import with_previous

ADD, DELETE = "add", "delete"


def distinct_names(manufacturers: DataFrame) -> DataFrame:
    """Return distinct non-empty manufacturer names. Case and whitespace are significant."""
    return (
        manufacturers.select("manufacturer")
        .filter(is_non_empty("manufacturer"))
        .distinct()
    )


def requested_names(edits: DataFrame, edit_type: str) -> DataFrame:
    return distinct_names(edits.filter(F.col("edit") == edit_type))


def exclude_names(manufacturers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct manufacturers that are not in `excluded`."""
    return distinct_names(manufacturers).join(
        distinct_names(excluded), "manufacturer", "left_anti"
    )


def is_valid_edit() -> Column:
    return F.coalesce(
        F.col("edit").isin(ADD, DELETE) & is_non_empty("manufacturer"), F.lit(False)
    )


def apply_edits(manufacturers: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each name's membership before and after its valid edits, with edit counts.

    Each edit fully determines membership, so the log need not be replayed: an edit is effective
    if it differs from the previous state, and the latest edit gives the final state.
    """
    order_cols = ["requested_at", "edit_id"]
    edit_log = (
        edits.filter(is_valid_edit())
        .select("manufacturer", *order_cols, (F.col("edit") == ADD).alias("adds"))
        .distinct()
    )
    edit_stats = (
        with_previous(
            edit_log,
            ["manufacturer"],
            order_cols,
            time_slot("requested_at", 3600),
            "adds",
        )
        .groupBy("manufacturer")
        .agg(
            F.count("*").alias("edits"),
            F.expr("count_if(adds <> previous) AS reversals"),
            F.min_by("adds", F.struct(*order_cols)).alias("first_adds"),
            F.max_by("adds", F.struct(*order_cols)).alias("last_adds"),
        )
    )
    return (
        distinct_names(manufacturers)
        .withColumn("was_registered", F.lit(True))
        .join(edit_stats, "manufacturer", "full")
        .fillna({"was_registered": False, "edits": 0})
        .selectExpr(
            "manufacturer",
            "was_registered",
            "coalesce(last_adds, was_registered) AS is_registered",
            "edits",
            "coalesce(reversals + int(first_adds <> was_registered), 0) AS effective_edits",
        )
    )
