"""Match requests to the marketplace visits that fulfilled them, and plan the next visits."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.dates import time_slot
from partdemand.functions.text import is_non_empty
from partdemand.operators import scoring
from partdemand.operators.joins import lookup
from partdemand.operators.ordering import as_of_join


def match_visits(
    requests: DataFrame, visits: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Add to each request the `served_at` of its part's next visit within the tolerance, or null."""
    request_slot, visit_slot = _time_slots(tolerance_seconds)
    candidate_visits = _filter_by_time_slots(
        visits, visit_slot, requests, F.array(request_slot, request_slot + 1)
    )
    within_tolerance = F.expr(
        f"served_at - requested_at <= INTERVAL {tolerance_seconds} SECONDS"
    )
    matched = as_of_join(
        requests, candidate_visits, "part_id", "requested_at", "served_at", forward=True
    )
    return matched.withColumn("served_at", F.when(within_tolerance, F.col("served_at")))


def find_candidate_requests(
    requests: DataFrame, visits: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return all requests that could match a visit, plus some just outside the time window."""
    request_slot, visit_slot = _time_slots(tolerance_seconds)
    return _filter_by_time_slots(
        requests, request_slot, visits, F.array(visit_slot, visit_slot - 1)
    )


def _time_slots(slot_seconds: int) -> tuple[Column, Column]:
    return time_slot("requested_at", slot_seconds), time_slot("served_at", slot_seconds)


def _filter_by_time_slots(
    left: DataFrame, left_slot: Column, right: DataFrame, right_slots: Column
) -> DataFrame:
    join_keys = right.select("part_id", F.explode(right_slots).alias("slot")).distinct()
    left_with_slot = left.withColumn("slot", left_slot)
    return lookup(left_with_slot, join_keys, ["part_id", "slot"], "left_semi").drop(
        "slot"
    )


def plan_next_visits(
    watchlist: DataFrame,
    result_rows: DataFrame,
    ratings: DataFrame,
    as_of: date,
    stale_days: int = 7,
) -> DataFrame:
    """Return the watched parts due for a visit at the end of `as_of`, with the `reason`.

    A part is due if it has never been visited, was requested since its last visit, or is hot and
    its last visit is at least `stale_days` old.
    """
    latest_visits = (
        result_rows.filter(F.col("captured_at").cast("date") <= as_of)
        .groupBy("part_id")
        .agg(F.max("captured_at").alias("last_visit_at"))
    )
    requests = watchlist.filter(
        is_non_empty("part_id") & (F.col("requested_at").cast("date") <= as_of)
    )
    open_since = F.expr("if(requested_at <= last_visit_at, NULL, requested_at)")
    is_stale = (
        F.datediff(F.lit(as_of), F.col("last_visit_at").cast("date")) >= stale_days
    )
    reason = (
        F.when(F.isnull("last_visit_at"), "never_visited")
        .when(F.col("open_requests") > 0, "requested_again")
        .when(scoring.is_hot() & is_stale, "hot_and_stale")
    )
    return (
        lookup(requests, latest_visits, "part_id", "left")
        .groupBy("part_id", "last_visit_at", "request_id")
        .agg(F.min(open_since).alias("since"))
        .groupBy("part_id", "last_visit_at")
        .agg(
            F.count("since").alias("open_requests"),
            F.min("since").alias("waiting_since"),
        )
        .join(ratings, "part_id", "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
