"""Analyze daily search history: trailing windows, distributions, spikes, hot streaks and gaps."""

import math
from datetime import date
from decimal import Decimal
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.operators import scoring
from partdemand.operators.joins import lookup, split
from partdemand.operators.sizing import ROWS_PER_TASK, spread
from partdemand.sources.scratch import materialize

# Base for splitting counts into high and low halves, so that their products fit in a decimal.
_HALF = 10**9
# To limit skew, parts with more points than this are deduplicated before partitioning by part,
# regardless of their date range.
_MAX_RAW_POINTS = ROWS_PER_TASK // 100


def demand_history(demand: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Return the daily series for the trailing year or quarter."""
    in_period = F.col("search_date").between(
        scoring.history_start(as_of, months), as_of
    )
    return scoring.build_daily_series(demand.filter(in_period)).drop("captured_at")


def demand_for_stocked_parts(series: DataFrame, offers: DataFrame) -> DataFrame:
    """Filter the series to parts with at least one offer in `offers`."""
    return lookup(series, offers.select("part_id").distinct(), "part_id", "left_semi")


def trailing_windows(demand: DataFrame, as_of: date) -> DataFrame:
    """Return the last six months of points with `in_7d`, `in_3m` and `in_6m` flags."""
    flags = [
        (F.col("search_date") >= start).alias(f"in_{window}")
        for window, start in scoring.window_starts(as_of).items()
    ]
    series = scoring.build_half_year_series(demand, as_of)
    return series.select("part_id", "search_date", "searches", *flags)


def trailing_window_totals(demand: DataFrame, as_of: date) -> DataFrame:
    """Total the points and searches per window; `momentum` is the 7-day to 6-month mean ratio."""
    windows = ("7d", "3m", "6m")
    momentum_expr = (
        "try_divide(try_divide(searches_7d, points_7d), searches_6m / points_6m)"
    )
    return (
        trailing_windows(demand, as_of)
        .groupBy("part_id")
        .agg(
            *(F.expr(f"count_if(in_{name}) AS points_{name}") for name in windows),
            *(
                F.expr(f"sum(if(in_{name}, searches, 0)) AS searches_{name}")
                for name in windows
            ),
        )
        .withColumn("momentum", F.expr(momentum_expr))
    )


def search_count_distribution(demand: DataFrame, as_of: date) -> DataFrame:
    """Compute each part's frequency distribution of daily counts for the last quarter and week."""
    total_points = F.sum("points").over(Window.partitionBy("part_id", "window_name"))
    return (
        trailing_windows(demand, as_of)
        .filter("in_3m")
        .groupBy("part_id", "searches")
        .agg(F.count("*").alias("quarter"), F.count_if("in_7d").alias("week"))
        .selectExpr("*", "stack(2, '3m', quarter, '7d', week) AS (window_name, points)")
        .filter("points > 0")
        .select("part_id", "window_name", "searches", "points")
        .withColumn("share", F.col("points") / total_points)
    )


def _compute_smoothed_points(demand: DataFrame, as_of: date, span: int) -> DataFrame:
    def append_ewma(acc: Column, searches: Column) -> Column:
        prev_ewma = F.coalesce(F.try_element_at(acc, F.lit(-1)), searches)
        return F.array_append(acc, scoring.ewma_step(prev_ewma, searches, span))

    ewma_values = F.aggregate(
        "points.searches", F.array().cast("array<double>"), append_ewma
    )
    return (
        scoring.build_timelines(scoring.build_half_year_series(demand, as_of))
        .select(
            "part_id",
            "points",
            F.size("points").alias("length"),
            ewma_values.alias("ewma"),
        )
        .selectExpr(
            "part_id",
            "length",
            "posexplode(arrays_zip(points, ewma)) AS (position, at)",
        )
        .select("part_id", "at.points.*", "at.ewma", "position", "length")
    )


def compute_ewma_series(
    demand: DataFrame, as_of: date, span: int = scoring.SPAN
) -> DataFrame:
    """Compute the exponentially weighted moving average at each point in the last six months."""
    return _compute_smoothed_points(demand, as_of, span).drop("position", "length")


def hot_spells(demand: DataFrame, as_of: date) -> DataFrame:
    """Return each run of consecutive points where a part's EWMA exceeds the hot threshold."""
    part_window = Window.partitionBy("part_id").orderBy("position")
    return (
        _compute_smoothed_points(demand, as_of, scoring.SPAN)
        .filter(scoring.is_hot("ewma"))
        .withColumn("spell", F.col("position") - F.row_number().over(part_window))
        .groupBy("part_id", "spell")
        .agg(
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
            F.count("*").alias("points"),
            F.max("ewma").alias("peak_ewma"),
            F.expr("bool_or(position = length - 1) AS ongoing"),
        )
        .drop("spell")
    )


def _partition_series_by_part(demand: DataFrame, min_peak: int) -> DataFrame:
    """Return the daily series partitioned by part, covering at least the parts reaching `min_peak`.

    Most parts are shuffled once. Those averaging over two points a day benefit from a shuffle by
    day first, which deduplicates them map-side and stops frequently captured parts causing skew.
    """
    points = demand.filter(scoring.IS_VALID_POINT)
    part_stats = materialize(
        points.groupBy("part_id").agg(
            F.count("*").alias("points"),
            F.expr(
                "bigint(unix_date(max(search_date))) - unix_date(min(search_date)) + 1 AS days"
            ),
            F.max("searches").alias("peak"),
        ),
        "charted-parts",
    )
    candidate_parts = part_stats.filter(F.col("peak") >= min_peak)
    skewed_parts = part_stats.filter(f"points > least(2 * days, {_MAX_RAW_POINTS})")
    candidate_points, _ = split(points, candidate_parts, "part_id")
    skewed_points, other_points = split(candidate_points, skewed_parts, "part_id")
    reduced_points = scoring.build_daily_series(skewed_points).unionByName(other_points)
    num_partitions = math.ceil(
        (candidate_parts.agg(F.sum("points")).first()[0] or 0) / ROWS_PER_TASK
    )
    return scoring.build_daily_series(
        spread(reduced_points, ["part_id"], num_partitions)
    )


def detect_demand_spikes(
    demand: DataFrame,
    baseline_days: int = 28,
    min_baseline_points: int = 14,
    min_searches: int = 10,
    z_threshold: int = 4,
) -> DataFrame:
    """Return days with searches over `z_threshold` standard deviations above the trailing mean.

    The inequality is rearranged into integer arithmetic so that square root rounding never flags
    a point exactly on the threshold. Each baseline is the difference of two running sums. Squared
    64-bit counts overflow even a decimal, so each count is split into a high and a low half.
    """

    def compute_running_total(agg_expr: str, days_before: int) -> Column:
        # Only SQL supports a range frame over dates, and ordering by date avoids a second sort.
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_before} PRECEDING"
        return F.expr(
            f"{agg_expr} OVER (PARTITION BY part_id ORDER BY search_date {frame})"
        )

    def aggregate_baseline(agg_expr: str) -> Column:
        return compute_running_total(agg_expr, 1) - F.coalesce(
            compute_running_total(agg_expr, baseline_days + 1), F.lit(0)
        )

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18, 0)")

    def scaled_deviation(half: str) -> Column:
        return to_decimal(half) * F.col("n") - F.col(f"sum_{half}")

    def margin_term(a: str, b: str) -> Column:
        """Return the contribution of halves `a` and `b` to n^2 * (deviation^2 - threshold^2)."""
        scaled_covariance = F.col("n") * F.col(f"sum_{a}_{b}") - to_decimal(
            f"sum_{a}"
        ) * to_decimal(f"sum_{b}")
        return (
            scaled_deviation(a) * scaled_deviation(b)
            - z_threshold**2 * scaled_covariance
        )

    halves = {"high": F.expr(f"searches DIV {_HALF}"), "low": F.col("searches") % _HALF}
    agg_exprs = {"n": "count(*)", "sum_high": "sum(high)", "sum_low": "sum(low)"}
    for a, b in combinations_with_replacement(halves, 2):
        agg_exprs[f"sum_{a}_{b}"] = (
            f"sum(CAST({a} AS decimal(18, 0)) * CAST({b} AS decimal(18, 0)))"
        )
    # Clamp to avoid overflow. Beyond this bound the lowest-order term cannot change the sign.
    bound = F.lit(Decimal(10**28))
    leading_terms = margin_term("high", "high") * _HALF + 2 * margin_term("high", "low")
    exceeds_threshold = (
        F.greatest(-bound, F.least(leading_terms, bound)) * _HALF
        + margin_term("low", "low")
        > 0
    )
    baseline_sum = to_decimal("sum_high") * _HALF + F.col("sum_low")
    return (
        _partition_series_by_part(demand, min_searches)
        .withColumns(halves)
        .withColumns(
            {name: aggregate_baseline(agg_expr) for name, agg_expr in agg_exprs.items()}
        )
        .filter(f"searches >= {min_searches} AND n >= {min_baseline_points}")
        .filter(
            (scaled_deviation("high") * _HALF + scaled_deviation("low") > 0)
            & exceeds_threshold
        )
        .select(
            "part_id",
            "search_date",
            "searches",
            F.col("n").alias("baseline_points"),
            (baseline_sum.cast("double") / F.col("n")).alias("baseline_mean"),
        )
    )


def fill_gaps(demand: DataFrame, as_of: date) -> DataFrame:
    """Return the last six months of each series, zero-filling the days that sparse charts omit.

    Filled days are flagged `added`. A part's charts cover the dates from its first point to its
    last point or capture, whichever is later.
    """
    valid_date = F.when(F.expr(scoring.IS_VALID_POINT), F.col("search_date"))
    coverage = (
        demand.groupBy("part_id")
        .agg(
            F.min(valid_date).alias("first"),
            F.greatest(F.max(valid_date), F.max("captured_at").cast("date")).alias(
                "last"
            ),
        )
        .filter("first IS NOT NULL")
        .select(
            "part_id",
            F.greatest("first", scoring.window_starts(as_of)["6m"]).alias("first"),
            F.least("last", F.lit(as_of)).alias("last"),
        )
        .filter("first <= last")
    )

    def build_point(day: Column, searches: Column, added: bool) -> Column:
        return F.struct(
            day.alias("search_date"),
            searches.alias("searches"),
            F.lit(added).alias("added"),
        )

    points = F.coalesce("points", F.array())
    covered_days = F.transform(
        F.sequence(F.unix_date("first"), F.unix_date("last")),
        lambda epoch_day: F.date_from_unix_date(epoch_day),
    )
    observed_points = F.transform(
        points,
        lambda point: build_point(point["search_date"], point["searches"], False),
    )
    missing_days = F.array_except(covered_days, points["search_date"])
    filled_points = F.transform(
        missing_days, lambda day: build_point(day, F.lit(0).cast("bigint"), True)
    )
    return coverage.join(
        scoring.build_timelines(scoring.build_half_year_series(demand, as_of)),
        "part_id",
        "left",
    ).select("part_id", F.inline(F.concat(observed_points, filled_points)))


def compare_gap_filled_ratings(filled_series: DataFrame, as_of: date) -> DataFrame:
    """Compute each part's rating with and without the days added by `fill_gaps`."""
    timelines = scoring.build_timelines(filled_series, extra=["added"]).selectExpr(
        "*", "filter(points, point -> NOT point.added) AS real"
    )
    original_ratings = scoring.with_score(timelines, as_of, "real").selectExpr(
        "part_id",
        "points",
        "bigint(size(points) - size(real)) AS days_added",
        "rating AS rating_before",
    )
    return scoring.with_score(original_ratings, as_of).selectExpr(
        "part_id", "days_added", "rating_before", "rating AS rating_after"
    )
