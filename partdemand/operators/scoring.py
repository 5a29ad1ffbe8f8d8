"""Compute demand ratings: zero for a dormant part, otherwise its smoothed daily searches.

Charts are first deduplicated to one point per part and day. Each part's *timeline* is therefore
bounded by the date range, regardless of capture count, and can be aggregated as one small array.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName, let, with_computed_once
from partdemand.operators.joins import prefilter
from partdemand.operators.ordering import last_per_key

# Rating parameters: three trailing windows, the shares of zero-search points above which a part
# is dormant, the EWMA span, and the rating above which a part is hot.
WEEK_DAYS = 7
QUARTER_MONTHS = 3
HALF_YEAR_MONTHS = 6
DORMANT_QUARTER_SHARE = 0.9
DORMANT_WEEK_SHARE = 0.71
SPAN = 30
HOT_RATING = 1.0

# Chart durations supported by the marketplace, in months.
HISTORY_MONTHS = (3, 12)

SCORE_COLUMNS = ("part_id", "zero_share_3m", "zero_share_7d", "dormant", "rating")
IS_VALID_POINT = "search_date IS NOT NULL AND searches IS NOT NULL"

Day = date | Column

_FALLING_POWERS_OF_TWO = (
    "transform(sequence(26, 0), exponent -> shiftleft(1, exponent))"
)


def window_starts(as_of: Day) -> dict[str, Column]:
    """Return each trailing window's start date. Bounds are inclusive, so a week has eight days."""
    end_date = F.lit(as_of)
    return {
        "7d": F.date_sub(end_date, WEEK_DAYS),
        "3m": F.add_months(end_date, -QUARTER_MONTHS),
        "6m": F.add_months(end_date, -HALF_YEAR_MONTHS),
    }


def history_start(as_of: date, months: int) -> Column:
    """Return the start date of a chart covering the given number of months."""
    if months not in HISTORY_MONTHS:
        raise ValueError(f"months must be one of {HISTORY_MONTHS}, not {months}")
    return F.add_months(F.lit(as_of), -months)


def build_daily_series(demand: DataFrame) -> DataFrame:
    """Deduplicate points by part and day, preferring the latest chart, then the highest count."""
    valid_points = demand.filter(IS_VALID_POINT)
    return last_per_key(
        valid_points, ["part_id", "search_date"], ["captured_at", "searches"]
    )


def build_half_year_series(demand: DataFrame, as_of: date) -> DataFrame:
    """Build the daily series for the six-month rating window."""
    in_window = F.col("search_date").between(window_starts(as_of)["6m"], as_of)
    return build_daily_series(demand.filter(in_window))


def build_timelines(series: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Collect a series with one row per part and day into a date-sorted `points` array per part."""
    points = F.sort_array(F.collect_list(F.struct("search_date", "searches", *extra)))
    return series.groupBy("part_id").agg(points.alias("points"))


def counts_between(
    start_date: Day, end_date: Day, points_col: str = "points"
) -> Column:
    """Return a timeline's search counts from `start_date` to `end_date`, inclusive."""

    def count_before(day: Column) -> Column:
        """Count points before `day` by binary search, which is much faster than a linear scan."""

        def advance(index: Column, step: Column) -> Column:
            is_before = F.try_element_at(points_col, index + step)["search_date"] < day
            return F.when(is_before, index + step).otherwise(index)

        return F.aggregate(F.expr(_FALLING_POWERS_OF_TWO), F.lit(0), advance)

    bounds = F.transform(
        F.array(F.lit(start_date), F.date_add(F.lit(end_date), 1)), count_before
    )
    return let(
        bounds, lambda idx: F.slice(points_col, idx[0] + 1, idx[1] - idx[0])["searches"]
    )


def ewma_step(level: Column, searches: Column, span: int = SPAN) -> Column:
    """Update an exponentially weighted moving average. A constant series stays exactly constant."""
    return (level * (span - 1.0) + searches * 2.0) / (span + 1.0)


def ewma_level(counts: ColumnOrName, span: int = SPAN) -> Column:
    """Return the final EWMA value, seeded with the first count, or null if there are no counts."""
    initial_level = F.get(counts, 0).cast("double")
    return F.aggregate(
        counts, initial_level, lambda level, count: ewma_step(level, count, span)
    )


def zero_count(counts: ColumnOrName) -> Column:
    return F.array_size(counts) - F.array_size(F.array_remove(counts, 0))


def with_window_counts(
    timelines: DataFrame, as_of: Day, points_col: str = "points"
) -> DataFrame:
    """Add `counts_7d`, `counts_3m` and `counts_6m` to timelines, excluding points after `as_of`."""
    starts = window_starts(as_of)
    windows = F.transform(
        F.array(*starts.values()),
        lambda start: counts_between(start, as_of, points_col),
    )
    columns = {
        f"counts_{name}": F.expr(f"_windows[{i}]") for i, name in enumerate(starts)
    }
    return (
        with_computed_once(timelines, "_windows", windows)
        .withColumns(columns)
        .drop("_windows")
    )


def with_score(
    timelines: DataFrame,
    as_of: Day,
    points_col: str = "points",
    span: int = SPAN,
    quarter_share: float = DORMANT_QUARTER_SHARE,
    week_share: float = DORMANT_WEEK_SHARE,
) -> DataFrame:
    """Add the window counts, both zero shares, `dormant` and `rating` to timelines.

    An empty window has a null share and does not make a part dormant. Missing days cause no decay.
    """
    zero_shares = {
        f"zero_share_{window}": F.try_divide(zero_count(counts), F.array_size(counts))
        for window, counts in (("3m", "counts_3m"), ("7d", "counts_7d"))
    }
    is_dormant = (F.col("zero_share_3m") > quarter_share) & (
        F.col("zero_share_7d") > week_share
    )
    rating = F.when(F.col("dormant"), 0.0).otherwise(ewma_level("counts_6m", span))
    return (
        with_window_counts(timelines, as_of, points_col)
        .withColumns(zero_shares)
        .withColumn("dormant", F.coalesce(is_dormant, F.lit(False)))
        .withColumn("rating", rating)
    )


def score_demand(demand: DataFrame, as_of: date, span: int = SPAN) -> DataFrame:
    """Compute zero shares, dormancy and rating for each part with data in the last six months."""
    timelines = build_timelines(build_half_year_series(demand, as_of))
    return with_score(timelines, as_of, span=span).select(*SCORE_COLUMNS)


def compute_ratings(demand: DataFrame, as_of: date) -> DataFrame:
    """Return only the `part_id` and `rating` columns of `score_demand`."""
    return score_demand(demand, as_of).select("part_id", "rating")


def compute_ratings_for_parts(
    parts: DataFrame, demand: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute ratings for `parts`, which must be distinct, using `months` months of history."""
    recent_demand = demand.filter(F.col("search_date") >= history_start(as_of, months))
    (prefiltered,) = prefilter([recent_demand], parts, "part_id")
    timelines = build_timelines(build_half_year_series(prefiltered, as_of)).join(
        parts, "part_id"
    )
    return with_score(timelines, as_of).select("part_id", "rating")


def dormancy(
    demand: DataFrame,
    as_of: date,
    quarter_share: float = DORMANT_QUARTER_SHARE,
    week_share: float = DORMANT_WEEK_SHARE,
) -> DataFrame:
    """Return each part's zero shares and whether it is dormant under the given thresholds."""
    timelines = build_timelines(build_half_year_series(demand, as_of))
    scored = with_score(
        timelines, as_of, quarter_share=quarter_share, week_share=week_share
    )
    return scored.select(*SCORE_COLUMNS).drop("rating")


def round_rating(rating: ColumnOrName = "rating") -> Column:
    """Round a rating to six decimals so floating-point noise won't affect ranks or thresholds."""
    return F.round(rating, 6)


def is_hot(rating: ColumnOrName = "rating", threshold: float = HOT_RATING) -> Column:
    """Return whether a rating exceeds the threshold. A null rating yields false."""
    return F.coalesce(round_rating(rating) > threshold, F.lit(False))
