"""Rating history, backtesting and parameter tuning."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.dates import time_slot
from partdemand.operators import scoring
from partdemand.operators.ordering import as_of_join, with_previous
from partdemand.sources.scratch import materialize

CHART_KEY = ("part_id", "captured_at")
OUTCOME_DAYS = 28


def chart_ratings(demand: DataFrame) -> DataFrame:
    """Rate each chart independently, as of its capture date.

    A chart comes from a single page, so its distinct points fit in an array.
    """
    capture_date = F.col("captured_at").cast("date")
    in_window = F.col("search_date").between(
        scoring.window_starts(capture_date)["6m"], capture_date
    )
    point = F.when(
        in_window & F.isnotnull("searches"), F.struct("search_date", "searches")
    )

    def is_daily_max(point: Column, index: Column) -> Column:
        return ~point["search_date"].eqNullSafe(
            F.get("points", index + 1)["search_date"]
        )

    charts = (
        demand.select(*CHART_KEY, point.alias("point"))
        .groupBy(*CHART_KEY)
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
        .withColumn("points", F.filter("points", is_daily_max))
    )
    return scoring.with_score(charts, capture_date).select(*CHART_KEY, "rating")


def rating_history(demand: DataFrame) -> DataFrame:
    """Return each chart's rating and the rating of the same part's previous chart."""
    charts = materialize(chart_ratings(demand), "chart-ratings")
    hour = time_slot("captured_at", 3600)
    return with_previous(
        charts, ["part_id"], ["captured_at"], hour, F.struct("rating")
    ).selectExpr(*CHART_KEY, "rating", "previous.rating AS previous_rating")


def rating_at_request(watchlist: DataFrame, demand: DataFrame) -> DataFrame:
    """Join each request to the latest chart and rating available at request time."""
    requests = watchlist.select("request_id", "part_id", "requested_at").distinct()
    charts = materialize(chart_ratings(demand), "chart-ratings")
    charts = charts.withColumnRenamed("captured_at", "chart_at")
    return as_of_join(requests, charts, "part_id", "requested_at", "chart_at")


def month_ends_before(day: date, num_months: int) -> list[date]:
    """Return the last `num_months` month-end dates before the month of `day`, oldest first."""
    month_ends = []
    for _ in range(num_months):
        day = day.replace(day=1) - timedelta(days=1)
        month_ends.append(day)
    return month_ends[::-1]


def score_as_of_dates(
    demand: DataFrame, as_of_dates: Sequence[date], until: date
) -> DataFrame:
    """Build each part's timeline up to `until` and score it once per date, added as `as_of`.

    The history is shuffled only once, regardless of the number of dates.
    """
    in_range = F.col("search_date").between(
        scoring.window_starts(min(as_of_dates))["6m"], until
    )
    timelines = scoring.build_timelines(
        scoring.build_daily_series(demand.filter(in_range))
    )
    timelines_by_date = timelines.withColumn(
        "as_of", F.explode(F.lit(list(as_of_dates)))
    )
    return scoring.with_score(timelines_by_date, F.col("as_of"))


def backtest_ratings(demand: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Compare past ratings with actual demand over the next four weeks, by date and rating band."""
    future_counts = scoring.counts_between(
        F.date_add("as_of", 1), F.date_add("as_of", OUTCOME_DAYS)
    )
    outcome = "try_divide(aggregate(following, 0D, (sum, count) -> sum + count), size(following))"
    band = (
        F.when(F.col("dormant"), "dormant")
        .when(scoring.is_hot(), "hot")
        .otherwise("quiet")
    )
    return (
        score_as_of_dates(
            demand, as_of_dates, until=max(as_of_dates) + timedelta(days=OUTCOME_DAYS)
        )
        .withColumn("following", future_counts)
        .selectExpr(
            "as_of", f"inline(array(struct(dormant, rating, {outcome} AS outcome)))"
        )
        .dropna()
        .groupBy("as_of", band.alias("band"))
        .agg(
            F.count("*").alias("part_count"),
            F.avg("rating").alias("mean_rating"),
            F.avg("outcome").alias("mean_outcome"),
            F.expr("avg(abs(rating - outcome)) AS mean_abs_error"),
            F.count_if(F.col("outcome") > scoring.HOT_RATING).alias("hot_after"),
        )
    )


def dormancy_threshold_sweep(
    demand: DataFrame,
    as_of: date,
    quarter_percents: Sequence[int] = (80, 85, 90, 95),
    week_percents: Sequence[int] = (50, 71, 85),
) -> DataFrame:
    """Count the dormant parts for each threshold pair, and how many would otherwise be hot."""
    threshold_columns = ["quarter_pct", "week_pct"]
    threshold_pairs = [
        F.struct(F.lit(quarter).alias("quarter_pct"), F.lit(week).alias("week_pct"))
        for quarter, week in product(quarter_percents, week_percents)
    ]
    grid = F.inline(F.array(*threshold_pairs))
    timelines = scoring.build_timelines(scoring.build_half_year_series(demand, as_of))
    dormant_parts = (
        scoring.with_window_counts(timelines, as_of)
        .select(
            scoring.zero_count("counts_3m").alias("zeros_3m"),
            scoring.zero_count("counts_7d").alias("zeros_7d"),
            F.size("counts_3m").alias("points_3m"),
            F.size("counts_7d").alias("points_7d"),
            scoring.is_hot(scoring.ewma_level("counts_6m")).alias("hot"),
        )
        .select("*", grid)
        .filter(
            "100 * zeros_3m > quarter_pct * points_3m AND 100 * zeros_7d > week_pct * points_7d"
        )
        .select(*threshold_columns, "hot")
    )
    all_thresholds = demand.sparkSession.range(1).select(grid)
    return (
        dormant_parts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy(*threshold_columns)
        .agg(
            F.count("hot").alias("dormant_parts"),
            F.count_if("hot").alias("silenced_hot_parts"),
        )
    )


def fit_smoothing_span(
    demand: DataFrame,
    as_of: date,
    spans: Sequence[int] = (7, 14, 30, 60, 90),
    min_points: int = 30,
) -> DataFrame:
    """Find the EWMA span with the lowest one-step-ahead mean squared error for each part.

    The default span, `scoring.SPAN`, is always evaluated. Ties within floating-point tolerance
    resolve to the shortest span.
    """
    spans = sorted({*spans, scoring.SPAN})

    def compute_mse(span: Column) -> Column:
        def update_state(state: Column, searches: Column) -> Column:
            error = searches - state["level"]
            level = state["level"] + 2.0 / (span + 1) * error
            return F.struct(
                level.alias("level"), (state["sum"] + error * error).alias("sum")
            )

        initial_state = F.expr("struct(double(counts[0]) AS level, 0D AS sum)")
        return F.aggregate("counts", initial_state, update_state)["sum"] / (
            F.size("counts") - 1
        )

    return (
        scoring.build_timelines(scoring.build_half_year_series(demand, as_of))
        .filter(F.size("points") >= max(min_points, 2))
        .select(
            "part_id",
            F.col("points.searches").alias("counts"),
            F.lit(spans).alias("span"),
        )
        .withColumn("loss", F.transform("span", compute_mse))
        .selectExpr(
            "part_id",
            "loss",
            "filter(arrays_zip(span, loss), fit -> fit.loss <= array_min(loss) * (1 + 1E-9))[0]"
            " AS best",
        )
        .selectExpr(
            "part_id",
            "best.span AS best_span",
            "best.loss AS best_loss",
            f"loss[{spans.index(scoring.SPAN)}] AS default_loss",
        )
    )
