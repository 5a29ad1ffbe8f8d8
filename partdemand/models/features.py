"""Part search history features shared by several models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName
from partdemand.operators import scoring

WEEKS = 26
# Below this many searches in half a year, a weekly profile is mostly noise.
MIN_PROFILE_SEARCHES = 50


def total(values: ColumnOrName, sql_type: str = "double") -> Column:
    return F.aggregate(values, F.lit(0).cast(sql_type), lambda acc, x: acc + x)


def with_features(df: DataFrame, array_column: str) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(array_column)))


def trailing_search_rates(day_offsets: Sequence[int]) -> Column:
    """Return a timeline's mean searches per data point for consecutive periods up to `as_of`.

    `day_offsets` are the period boundaries in days before `as_of`, so `(0, 7, 14)` gives the
    latest week and the previous one. Periods with no data points are null.
    """
    period_counts = F.zip_with(
        F.lit(list(day_offsets[:-1])),
        F.lit(list(day_offsets[1:])),
        lambda min_age, max_age: scoring.counts_between(
            F.date_sub("as_of", max_age - 1), F.date_sub("as_of", min_age)
        ),
    )
    return F.transform(
        period_counts, lambda counts: F.try_divide(total(counts), F.size(counts))
    )


def build_weekly_profiles(demand: DataFrame, as_of: date) -> DataFrame:
    """Return `total_searches` and a `profile` of 26 weekly totals per actively searched part."""
    start_date = as_of - timedelta(days=7 * WEEKS - 1)
    series = scoring.build_daily_series(
        demand.filter(F.col("search_date").between(start_date, as_of))
    )
    weekly_sums = ", ".join(
        f"sum(if(week = {week}, searches, 0))" for week in range(WEEKS)
    )
    return (
        series.withColumn(
            "week", F.floor(F.datediff("search_date", F.lit(start_date)) / 7)
        )
        .groupBy("part_id")
        .agg(
            F.sum("searches").alias("total_searches"),
            F.expr(f"array({weekly_sums}) AS profile"),
        )
        .filter(F.col("total_searches") >= MIN_PROFILE_SEARCHES)
    )
