"""Measure how later charts revise previously reported search counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partdemand.operators import scoring
from partdemand.operators.sizing import spread

_PART_DAY_KEY = ["part_id", "search_date"]
_TOTAL_COLUMNS = ("raised_points", "lowered_points", "shown_searches", "final_searches")


def measure_chart_revisions(demand: DataFrame) -> DataFrame:
    """Compare each superseded point with its day's final count and aggregate by age.

    `age_days` is the number of days from the search date to the capture. A `completeness` below 1
    at low ages means that the latest counts, which have the most weight in the rating, are
    initially underreported. Totals that overflow a bigint are null.
    """
    # Leading with the hash avoids most part number comparisons in the sort.
    day_window = Window.partitionBy("day_hash", *_PART_DAY_KEY).orderBy(
        F.desc("captured_at"), F.desc("shown")
    )
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valid_points = (
        spread(demand, _PART_DAY_KEY)
        .filter(scoring.IS_VALID_POINT)
        .withColumnRenamed("searches", "shown")
    )
    with_final_counts = valid_points.withColumn(
        "day_hash", F.xxhash64(*_PART_DAY_KEY)
    ).select(
        "*",
        F.first("shown").over(running_window).alias("searches"),
        F.lag("captured_at").over(day_window).alias("later_at"),
    )
    return (
        # For each part and day, keep the highest count from every chart except the latest.
        with_final_counts.filter("captured_at < later_at")
        .groupBy(
            F.expr("datediff(date(captured_at), search_date) AS age_days"), "part_id"
        )
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count_if(searches > shown) AS raised_points"),
            F.expr("count_if(searches < shown) AS lowered_points"),
            F.expr("sum(shown::decimal(28)) AS shown_searches"),
            F.expr("sum(searches::decimal(28)) AS final_searches"),
        )
        .groupBy("age_days")
        .agg(
            F.count("*").alias("part_count"),
            *(F.sum(c).alias(c) for c in ("points", *_TOTAL_COLUMNS)),
        )
        .selectExpr(
            "age_days",
            "points",
            "part_count",
            *(f"try_cast({name} AS bigint) AS {name}" for name in _TOTAL_COLUMNS),
            "try_divide(double(shown_searches), double(final_searches)) AS completeness",
        )
    )
