"""Forecast each part's searches over the next four weeks with a single global model.

The forecast is a weighted sum of the part's search rates over increasingly long periods before the
cutoff. The weights are fitted to the searches observed after earlier cutoffs.
"""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.models.features import total, trailing_search_rates, with_features
from partdemand.operators import scoring
from partdemand.sources.scratch import materialize

HORIZON_DAYS = 28
PERIOD_AGES = (0, 7, 14, 28, 56, 112, 182)
TRAINING_CUTOFFS = 3

# Variance grows with the count, so examples are weighted by inverse count. This offset keeps the
# weight finite for parts with no searches.
_NOISE_FLOOR = 5


def forecast_demand(demand: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on data up to `cutoff`, save the model to a new path and return its forecasts.

    `recent` is the total for the last four weeks. `actual` is the total for the next four, or null
    if any of those days has no data point.
    """
    examples = materialize(_build_examples(demand, cutoff), "forecast-examples")
    _train(examples.filter(F.col("as_of") < cutoff)).save(model_path)
    model = LinearRegressionModel.load(model_path)
    inference_df = examples.filter(F.col("as_of") == cutoff)
    # Round to six decimals to mask floating-point differences from summation order in training.
    return model.transform(with_features(inference_df, "paces")).select(
        "part_id",
        "recent",
        F.expr("round(greatest(prediction, 0D), 6) AS forecast"),
        "actual",
    )


def _build_examples(demand: DataFrame, cutoff: date) -> DataFrame:
    """Build examples per part at `cutoff` and at earlier cutoffs whose horizon ends by then."""
    cutoffs = [
        cutoff - timedelta(HORIZON_DAYS * lag) for lag in range(TRAINING_CUTOFFS + 1)
    ]
    in_date_range = F.col("search_date").between(
        min(cutoffs) - timedelta(PERIOD_AGES[-1]), cutoff + timedelta(HORIZON_DAYS)
    )
    past_counts, future_counts = (
        scoring.counts_between(F.date_add("as_of", start), F.date_add("as_of", end))
        for start, end in ((1 - HORIZON_DAYS, 0), (1, HORIZON_DAYS))
    )
    recent_rate = F.col("recent") / F.size("past")
    return (
        scoring.build_timelines(
            scoring.build_daily_series(demand.filter(in_date_range))
        )
        .withColumn("as_of", F.explode(F.lit(cutoffs)))
        .withColumns({"past": past_counts, "future": future_counts})
        .filter("size(past) > 0")
        .withColumn("recent", total("past", "bigint"))
        .select(
            "part_id",
            "as_of",
            "recent",
            F.when(F.size("future") == HORIZON_DAYS, total("future", "bigint")).alias(
                "actual"
            ),
            F.transform(
                trailing_search_rates(PERIOD_AGES),
                lambda rate: F.coalesce(rate, recent_rate),
            ).alias("paces"),
        )
    )


def _train(examples: DataFrame) -> LinearRegressionModel:
    labelled_df = examples.dropna(subset="actual").select(
        "paces", "actual", (1 / (F.abs("recent") + _NOISE_FLOOR)).alias("weight")
    )
    training_df = labelled_df.unionByName(_build_prior_examples(examples.sparkSession))
    regression = LinearRegression(
        labelCol="actual", weightCol="weight", fitIntercept=False, solver="normal"
    )
    return regression.fit(with_features(training_df, "paces"))


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build pseudo-observations that act as a weak ridge penalty towards a naive forecast.

    The naive forecast repeats the total of the last four weeks. This prior fully determines the
    model when the history is too short to train on.
    """
    periods = list(pairwise(PERIOD_AGES))
    penalties = [
        F.struct(
            F.lit([float(period == (min_age, max_age)) for period in periods]).alias(
                "paces"
            ),
            F.lit(max_age - min_age if max_age <= HORIZON_DAYS else 0).alias("actual"),
        )
        for min_age, max_age in periods
    ]
    return spark.range(1).select(
        F.inline(F.array(*penalties)), F.lit(1.0).alias("weight")
    )
