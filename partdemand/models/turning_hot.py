"""Predict which parts will turn hot between one month end and the next."""

from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.functions.common import with_computed_once
from partdemand.models.features import trailing_search_rates, with_features
from partdemand.operators import scoring
from partdemand.operators.rating_quality import month_ends_before, score_as_of_dates
from partdemand.sources.scratch import materialize

PERIOD_AGES = (0, 7, 14, 28, 56, 112)
TRAINING_MONTHS = 4


def predict_turning_hot(
    demand: DataFrame, month_end: date, model_path: str
) -> DataFrame:
    """Train on earlier months, save the model to a new path and return its predictions.

    For each rated part that is not hot at `month_end`, returns the `probability` of being hot a
    month later. `turned_hot` is the outcome based on the available data, held out from training.
    """
    examples = materialize(_build_examples(demand, month_end), "turning-hot-examples")
    _train(examples.filter(F.col("as_of") < month_end)).save(model_path)
    model = GeneralizedLinearRegressionModel.load(model_path)
    inference_df = examples.filter(F.col("as_of") == month_end)
    # Round to nine decimals to mask floating-point differences from summation order in training.
    return model.transform(with_features(inference_df, "paces")).select(
        "part_id", "rating", F.round("prediction", 9).alias("probability"), "turned_hot"
    )


def _build_examples(demand: DataFrame, month_end: date) -> DataFrame:
    """Build examples from non-hot parts at each month end, labelled by hot status at the next."""
    as_of_dates = [*month_ends_before(month_end, TRAINING_MONTHS), month_end]
    rates = F.array_append(
        trailing_search_rates(PERIOD_AGES), scoring.ewma_level("counts_6m")
    )
    log_rates = F.transform(rates, lambda rate: F.log1p(F.greatest(rate, F.lit(0.0))))
    # To avoid leakage, training labels must be known by `month_end`, even if it falls mid-month.
    next_month_end = F.last_day(F.add_months("as_of", 1))
    label_date = F.least(
        next_month_end, F.when(F.col("as_of") < month_end, F.lit(month_end))
    )
    non_hot_parts = (
        score_as_of_dates(demand, as_of_dates, until=date.max)
        .transform(with_computed_once, "earlier", "rating")
        .filter(F.isnotnull("earlier") & ~scoring.is_hot("earlier"))
        .withColumns({"paces": log_rates, "judged_on": label_date})
    )
    return scoring.with_score(non_hot_parts, F.col("judged_on")).select(
        "part_id",
        "as_of",
        "paces",
        F.col("earlier").alias("rating"),
        scoring.is_hot().alias("turned_hot"),
    )


def _train(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    labelled_df = examples.selectExpr("paces", "double(turned_hot) AS label")
    training_df = labelled_df.unionByName(_build_prior_examples(examples.sparkSession))
    logistic = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-4)
    return logistic.fit(with_features(training_df, "paces"))


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build one positive and one negative example at the hot threshold for Laplace smoothing.

    This keeps the coefficients finite when the training data has only one class or is empty.
    """
    threshold_features = F.array_repeat(
        F.log1p(F.lit(scoring.HOT_RATING)), len(PERIOD_AGES)
    )
    return spark.range(2).select(
        threshold_features.alias("paces"), F.expr("double(id) AS label")
    )
