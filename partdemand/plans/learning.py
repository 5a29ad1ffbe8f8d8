"""Queries that train a model on the tables and apply it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from partdemand.jobs import training
from partdemand.models import forecast, neighbours
from partdemand.operators.rating_quality import month_ends_before
from partdemand.plans.defaults import AS_OF
from partdemand.sources.scratch import new_scratch_path
from partdemand.sources.tables import Tables


def forecast_demand(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the last four weeks from earlier data and return predictions with actuals."""
    cutoff = as_of - timedelta(days=forecast.HORIZON_DAYS)
    output_path = new_scratch_path(spark, "forecast")
    return training.forecast_demand(Tables(spark, data_dir), cutoff, output_path)


def predict_turning_hot(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each part's probability of turning hot as of the prior month end, with the outcome."""
    (month_end,) = month_ends_before(as_of, 1)
    output_path = new_scratch_path(spark, "turning-hot")
    return training.predict_turning_hot(Tables(spark, data_dir), month_end, output_path)


def cluster_demand_shapes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster actively searched parts by their demand pattern over the last six months."""
    output_path = new_scratch_path(spark, "demand-shapes")
    return training.cluster_demand_shapes(Tables(spark, data_dir), as_of, output_path)


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample price estimate for every current product."""
    return training.estimate_prices(
        Tables(spark, data_dir), new_scratch_path(spark, "prices")
    )


def similar_demand_parts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the five nearest neighbours of each actively searched part by weekly demand pattern."""
    return neighbours.find_similar_demand_parts(
        Tables(spark, data_dir).read("demand"), as_of
    )
