"""Train the models and write their results. Each run saves its model to a new directory."""

import uuid
from datetime import date

from pyspark.sql import DataFrame

from partdemand.models import forecast, prices, shapes, turning_hot
from partdemand.sources.store import publish
from partdemand.sources.tables import Tables


def _model_path(output: str, model_name: str, training_cutoff: date) -> str:
    return f"{output}/models/{model_name}-{training_cutoff}-{uuid.uuid4().hex[:8]}"


def forecast_demand(tables: Tables, as_of: date, output: str) -> DataFrame:
    """Write and return the `forecasts` for the four weeks after `as_of`."""
    model_path = _model_path(output, "forecast", as_of)
    forecasts = forecast.forecast_demand(tables.read("demand"), as_of, model_path)
    return publish(forecasts, f"{output}/forecasts")


def predict_turning_hot(tables: Tables, as_of: date, output: str) -> DataFrame:
    """Write and return `turning_hot`: each part's probability of being hot at next month's end."""
    model_path = _model_path(output, "turning-hot", as_of)
    predictions = turning_hot.predict_turning_hot(
        tables.read("demand"), as_of, model_path
    )
    return publish(predictions, f"{output}/turning_hot")


def cluster_demand_shapes(tables: Tables, as_of: date, output: str) -> DataFrame:
    """Write each cluster's mean shape to `shape_groups`, then write and return `shape_members`."""
    clustering = shapes.cluster_demand_shapes(tables.read("demand"), as_of)
    publish(clustering.groups, f"{output}/shape_groups")
    return publish(clustering.members, f"{output}/shape_members")


def estimate_prices(tables: Tables, output: str) -> DataFrame:
    """Write and return `price_estimates`, and write their holdout error to `price_error`."""
    estimates = prices.estimate_prices(tables.read("catalog_rows"))
    estimates = publish(estimates, f"{output}/price_estimates")
    publish(prices.compute_holdout_error(estimates), f"{output}/price_error")
    return estimates
