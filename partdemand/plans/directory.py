"""Discovery of the built-in queries for lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from partdemand.plans import (
    catalog,
    demand,
    inventory,
    learning,
    listings,
    market,
    pages,
    registry,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (
        pages,
        registry,
        listings,
        catalog,
        demand,
        inventory,
        market,
        learning,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
