"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekcast.queries import (
    archive,
    deliveries,
    features,
    forecasts,
    holidays,
    models,
    orders,
    preparation,
    searches,
    series,
    streams,
)

TOPICS = (
    orders,
    deliveries,
    series,
    holidays,
    features,
    preparation,
    models,
    searches,
    forecasts,
    archive,
    streams,
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
