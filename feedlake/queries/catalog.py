"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlake.queries import (
    analytics,
    chain,
    gold,
    ingest,
    learning,
    reports,
    silver,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        ingest,
        silver,
        gold,
        warehouse,
        reports,
        analytics,
        learning,
        streams,
        chain,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
