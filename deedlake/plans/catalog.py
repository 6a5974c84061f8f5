"""Registry of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedlake.plans import (
    changes,
    cleaning,
    deliveries,
    formats,
    layers,
    market,
    models,
    profiles,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    layers,
    formats,
    deliveries,
    profiles,
    cleaning,
    quality,
    changes,
    market,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
