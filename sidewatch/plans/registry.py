"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sidewatch.plans import (
    deliveries,
    indicators,
    quality,
    reports,
    signals,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    indicators,
    reports,
    deliveries,
    streams,
    quality,
    summaries,
    signals,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
