"""Registry of the predefined queries, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklore.queries import (
    artists,
    catalog,
    dashboard,
    derived_columns,
    predictions,
    reports,
    single_steps,
    summaries,
)

_MODULES = (
    catalog,
    artists,
    reports,
    dashboard,
    predictions,
    single_steps,
    derived_columns,
    summaries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
