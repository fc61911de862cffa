"""Registry of queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingest",
    "runs",
    "marts",
    "history",
    "quality",
    "writes",
    "upkeep",
    "audits",
    "dashboards",
    "streams",
    "estimates",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
