"""Registry of built-in queries: functions that take a session and a landing directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_MODULES = [
    "star.queries",
    "plans.queries",
    "quality.queries",
    "analytics.queries",
    "streaming.queries",
    "models.queries",
    "recipes.storage",
    "recipes.rows",
    "recipes.times",
]


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by function name, in module order."""
    queries = {}
    for module in (
        importlib.import_module(f"{__package__}.{name}") for name in _QUERY_MODULES
    ):
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                if inspect.signature(function).return_annotation is DataFrame:
                    queries[name] = function
    return queries
