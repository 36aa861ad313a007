"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haunts.plans import (
    activity,
    counts,
    history,
    learned,
    live_counts,
    messages,
    network,
    product,
    stored,
    suggestions,
)

QUERY_MODULES = (
    history,
    live_counts,
    product,
    messages,
    stored,
    counts,
    suggestions,
    network,
    activity,
    learned,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. Every public function defined in a query module is treated as a query."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(all_queries()[name]), f"{name.upper()}_SQL", None)
