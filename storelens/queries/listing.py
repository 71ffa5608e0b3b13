"""Registry of built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelens.queries import (
    audit,
    buying,
    derived,
    fitted,
    layers,
    live,
    sales,
    stock_loss,
    upkeep,
)

_MODULES = (sales, buying, stock_loss, audit, derived, layers, upkeep, live, fitted)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
