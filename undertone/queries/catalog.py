"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from undertone.queries import (
    classification,
    cleaning,
    concepts,
    corpus,
    feed,
    matrix,
    search,
    streams,
    tuning,
    updates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    batch_modules = (
        corpus,
        cleaning,
        matrix,
        concepts,
        search,
        classification,
        tuning,
        feed,
    )
    return {
        name: query
        for module in (*batch_modules, updates, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
