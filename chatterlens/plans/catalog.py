"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chatterlens.plans import (
    audience,
    batch_jobs,
    learning,
    mentions,
    phrases,
    quality,
    stream_jobs,
    tagging,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    batch_jobs,
    stream_jobs,
    phrases,
    tagging,
    mentions,
    audience,
    quality,
    learning,
)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in public_functions(module).items()
    }
