"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditroll.queries import (
    catalogue,
    extracts,
    profiles,
    rankings,
    rating_model,
    runtimes,
    segments,
    streams,
    trends,
)

QUERY_MODULES = (
    extracts,
    catalogue,
    profiles,
    rankings,
    trends,
    runtimes,
    rating_model,
    segments,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
