"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries import (
    diagnostics,
    exploration,
    learners,
    live,
    loading,
    maintenance,
    predicting,
    quality,
    selection,
    splitting,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    exploration,
    quality,
    splitting,
    maintenance,
    predicting,
    selection,
    diagnostics,
    learners,
    live,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
