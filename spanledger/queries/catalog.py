"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spanledger.queries import (
    histories,
    ingest,
    lookups,
    maintenance,
    merging,
    predictions,
    reports,
    staging,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def collect_public_functions(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return collect_public_functions(
        ingest,
        staging,
        histories,
        merging,
        lookups,
        maintenance,
        reports,
        streams,
        predictions,
    )
