"""Predefined queries over a store or an archive. Each takes (spark, folder) and returns a DataFrame.

Queries never modify the input folder: those that write tables use their own scratch store under the shared
checkpoint directory. Each module has a companion `_sql` module with equivalent DuckDB SQL, which the tests
use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adoptgauge.queries import (
    behaviour,
    features,
    intake,
    modelling,
    monitoring,
    runs,
    scores,
    segments,
    serving,
    streams,
)

QUERY_MODULES = (
    intake,
    features,
    behaviour,
    scores,
    modelling,
    segments,
    monitoring,
    runs,
    serving,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions taking (spark, folder) defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
