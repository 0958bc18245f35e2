"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenderlens.queries import (
    contracts,
    feed,
    investigations,
    lake,
    models,
    monitoring,
    raw_layer,
    reports,
    scoring,
    streams,
    validation,
)

_QUERY_MODULES = (
    feed,
    validation,
    raw_layer,
    scoring,
    lake,
    reports,
    contracts,
    monitoring,
    streams,
    investigations,
    models,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
