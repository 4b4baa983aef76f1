"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketrec.queries import (
    evaluation,
    fitting,
    matrices,
    neighbourhoods,
    preparation,
    profiling,
    run_logs,
    runs,
    stored_model,
    tuning,
)

_MODULES = (
    preparation,
    profiling,
    matrices,
    neighbourhoods,
    fitting,
    stored_model,
    tuning,
    evaluation,
    run_logs,
    runs,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
