"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Each job module has a companion ``<module>_sql`` with DuckDB reference queries, where SQL can express the
output. The queries share no logic with the jobs, and the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import (
    auditing,
    climate,
    loading,
    modelling,
    places,
    reading,
    replays,
    reporting,
    staging,
    trends,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    staging,
    reading,
    reporting,
    trends,
    climate,
    places,
    auditing,
    modelling,
    replays,
)


def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
