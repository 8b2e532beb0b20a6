"""SparkSession setup and deployment-related helpers."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    # The national series is far larger than the rest, so optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Response bodies can reach 100 KB, so the default batch size of 4,096 rows would use 400 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Grouping keys in the main aggregations are nearly unique, so the small first-level hash map rarely gets a hit.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Loads reuse a few hundred generated classes; the default cache size of 100 would recompile them on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each part of a daily table is partitioned by month; listing a few hundred folders is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these feeds. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("epitally").config(
        map={**SETTINGS, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache ``frames`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
