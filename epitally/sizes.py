"""Size heuristics for choosing between equivalent plans. They use file sizes and never scan rows."""

import math

from pyspark.sql import DataFrame, SparkSession

from epitally.folders import total_bytes

# Table-to-batch size ratio above which pruning a table to the data a batch affects is worth the extra steps.
SMALL_BATCH_RATIO = 5
# Spark's estimated cost of opening a file, expressed in bytes read.
FILE_OPEN_BYTES = 4 << 20
# Parquet bytes per task: about half a million reports, which use roughly 50 MB in each sort or hash table.
TASK_SOURCE_BYTES = 4 << 20
# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's leaf relations. Unlike the optimizer's estimate, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_much_larger_than(folder: str, batch_df: DataFrame) -> bool:
    """Return whether the files in ``folder`` exceed ``SMALL_BATCH_RATIO`` times the source size of ``batch_df``."""
    return total_bytes(
        batch_df.sparkSession, folder
    ) > SMALL_BATCH_RATIO * source_bytes(batch_df)


def is_worth_splitting(rows: DataFrame) -> bool:
    """Return whether a full scan of ``rows`` costs at least as much as opening another file."""
    return source_bytes(rows) >= FILE_OPEN_BYTES


def task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the task count needed to split ``amount`` into chunks of at most ``per_task`` and use every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_task))


def repartition_by_size(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key``, scaling the partition count with the input size.

    Spark would size partitions by compressed shuffle bytes, ignoring the memory used by later sorts and hash tables.
    """
    input_bytes = source_bytes(rows)
    if input_bytes >= _UNKNOWN_BYTES:
        return rows.repartition(*key)
    return rows.repartition(
        task_count(rows.sparkSession, input_bytes, TASK_SOURCE_BYTES), *key
    )
