"""Hadoop FileSystem helpers, and scratch tables in the cluster's shared folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop ``Path`` class and configuration. Cached because the lookup takes seven JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the paths under ``folder`` that match ``pattern``, using a single file system call."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_path) or []
    )
    return {"/".join([folder, *segments[-depth:]]) for segments in matches}


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under an existing folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use by other file system clients."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def publish(rows: DataFrame, path: str) -> None:
    """Write a new table to a staging path and rename it, so that ``path`` never holds a partial write."""
    fs, target = _resolve_path(rows.sparkSession, path)
    staging_path = f"{target.getParent().toString()}/_pending-{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    if fs.exists(target) or not fs.rename(
        _resolve_path(rows.sparkSession, staging_path)[1], target
    ):
        raise FileExistsError(f"{path} has been written already")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="epitally-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/epitally-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark, purpose)
    fs, hadoop_path = _resolve_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so it can broadcast a small table or split a skewed join on a large one.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
