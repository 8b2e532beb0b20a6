"""DataFrame utilities shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from epitally.folders import create_scratch_folder
from epitally.functions.binding import evaluate_once
from epitally.llm.words import CHUNK_BYTES, iter_chunk_slices

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return col("text").cast("binary").alias("text")


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` to chunks of about ``chunk_bytes``. Texts are never split."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in iter_chunk_slices(batch, chunk_bytes)]
        )

    return arrow_udf(process_batch, return_type)(texts)


def map_chunks(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to ``docs`` in Arrow record batches of bounded ``text`` size."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in iter_chunk_slices(batch["text"])
            )

    return docs.mapInArrow(process_batches, schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row regardless of downstream use."""
    name = unique_column_name(df, "fields")
    return flatten_struct(df.withColumn(name, evaluate_once(struct)), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns with the same names."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key_cols``, so the result is deterministic across runs and retries.

    Pre-filtering to about ``2 * limit`` rows avoids every partition sending ``limit`` rows to a single task.
    """
    key_hash = xxhash64(*key_cols)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key_cols)
        .limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled documents and return their distinct (``text``, ``label_col``) rows.

    Sampling shuffles only ids; the sample of up to ``limit`` rows is then broadcast-joined to the texts.
    """
    matched_labels = (
        labels.select(doc_id(), label_col)
        .dropna()
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .distinct()
    )
    sampled_labels = broadcast(
        bounded_sample(matched_labels, limit, "doc_id", label_col)
    )
    return (
        docs.select(doc_id(), "text")
        .join(sampled_labels, "doc_id")
        .select("text", label_col)
        .dropna()
        .distinct()
    )


def hint_shuffle_hash(ids: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame that will be joined to the texts.

    It grows with the corpus, so it must not be broadcast. A hash join also avoids sorting the texts.
    """
    return ids.hint("shuffle_hash")


def partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the number of partitions needed for ``total_size``, at least ``spark.sql.shuffle.partitions``."""
    return max(
        math.ceil((total_size or 0) / partition_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup in this context, so each write's shuffle files are deleted when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so the result survives executor loss.

    Upstream shuffle files are deleted, so a job only needs enough disk for its largest step.
    If ``folder`` is omitted, the data is kept until the application ends.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, name)}/{name}-{uuid.uuid4().hex}"
    with freeing_shuffles(spark):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize_ids(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialize a narrow DataFrame of ids and counts, writing one file per core to avoid many small files."""
    return materialize(
        df.repartition(df.sparkSession.sparkContext.defaultParallelism), name, folder
    )
