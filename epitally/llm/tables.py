"""Corpus table readers, plus the training labels and source weights used by the built-in jobs."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

# Quality grades, from worst to best.
GRADES = JUNK, WELL_FORMED, WHOLESOME = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-holdout labels and add a ``grade``: ``JUNK``, ``WELL_FORMED`` (but toxic) or ``WHOLESOME``."""
    grade = when(col("quality") == 0, JUNK).when(
        col("quality") == 1, WHOLESOME - coalesce("toxic", lit(0))
    )
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out())
        .withColumn("grade", grade)
    )


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Return the default mixture weights, cycling through 5, 2, 1 in source order."""
    return dict(zip(sources, cycle((5, 2, 1))))
