"""Joins and window operations for data with arbitrary key skew.

Most operators avoid hot keys by aggregating first. These are for raw rows that cannot be aggregated,
such as a region's reports or the revisions of one value. They detect hot keys from a bounded sample
and split only those into slices that separate tasks process, without losing any rows.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from epitally.sizes import fits_broadcast

SLICE_ROWS = 20_000
# The sample is collected or broadcast, so cap both its bucket count and its rows per bucket.
# Once the cap is reached, slices grow larger instead.
_SAMPLE_BUCKETS, _BUCKET_ROWS = 100, 1_000


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Left or inner join a skewed ``df``, whose rows are identified by ``row_id``, to ``lookup``.

    The lookup must have few rows per key. It is broadcast if small enough; otherwise this uses ``join_salted``.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return join_salted(df, lookup, join_keys, row_id, how, slice_rows)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup of any size by salting hot keys; see ``join_skewed``.

    The rows of each hot key are salted into slices, and its lookup rows are replicated for every salt value.
    Exact duplicates get the same salt; if there are very many, adaptive query execution splits that slice further.
    """
    join_keys = list(join_keys)
    sample = _sample_row_ids(df, join_keys, row_id, slice_rows)
    hot_keys = broadcast(
        sample.groupBy(*join_keys)
        .agg(count("*").alias("n_slices"))
        .where(col("n_slices") > 1)
    )
    n_salts = coalesce("n_slices", lit(1))
    salted = df.join(hot_keys, join_keys, "left").withColumn(
        "salt", pmod(F.hash(*row_id), n_salts)
    )
    replicated = lookup.join(hot_keys, join_keys, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_slices")
        .join(replicated.drop("n_slices"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def with_sequence_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    order: str,
    *,
    position: str | None = None,
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add row number, lag and lead columns per key, sorted by ``order``, a numeric column unique within the key.

    ``position`` names a zero-based row number column. ``previous`` (lag) and ``following`` (lead) map output
    column names to source columns; their values are null at group boundaries. Rows with a null key
    are dropped.
    """
    df = df.where(reduce(and_, [col(name).isNotNull() for name in key_cols]))
    previous, following = previous or {}, following or {}
    sliced = _slice_large_groups(df, key_cols, order, slice_rows)
    partition_cols = [*key_cols] if sliced is None else [*key_cols, "slice"]
    window = Window.partitionBy(*partition_cols).orderBy(order)
    new_cols = {name: lag(source).over(window) for name, source in previous.items()}
    new_cols |= {name: lead(source).over(window) for name, source in following.items()}
    if position:
        new_cols[position] = row_number().over(window).cast("bigint") - 1
    if sliced is None:
        return df.withColumns(new_cols)

    is_slice_start = lag(order).over(window).isNull()
    is_slice_end = lead(order).over(window).isNull()
    for name, source in previous.items():
        new_cols[name] = when(is_slice_start, col("row_before")[source]).otherwise(
            new_cols[name]
        )
    for name, source in following.items():
        new_cols[name] = when(is_slice_end, col("row_after")[source]).otherwise(
            new_cols[name]
        )
    if position:
        new_cols[position] += coalesce("earlier_rows", lit(0))
    boundaries = _get_slice_boundaries(
        sliced,
        key_cols,
        order,
        sorted({order, *previous.values(), *following.values()}),
    )
    return (
        sliced.fillna({"slice": 0})
        .repartition(*partition_cols)
        .join(boundaries, partition_cols, "left")
        .select(*df.columns, *[column.alias(name) for name, column in new_cols.items()])
    )


def _sample_row_ids(
    df: DataFrame, key_cols: Sequence[str], row_id: Sequence[str], slice_rows: int
) -> DataFrame:
    """Sample the key and id of about one in ``slice_rows`` rows, using a hash so that retries are deterministic."""
    columns = list(dict.fromkeys([*key_cols, *row_id]))
    row_hash = xxhash64(*columns)
    hash_threshold = -(2**63) + (2**64 - 1) // slice_rows
    rank = row_number().over(
        Window.partitionBy(pmod(row_hash, _SAMPLE_BUCKETS)).orderBy(row_hash)
    )
    ranked = (
        df.select(*columns).where(row_hash <= hash_threshold).withColumn("rank", rank)
    )
    return ranked.where(col("rank") <= _BUCKET_ROWS).drop("rank")


def _slice_large_groups(
    df: DataFrame, key_cols: Sequence[str], order: str, slice_rows: int
) -> DataFrame | None:
    """Add a ``slice`` id that increases with ``order`` for hot keys and is null for other keys.

    A key is hot if it is sampled at least twice. The sampled rows are the split points, so slices are balanced
    regardless of the distribution of ``order``. Returns None if there are no hot keys.
    """
    sample = _sample_row_ids(df, key_cols, [order], slice_rows).toArrow().to_pandas()
    sample = sample[sample.duplicated(list(key_cols), keep=False)]
    if sample.empty:
        return None
    split_points = sorted(set(map(float, sample[order])))
    bucketizer = Bucketizer(
        splits=[-math.inf, *split_points, math.inf], inputCol=order, outputCol="slice"
    )
    hot_keys_arrow = pa.Table.from_pandas(
        sample[list(key_cols)].drop_duplicates(), preserve_index=False
    )
    hot_keys = df.sparkSession.createDataFrame(hot_keys_arrow)
    return (
        bucketizer.transform(df)
        .join(
            broadcast(hot_keys.withColumn("is_large", lit(True))),
            list(key_cols),
            "left",
        )
        .withColumn("slice", when(col("is_large"), col("slice").cast("int")))
    )


def _get_slice_boundaries(
    sliced: DataFrame, key_cols: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return each slice's row offset within its key, and ``columns`` of the rows immediately before and after it."""
    window = Window.partitionBy(*key_cols).orderBy("slice")
    return (
        sliced.where(col("is_large"))
        .groupBy(*key_cols, "slice")
        .agg(
            count("*").alias("n_rows"),
            struct(*[min_by(name, order).alias(name) for name in columns]).alias(
                "first_row"
            ),
            struct(*[max_by(name, order).alias(name) for name in columns]).alias(
                "last_row"
            ),
        )
        .select(
            *key_cols,
            "slice",
            (F.sum("n_rows").over(window) - col("n_rows")).alias("earlier_rows"),
            lag("last_row").over(window).alias("row_before"),
            lead("first_row").over(window).alias("row_after"),
        )
    )
