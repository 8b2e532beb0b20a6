"""Operators for conforming DataFrames to a schema, deduplicating by key, and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by
from pyspark.sql.types import StructType


@cache
def _parse_schema_fields(schema: str) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]


def conform_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in _parse_schema_fields(schema)
        ]
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``, including any null values in it.

    Rows that tie on ``order`` must be exact duplicates. Uses an aggregation instead of a ranking window,
    so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(
        *[min_by(name, order).alias(name) for name in value_cols]
    )


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``; see ``first_per_key``."""
    value_cols = [name for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(
        *[max_by(name, order).alias(name) for name in value_cols]
    )


def semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``join_key`` exists in ``right``."""
    return left.join(right.select(join_key).distinct(), join_key, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join(dfs: Iterable[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that are unique on ``key_cols`` and share no other columns.

    The first key column must identify the series. The only shuffle partitions by that column alone, so
    downstream per-series operations need no further shuffle.
    """
    unioned = union_by_name(dfs).repartition(key_cols[0])
    return unioned.groupBy(*key_cols).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in key_cols]
    )
