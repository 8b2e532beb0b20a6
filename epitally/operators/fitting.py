"""Building blocks for fitting per-series and global models."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from epitally.folders import materialize
from epitally.functions.binding import let

# A regressor whose residual sum of squares is at most this is treated as collinear with the preceding ones.
_SUM_SQUARES_EPSILON = 1e-18


def with_least_squares_fit(
    df: DataFrame,
    series_col: str,
    target: Column,
    regressors: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add the per-series ordinary least-squares fit of ``target`` on an intercept and ``regressors``.

    Regressors are projected out sequentially (modified Gram-Schmidt). This is numerically stable and
    needs only per-series sums, so the fit takes a few window aggregations and a single shuffle.
    """
    window = Window.partitionBy(series_col)
    terms = {
        f"term_{index}": column for index, column in enumerate([*regressors, target])
    }
    remaining_terms = list(terms)
    residuals = df.withColumns(
        {term: column - avg(column).over(window) for term, column in terms.items()}
    )
    while len(remaining_terms) > 1:
        basis = col(remaining_terms.pop(0))
        sum_squares = F.sum(basis * basis).over(window)
        scaled_basis = when(
            sum_squares > _SUM_SQUARES_EPSILON, basis / sum_squares
        ).otherwise(0.0)
        residuals = residuals.withColumns(
            {
                term: col(term) - scaled_basis * F.sum(basis * col(term)).over(window)
                for term in remaining_terms
            }
        )
    return residuals.withColumn(name, target - col(remaining_terms[0])).drop(*terms)


def fit_ridge_weights(
    df: DataFrame, features: Sequence[str], target_col: str, prior_count: float
) -> list[float]:
    """Fit ridge coefficients of ``features`` for ``target_col``, shrunk towards 0 by ``prior_count`` pseudo-rows.

    The normal equations are aggregated in one pass. A feature with no observations, as in an empty table,
    gets a coefficient of 0.
    """
    products_sql = ", ".join(
        f"sum({left} * {right})"
        for left in features
        for right in (*features, target_col)
    )
    n_rows, sums = df.selectExpr("count(*)", f"array({products_sql})").first()
    sums = np.array([value or 0.0 for value in sums]).reshape(len(features), -1)
    gram, xty = sums[:, :-1], sums[:, -1]
    penalty = np.diag(gram.diagonal() * prior_count / max(n_rows, 1))
    return np.linalg.lstsq(gram + penalty, xty, rcond=None)[0].tolist()


def with_pooled_mean(
    df: DataFrame,
    series_col: str,
    value: Column,
    weight: Column,
    prior_weight: float,
    name: str,
) -> DataFrame:
    """Add the per-series weighted mean of ``value``, shrunk towards the global mean (partial pooling).

    The global mean acts as a prior with weight ``prior_weight``, so a series with no observations falls back to it.
    Rows with a null value receive the estimate but do not contribute to it.
    """
    df = materialize(df, "evidence")
    weighted_sum = F.sum(value * weight)
    total_weight = F.sum(when(value.isNotNull(), weight))
    global_mean = df.select(try_divide(weighted_sum, total_weight)).first()[0] or 0.0
    window = Window.partitionBy(series_col)
    series_sum, series_weight = (
        coalesce(agg.over(window), lit(0.0)) for agg in (weighted_sum, total_weight)
    )
    return df.withColumn(
        name, (series_sum + prior_weight * global_mean) / (series_weight + prior_weight)
    )


def to_dense_vectors(
    df: DataFrame, series_col: str, index: Column, value: Column, length: int
) -> DataFrame:
    """Build one dense ``vector`` per series from at most one value per ``index``, filling missing entries with 0."""
    value_by_index = map_from_entries(
        collect_list(struct(index.cast("int"), value.cast("double")))
    )
    indices = sequence(lit(0), lit(length - 1))
    dense = let(
        value_by_index,
        lambda values: transform(indices, lambda i: coalesce(values[i], lit(0.0))),
    )
    return df.groupBy(series_col).agg(dense.alias("vector"))


def sum_matrices(
    df: DataFrame, matrix_fn: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum the small, fixed-shape matrices that ``matrix_fn`` returns for each batch of ``df``.

    Batches are pre-aggregated within each partition, then shuffled by matrix row to distribute the final
    aggregation. Returns an empty array if ``df`` has no rows.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = sum(matrix_fn(batch) for batch in batches)
        if isinstance(partial_sum, np.ndarray):
            yield pd.DataFrame(
                {"row": range(len(partial_sum)), "values": list(partial_sum)}
            )

    summed_rows = (
        df.mapInPandas(sum_partition, "row INT, values ARRAY<DOUBLE>")
        .groupBy("row")
        .agg(Summarizer.sum(array_to_vector(col("values"))))
        .collect()
    )
    return np.array(
        [
            values.toArray()
            for _, values in sorted(summed_rows, key=lambda record: record["row"])
        ]
    )
