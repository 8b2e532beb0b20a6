"""Estimate illness attributable to cold using the two-stage design of Gasparrini et al. (2015).

1. For each region, fit a distributed-lag non-linear regression of ln(1 + count) on cold exposure in the current
   and previous three weeks. A time spline controls for seasonality and epidemic waves, so only deviations
   from the seasonal pattern inform the estimate.
2. Pool the regions for each disease with a random-effects meta-analysis.
3. Shrink each region's estimate toward the pooled effect, and compare its weekly counts with a counterfactual
   without cold.

The result is an association adjusted for time, not proof of causation.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    flatten,
    greatest,
    least,
    lit,
    pandas_udf,
    size,
    try_divide,
    unix_date,
)

from epitally.analytics.panel import unpivot_by_disease
from epitally.analytics.report import COVID, FLU
from epitally.folders import materialize
from epitally.functions.statistics import Z_95
from epitally.operators.fitting import sum_matrices
from epitally.operators.series import pack_series, lag_weeks
from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Cold exposure starts below the first threshold, and the slope of its effect may change below the second.
MILD_F, FREEZING_F = 65.0, 32.0
# Groups of lags, in weeks, that share a coefficient.
LAG_GROUPS = ((0,), (1,), (2, 3))
# The time spline has eight knots per year.
KNOT_SPACING_DAYS = 46

_DISEASES = (COVID, FLU)
_N_TERMS = 2 * len(LAG_GROUPS)
_TYPICAL_RESIDUAL = 0.5
# Candidate between-region variances of a coefficient for the maximum-likelihood grid search.
_VARIANCE_GRID = np.concatenate([[0.0], np.geomspace(1e-6, 1e-1, 11)])
# Regression terms for a month at freezing. Cold exposure is measured in tens of degrees.
_FREEZING_TERMS = np.repeat([(MILD_F - FREEZING_F) / 10, 0.0], len(LAG_GROUPS))


@dataclass(frozen=True)
class PooledEffect:
    """The mean effect across regions, its covariance, and the between-region variance."""

    mean: np.ndarray
    covariance: np.ndarray
    between_regions: float


def cold_attributable_illness(panel: DataFrame) -> DataFrame:
    """Estimate cold-attributable illness per disease and region with at least one week of illness and weather data.

    ``attributable_fraction`` comes with a 95% interval. ``freezing_risk_ratio`` compares a month at freezing
    with a mild month in the region, and ``pooled_risk_ratio`` does so across all regions. The smaller ``n_weeks``,
    the more the estimate shrinks toward the pooled effect and its interval reflects the between-region variance.
    """

    @pandas_udf("array<double>")
    def compute_sufficient_stats(
        days: pd.Series, counts: pd.Series, terms: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                regional_information_and_score(*series).ravel()
                for series in zip(days, counts, terms)
            ]
        )

    weeks = (
        _with_cold_terms(panel)
        .select(
            "region_key",
            unix_date("week_start").alias("day"),
            "terms",
            unpivot_by_disease("weekly_cases", "num_ili", "ill"),
        )
        .where(col("ill") >= 0)
    )
    series = pack_series(
        weeks, ["region_key", "disease"], "day", "ill", "terms"
    ).select(
        "disease",
        "region_key",
        "points.day",
        "points.ill",
        flatten("points.terms").alias("terms"),
    )
    series = materialize(
        series.withColumn("evidence", compute_sufficient_stats("day", "ill", "terms")),
        "evidence",
    )
    sums = sum_matrices(series.select("disease", "evidence"), _pooling_terms)
    pooled = {
        disease: _estimate_pooled_effect(terms)
        for disease, terms in zip(_DISEASES, sums)
    }

    @pandas_udf(
        "attributable DOUBLE, error DOUBLE, freezing_risk_ratio DOUBLE, pooled_risk_ratio DOUBLE"
    )
    def compute_burden(
        diseases: pd.Series, stats: pd.Series, counts: pd.Series, terms: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _estimate_burden(pooled[disease], *args)
                for disease, *args in zip(diseases, stats, counts, terms)
            ]
        )

    def attributable_fraction(z_score: float) -> Column:
        fraction = try_divide(
            col("burden.attributable") + z_score * col("burden.error"), "illness"
        )
        return least(coalesce(fraction, lit(0.0)), lit(1.0))

    total_illness = aggregate("ill", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return series.withColumns(
        {
            "burden": compute_burden("disease", "evidence", "ill", "terms"),
            "illness": total_illness,
        }
    ).select(
        "disease",
        "region_key",
        size("ill").alias("n_weeks"),
        "illness",
        col("burden.attributable").alias("attributable_illness"),
        attributable_fraction(0).alias("attributable_fraction"),
        attributable_fraction(-Z_95).alias("fraction_low"),
        attributable_fraction(Z_95).alias("fraction_high"),
        "burden.freezing_risk_ratio",
        "burden.pooled_risk_ratio",
    )


def _with_cold_terms(panel: DataFrame) -> DataFrame:
    """Add the regression's cold exposure ``terms``, dropping weeks with a missing temperature at any lag."""
    lag_columns = {
        f"lag_{lag}": lag_weeks("tavg_f", lag, "region_key", "week_start")
        for lag in sum(LAG_GROUPS, ())
    }
    terms = [
        sum(greatest(threshold - col(f"lag_{lag}"), lit(0.0)) for lag in lags)
        / (10 * len(lags))
        for threshold in (MILD_F, FREEZING_F)
        for lags in LAG_GROUPS
    ]
    with_weather = panel.where(col("tavg_f").isNotNull())
    return (
        with_weather.withColumns(lag_columns)
        .dropna(subset=list(lag_columns))
        .withColumn("terms", array(*terms))
    )


def _time_spline_basis(days: np.ndarray) -> np.ndarray:
    """Build a cubic B-spline basis on uniform knots. A linear spline would leak seasonality into the cold terms."""
    position = (days - days[0]) / KNOT_SPACING_DAYS
    distance = np.abs(position[:, None] - np.arange(-1, position[-1] + 2))
    return np.maximum(2 - distance, 0) ** 3 - 4 * np.maximum(1 - distance, 0) ** 3


def regional_information_and_score(
    days: np.ndarray, counts: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Return one series' information matrix for the cold coefficients, with the score as the last row.

    Unlike a point estimate, these statistics are defined even for a region that never drops below freezing.
    Outlier weeks, mostly reporting errors, are downweighted to count no more than a typical large residual.
    """
    basis = _time_spline_basis(days)
    observed = np.column_stack([terms.reshape(len(days), _N_TERMS), np.log1p(counts)])
    sqrt_weights = np.ones((len(days), 1))
    for _ in range(4):
        spline_coefs, _, basis_rank, _ = np.linalg.lstsq(
            basis * sqrt_weights, observed * sqrt_weights, rcond=None
        )
        detrended = (observed - basis @ spline_coefs) * sqrt_weights
        cold_terms = detrended[:, :-1]
        response = detrended[:, -1]
        residuals = (
            response - cold_terms @ np.linalg.lstsq(cold_terms, response, rcond=None)[0]
        )
        abs_residuals = np.abs(residuals[:, None]) / sqrt_weights
        outlier_threshold = max(4 * np.median(abs_residuals), 1e-3)
        sqrt_weights = outlier_threshold / np.maximum(abs_residuals, outlier_threshold)
    # A short series is fitted exactly, so add one pseudo-residual to avoid overstating its precision.
    variance = (residuals @ residuals + _TYPICAL_RESIDUAL**2) / (
        max(len(days) - basis_rank - _N_TERMS, 0) + 1
    )
    # Floor the variance to allow for sampling noise, so a constant series of small counts gets little weight.
    variance = max(variance, np.mean(0.25 / (1 + counts)))
    return np.vstack([cold_terms.T @ cold_terms, response @ cold_terms]) / variance


def _pooling_terms(regions: pd.DataFrame) -> np.ndarray:
    """Compute the meta-analysis sums for each disease and candidate between-region variance."""
    stats = np.stack(regions["evidence"]).reshape(len(regions), _N_TERMS + 1, _N_TERMS)
    information, score = stats[:, :-1], stats[:, -1]
    terms_by_variance = []
    for variance in _VARIANCE_GRID:
        variance_inflation = np.eye(_N_TERMS) + variance * information
        marginal_stats = np.linalg.solve(variance_inflation, stats.transpose(0, 2, 1))
        deviance = np.linalg.slogdet(variance_inflation)[1] - variance * (
            score * marginal_stats[:, :, -1]
        ).sum(axis=1)
        terms_by_variance += [
            marginal_stats.reshape(len(regions), -1),
            deviance[:, None],
        ]
    disease_indicators = np.array(
        [regions["disease"] == disease for disease in _DISEASES], dtype=float
    )
    return disease_indicators @ np.hstack(terms_by_variance)


def _estimate_pooled_effect(sums: np.ndarray) -> PooledEffect:
    """Estimate the pooled effect at the between-region variance with the highest likelihood."""
    candidates = []
    for variance, terms in zip(_VARIANCE_GRID, sums.reshape(len(_VARIANCE_GRID), -1)):
        marginal_stats = terms[:-1].reshape(_N_TERMS, _N_TERMS + 1)
        # A weak zero-mean prior regularizes coefficients that no region's data identifies.
        covariance = np.linalg.inv(marginal_stats[:, :-1] + np.eye(_N_TERMS))
        mean = covariance @ marginal_stats[:, -1]
        candidates.append(
            (
                terms[-1] - marginal_stats[:, -1] @ mean,
                PooledEffect(mean, covariance, variance),
            )
        )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _estimate_burden(
    pooled: PooledEffect, stats: np.ndarray, counts: np.ndarray, terms: np.ndarray
) -> dict[str, float]:
    """Estimate attributable illness from a series' best linear unbiased prediction, with a delta-method standard error."""
    stats = stats.reshape(-1, _N_TERMS)
    cold_terms = terms.reshape(-1, _N_TERMS)
    shrinkage = np.linalg.inv(np.eye(_N_TERMS) + pooled.between_regions * stats[:-1])
    effect = shrinkage @ (pooled.mean + pooled.between_regions * stats[-1])
    covariance = (
        pooled.between_regions * shrinkage + shrinkage @ pooled.covariance @ shrinkage
    )
    counterfactual = counts * np.exp(-cold_terms @ effect)
    gradient = counterfactual @ cold_terms
    return {
        "attributable": (counts - counterfactual).sum(),
        "error": np.sqrt(gradient @ covariance @ gradient),
        "freezing_risk_ratio": np.exp(_FREEZING_TERMS @ effect),
        "pooled_risk_ratio": np.exp(_FREEZING_TERMS @ pooled.mean),
    }
