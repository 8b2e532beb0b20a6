"""Model expected ILI counts from seasonality, temperature or the counts of other regions."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    cos,
    count,
    date_add,
    exp,
    expm1,
    inline,
    lit,
    log1p,
    map_from_arrays,
    regr_intercept,
    regr_r2,
    regr_slope,
    sin,
    when,
)

from epitally.analytics.geography import NATION_CODE
from epitally.analytics.ili import filter_valid_counts
from epitally.folders import materialize
from epitally.functions.measures import yearly_angle
from epitally.functions.statistics import varies
from epitally.operators.fitting import sum_matrices, with_least_squares_fit
from epitally.operators.series import filter_by_min_length, pack_series
from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 200


def temperature_regression(
    weeks: DataFrame, temperatures: DataFrame, min_weeks: int = 20
) -> DataFrame:
    """Fit a least-squares regression of ln(1 + visits) on the previous week's temperature for each region."""
    lagged_temperatures = temperatures.select(
        "region_key", date_add("week_start", 6).alias("week_date"), "tavg_f"
    )
    return (
        filter_valid_counts(weeks)
        .join(lagged_temperatures, ["region_key", "week_date"])
        .withColumn("level", log1p("num_ili"))
        .groupBy("region_key")
        .agg(
            count("*").alias("n_weeks"),
            regr_intercept("level", "tavg_f").alias("intercept"),
            when(varies("tavg_f"), regr_slope("level", "tavg_f")).alias("slope"),
            when(varies("level"), regr_r2("level", "tavg_f")).alias("r_squared"),
        )
        .where((col("n_weeks") >= min_weeks) & col("slope").isNotNull())
    )


def seasonal_baseline(weeks: DataFrame, min_weeks: int = 52) -> DataFrame:
    """Return observed and expected counts based on each region's trend and annual seasonality (Serfling's model)."""
    counts = filter_by_min_length(
        filter_valid_counts(weeks).select("region_key", "week_date", "num_ili"),
        "region_key",
        min_weeks,
    )
    angle = yearly_angle("week_date")
    fitted = with_least_squares_fit(
        counts, "region_key", log1p("num_ili"), [angle, sin(angle), cos(angle)], "level"
    )
    excess_ratio = exp(log1p("num_ili") - col("level"))
    return fitted.withColumns(
        {"expected_ili": expm1("level"), "excess_ratio": excess_ratio}
    ).drop("level")


def region_week_effects(weeks: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each positive count with its expected value, the product of a region factor and an epiweek factor.

    The factors are fitted so that expected and observed totals match for every region and every week, leaving
    local deviations in ``excess_ratio``. The national aggregate is excluded, since it contains the other regions.
    """
    nation = regions.where(col("region_code") == NATION_CODE)
    counts = weeks.where(col("num_ili") > 0).join(nation, "region_key", "left_anti")
    series = materialize(
        pack_series(counts, ["region_key"], "epiweek", "num_ili"), "series"
    )
    region_total = aggregate("points.num_ili", lit(0.0), lambda acc, x: acc + x)
    series = series.withColumn("region_total", region_total)

    epiweeks, factors = _fit_week_factors(series)
    factor_by_week = map_from_arrays(lit(epiweeks), lit(factors))
    exposure = aggregate(
        "points.epiweek", lit(0.0), lambda acc, epiweek: acc + factor_by_week[epiweek]
    )
    return (
        series.withColumn("region_factor", col("region_total") / exposure)
        .select("region_key", "region_factor", inline("points"))
        .withColumn(
            "expected_ili", col("region_factor") * factor_by_week[col("epiweek")]
        )
        .withColumn("excess_ratio", col("num_ili") / col("expected_ili"))
        .drop("region_factor")
    )


def _fit_week_factors(series: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the epiweeks and their factors, fitted by Newton's method on the Poisson log-likelihood.

    Region factors follow from week factors in closed form, so there is one parameter per study week regardless
    of the number of regions. Newton's method converges in a few passes over the data even when regions have
    few weeks in common, a case in which iterative proportional fitting would need thousands.
    """
    totals = (
        series.select(inline("points"))
        .groupBy("epiweek")
        .agg(F.sum(col("num_ili").cast("double")))
    )
    totals = sorted(totals.collect())
    epiweeks = np.array([epiweek for epiweek, _ in totals], dtype=np.int32)
    observed = np.array([total for _, total in totals], dtype=np.float64)
    if not totals:
        return epiweeks, observed
    region_weeks = series.select(
        "region_total", col("points.epiweek").alias("epiweeks")
    )

    log_factors = np.log(observed)
    step = np.zeros_like(observed)
    best_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = log_factors + step
        sums = sum_matrices(
            region_weeks,
            partial(_likelihood_terms, epiweeks=epiweeks, factors=np.exp(candidate)),
        )
        cross_products = sums[:-1]
        log_likelihood = observed @ candidate - sums[-1].sum()
        if log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        expected = cross_products.sum(axis=0)
        scale = np.sqrt(expected)
        scaled_hessian = (np.diag(expected) - cross_products) / np.outer(scale, scale)
        # Region and week factors are identifiable only up to scale; the ridge term suppresses steps in those directions.
        step = (
            np.linalg.solve(
                scaled_hessian + 1e-9 * np.eye(len(scale)),
                (observed - expected) / scale,
            )
            / scale
        )
        if np.abs(step).max() < 1e-5:
            return epiweeks, np.exp(candidate + step)
        log_factors = candidate
        best_log_likelihood = log_likelihood
        step = step / max(1.0, np.abs(step).max() / 4)
    raise ArithmeticError(f"Week factors did not converge in {_MAX_ITERATIONS} passes")


def _likelihood_terms(
    regions: pd.DataFrame, epiweeks: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the regions' contribution to the week-by-week Hessian, with their log-likelihood terms as the last row."""
    shares = np.zeros((len(regions), len(epiweeks)))
    row_indices = np.repeat(np.arange(len(regions)), regions["epiweeks"].map(len))
    col_indices = np.searchsorted(
        epiweeks, np.concatenate(regions["epiweeks"].to_list())
    )
    shares[row_indices, col_indices] = factors[col_indices]
    exposure = shares.sum(axis=1)
    shares /= exposure[:, None]
    expected = shares * regions["region_total"].to_numpy()[:, None]
    return np.vstack([expected.T @ shares, np.log(exposure) @ expected])
