"""Epidemic transmission models: reproduction number estimation and trend phase segmentation."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    median,
    pandas_udf,
    regr_slope,
    sqrt,
    struct,
    unix_date,
    when,
)

from epitally.analytics.cases import daily_new_cases, spread_gap_growth
from epitally.functions.statistics import Z_95
from epitally.functions.weeks import monday_of
from epitally.models.repair import mask_implausible_growth, remove_spikes
from epitally.operators.series import pack_series, unpack_series
from epitally.session import register_pickle_by_value
from epitally.sizes import repartition_by_size
from epitally.study import STUDY, Study

register_pickle_by_value(__name__)

# A gamma prior for the reproduction number with mean 1. Its 95% interval is 0.03 to 3.7.
PRIOR_SHAPE, PRIOR_RATE = 1.0, 1.0
# Median of the chi-squared distribution with one degree of freedom.
_CHI2_MEDIAN = 0.4549


def daily_incidence(totals: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute new cases per calendar day, removing spikes and distributing growth across reporting gaps.

    ``new_cases`` is null where a correction or error was masked. ``likely_cases`` imputes those days by
    forward-filling the 7-day rolling mean.
    """
    by_region = repartition_by_size(totals, "region_key")
    daily = mask_implausible_growth(
        daily_new_cases(remove_spikes(by_region, study), study)
    )
    window = Window.partitionBy("region_key").orderBy("calendar_day")
    rolling_mean = when(
        col("new_cases").isNotNull(), avg("new_cases").over(window.rowsBetween(-6, 0))
    )
    imputed_cases = coalesce(
        "new_cases", F.last("level", ignorenulls=True).over(window), lit(0.0)
    )
    gap_filled = spread_gap_growth(daily).withColumn("level", rolling_mean)
    return gap_filled.select(
        "region_key", "calendar_day", "new_cases", imputed_cases.alias("likely_cases")
    )


def serial_interval(
    mean_days: float = 4.7, stddev_days: float = 2.9, max_days: int = 14
) -> list[float]:
    """Return serial interval probabilities for lags of 1 to ``max_days`` days, from a discretised gamma density.

    The defaults are the estimates for COVID-19 by Nishiura et al. (2020).
    """
    shape = (mean_days / stddev_days) ** 2
    rate = mean_days / stddev_days**2
    density = [
        day ** (shape - 1) * math.exp(-rate * day) for day in range(1, max_days + 1)
    ]
    return [value / sum(density) for value in density]


def reproduction_number(
    incidence: DataFrame, interval: list[float] | None = None, window_days: int = 7
) -> DataFrame:
    """Estimate the daily reproduction number over a trailing window, with a 95% credible interval.

    Follows Cori et al. (2013): new cases are compared with total infectiousness, the sum of earlier cases
    weighted by the serial ``interval``. Days of unknown incidence are excluded from the window. Counts are
    divided by the region's ``dispersion`` to account for overdispersion, so both low counts and erratic
    reporting widen the credible interval. The output has a row for every day. Where there is no estimate,
    ``reason`` is ``short_history``, ``unknown_incidence`` or ``no_infectious_cases``.
    """
    interval = interval or serial_interval()
    region_window = Window.partitionBy("region_key")
    by_day = region_window.orderBy("calendar_day")
    trailing = by_day.rowsBetween(1 - window_days, 0)
    infectiousness = sum(
        prob * F.lag("likely_cases", lag).over(by_day)
        for lag, prob in enumerate(interval, start=1)
    )
    # Exponential growth or decline is linear on the log scale, so second differences over three windows measure noise.
    first, middle, last = (
        F.lag("window_cases", offset * window_days).over(by_day) + 1
        for offset in (2, 1, 0)
    )
    squared_second_diff = F.pow(log(first * last / (middle * middle)), 2) / (
        1 / first + 4 / middle + 1 / last
    )
    reason = (
        when(col("days_with_history") < window_days, "short_history")
        .when(col("window_cases").isNull(), "unknown_incidence")
        .when(col("window_infectious") == 0, "no_infectious_cases")
    )
    shape = PRIOR_SHAPE + col("window_cases") / col("dispersion")
    posterior_mean = when(
        reason.isNull(),
        shape / (PRIOR_RATE + col("window_infectious") / col("dispersion")),
    )

    def posterior_quantile(z_score: float) -> Column:
        """Approximate a quantile of the gamma posterior using the Wilson-Hilferty transformation."""
        return posterior_mean * F.pow(
            1 - 1 / (9 * shape) + z_score / (3 * sqrt(shape)), 3
        )

    return (
        incidence.withColumn("infectious", infectiousness)
        .withColumns(
            {
                "window_cases": F.sum("new_cases").over(trailing),
                "window_infectious": F.sum(
                    when(col("new_cases").isNotNull(), col("infectious"))
                ).over(trailing),
                "days_with_history": count("infectious").over(trailing),
            }
        )
        .withColumn("squared_bend", when(middle > 1, squared_second_diff))
        .withColumn(
            "dispersion",
            greatest(
                median("squared_bend").over(region_window) / _CHI2_MEDIAN, lit(1.0)
            ),
        )
        .select(
            "region_key",
            "calendar_day",
            "window_cases",
            posterior_mean.alias("r_mean"),
            posterior_quantile(-Z_95).alias("r_low"),
            posterior_quantile(Z_95).alias("r_high"),
            "dispersion",
            reason.alias("reason"),
        )
    )


def segment_piecewise_linear(
    time: np.ndarray,
    log_counts: np.ndarray,
    reliability: np.ndarray,
    min_length: int,
    penalty_factor: float,
) -> np.ndarray:
    """Return each point's 1-based segment id in the optimal piecewise linear fit of a log-count series.

    The segmentation exactly minimises the weighted squared error plus a per-segment penalty, using dynamic
    programming (optimal partitioning). Low counts are noisier on the log scale and are down-weighted, as are
    points with ``reliability`` below 1. The penalty is ``penalty_factor`` * ln(n) times the noise variance,
    estimated from second differences.
    """
    n = len(log_counts)
    if n < 2 * min_length:
        return np.ones(n, dtype=np.int32)
    weights = reliability / (np.exp(-log_counts) + 0.01)
    second_diffs = np.abs(np.diff(log_counts, 2)) * np.sqrt(weights[1:-1] / 6)
    penalty = (
        penalty_factor * np.log(n) * max((1.4826 * np.median(second_diffs)) ** 2, 0.5)
    )

    time = time - time.mean()
    prefix_sums = np.cumsum(
        weights
        * [np.ones(n), time, log_counts, time**2, time * log_counts, log_counts**2],
        axis=1,
    )
    prefix_sums = np.pad(prefix_sums, ((0, 0), (1, 0)))
    starts, ends = np.triu_indices(n + 1, min_length)
    w, t, y, tt, ty, yy = prefix_sums[:, ends] - prefix_sums[:, starts]
    segment_cost = np.full((n + 1, n + 1), np.inf)
    segment_cost[ends, starts] = (
        yy - y * y / w - (ty - t * y / w) ** 2 / (tt - t * t / w) + penalty
    )

    min_cost = np.full(n + 1, np.inf)
    last_start = np.zeros(n + 1, dtype=int)
    min_cost[0] = 0
    for end in range(min_length, n + 1):
        candidate_costs = min_cost + segment_cost[end]
        last_start[end] = candidate_costs.argmin()
        min_cost[end] = candidate_costs[last_start[end]]
    is_segment_start = np.zeros(n, dtype=np.int32)
    end = n
    while end:
        end = last_start[end]
        is_segment_start[end] = 1
    return is_segment_start.cumsum(dtype=np.int32)


def fit_trend_phases(
    incidence: DataFrame,
    min_weeks: int = 4,
    penalty_factor: float = 4.0,
    plateau_threshold: float = 0.03,
) -> DataFrame:
    """Segment each region's weekly incidence into phases of exponential growth or decline, one row per phase.

    ``weekly_growth`` is the fitted weekly growth rate (0.25 means +25%). ``trend`` is ``growth``, ``decline``
    or, if the absolute rate is at most ``plateau_threshold``, ``plateau``. Where the trend reverses,
    ``turning_point`` is ``peak`` or ``trough``, and ``turning_week`` is the highest or lowest week across the
    current and previous phase. Partial weeks are scaled to seven days and down-weighted. A single-week series
    has null growth and the trend ``too_short``. ``total_cases`` excludes days of unknown incidence.
    """

    @pandas_udf("array<int>")
    def assign_phases(
        times: pd.Series, log_counts: pd.Series, reliabilities: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                segment_piecewise_linear(*series, min_weeks, penalty_factor)
                for series in zip(times, log_counts, reliabilities)
            ]
        )

    weekly = (
        incidence.groupBy("region_key", monday_of("calendar_day").alias("week_start"))
        .agg(
            coalesce(F.sum("new_cases"), lit(0.0)).alias("cases"),
            log1p(7 * avg("likely_cases")).alias("level"),
            F.pow((count("new_cases") + 1) / 8, 2).alias("trust"),
        )
        .withColumn("time", unix_date("week_start") / 7)
    )
    packed = pack_series(
        weekly, ["region_key"], "week_start", "cases", "time", "level", "trust"
    )
    phases = (
        unpack_series(
            packed,
            ["region_key"],
            "phase",
            assign_phases("points.time", "points.level", "points.trust"),
        )
        .groupBy("region_key", "phase")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("n_weeks"),
            F.round(F.sum("cases")).cast("bigint").alias("total_cases"),
            expm1(regr_slope("level", "time")).alias("weekly_growth"),
            F.max(struct("level", "week_start")).alias("highest"),
            F.min(struct("level", "week_start")).alias("lowest"),
        )
    )
    growth = col("weekly_growth")
    trend = when(growth.isNull(), "too_short").when(
        F.abs(growth) <= plateau_threshold, "plateau"
    )
    trend = trend.when(growth > 0, "growth").otherwise("decline")
    return _with_turning_points(phases.withColumn("trend", trend)).drop(
        "highest", "lowest"
    )


def _with_turning_points(phases: DataFrame) -> DataFrame:
    window = Window.partitionBy("region_key").orderBy("phase")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    pair_window = window.rowsBetween(-1, 0)
    trend = col("trend")
    prev_direction = F.last(when(trend != "plateau", trend), ignorenulls=True).over(
        preceding_window
    )
    is_peak = (trend == "decline") & (prev_direction == "growth")
    is_trough = (trend == "growth") & (prev_direction == "decline")
    extremum = when(is_peak, F.max("highest").over(pair_window)).when(
        is_trough, F.min("lowest").over(pair_window)
    )
    return phases.withColumns(
        {
            "turning_point": when(is_peak, "peak").when(is_trough, "trough"),
            "turning_week": extremum["week_start"],
        }
    )
