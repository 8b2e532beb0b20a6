"""Correction, nowcasting and imputation of erroneous, provisional or missing values."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    pandas_udf,
    try_divide,
    when,
)

from epitally.analytics.ili import filter_valid_counts
from epitally.analytics.weather import COLDEST_PLAUSIBLE, HOTTEST_PLAUSIBLE
from epitally.functions.measures import positive_or_null
from epitally.functions.statistics import clamp
from epitally.operators.fitting import with_pooled_mean
from epitally.operators.series import pack_series, unpack_series
from epitally.session import register_pickle_by_value
from epitally.sources.records import valid_ili
from epitally.study import STUDY, Study

register_pickle_by_value(__name__)


def _filter_reported_totals(totals: DataFrame, study: Study) -> DataFrame:
    return totals.where(col("cases").isNotNull() & study.covers_day("report_day"))


def pool_adjacent_violators(values: np.ndarray) -> np.ndarray:
    """Return the non-decreasing least-squares fit to integer ``values``, computed in linear time."""
    block_sums, block_sizes = [], []
    for block_sum in values.tolist():
        block_size = 1
        while block_sums and block_sums[-1] * block_size > block_sum * block_sizes[-1]:
            block_sum += block_sums.pop()
            block_size += block_sizes.pop()
        block_sums.append(block_sum)
        block_sizes.append(block_size)
    return np.repeat(
        [
            block_sum / block_size
            for block_sum, block_size in zip(block_sums, block_sizes)
        ],
        block_sizes,
    )


def monotone_case_totals(totals: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return cumulative totals with ``repaired_cases``, their closest non-decreasing fit (isotonic regression)."""

    @pandas_udf("array<double>")
    def fit_isotonic(series: pd.Series) -> pd.Series:
        return series.map(pool_adjacent_violators)

    packed = pack_series(
        _filter_reported_totals(totals, study), ["region_key"], "report_day", "cases"
    )
    return unpack_series(
        packed, ["region_key"], "repaired_cases", fit_isotonic("points.cases")
    )


def remove_spikes(totals: DataFrame, study: Study = STUDY) -> DataFrame:
    """Remove isolated outliers from cumulative totals, such as a drop to 0 or an extra digit.

    A total is an outlier if its two neighbours are non-decreasing and it lies outside their range. Two
    consecutive outliers indicate a reporting correction instead, so both are kept.
    """
    window = Window.partitionBy("region_key").orderBy("report_day")
    prev_cases, next_cases = (
        offset_fn("cases").over(window) for offset_fn in (lag, lead)
    )
    is_outlier = coalesce(
        (prev_cases <= next_cases) & ~col("cases").between(prev_cases, next_cases),
        lit(False),
    )
    has_adjacent_outlier = lag("sticks_out", 1, False).over(window) | lead(
        "sticks_out", 1, False
    ).over(window)
    return (
        _filter_reported_totals(totals, study)
        .withColumn("sticks_out", is_outlier)
        .withColumn("sticks_out", col("sticks_out") & ~has_adjacent_outlier)
        .where(~col("sticks_out"))
        .drop("sticks_out")
    )


def mask_implausible_growth(
    daily: DataFrame, radius: int = 7, spike_factor: float = 5
) -> DataFrame:
    """Set ``new_cases`` to null where the delta between two totals is a reporting artefact.

    This masks decreases, sudden increases that roughly offset a decrease within ``radius`` reports, and increases
    more than ``spike_factor`` times any other within that radius. The last case indicates a reporting backlog,
    or an error in the first or last total, which spike removal misses because it has only one neighbour.
    """
    window = Window.partitionBy("region_key").orderBy("report_day")
    delta = col("new_cases")
    max_decrease = -F.min(delta).over(window.rowsBetween(-radius, radius))
    is_sudden_increase = delta > 2.0 * greatest(
        lag(delta).over(window), lead(delta).over(window), lit(0)
    )
    offsets_decrease = is_sudden_increase & delta.between(
        max_decrease / 2, max_decrease * 2.0
    )
    max_increase = greatest(
        *[
            F.max(delta).over(window.rowsBetween(*frame))
            for frame in ((-radius, -1), (1, radius))
        ]
    )
    is_spike = delta > spike_factor * (F.abs(max_increase) + 1.0)
    return daily.withColumn(
        "new_cases",
        when((delta < 0) | offsets_decrease | is_spike, None).otherwise(delta),
    )


def nowcast_ili_revisions(
    reports: DataFrame, regions: DataFrame, first_epiweek: int, study: Study = STUDY
) -> DataFrame:
    """Predict the final ILI count from the initial count for each revised week from ``first_epiweek`` onwards.

    Revision size varies by region, so each region gets its own revision factor, fitted on the epiweeks
    before ``first_epiweek`` and shrunk towards the global factor when the region has little history.
    """
    weekly_counts = (
        filter_valid_counts(reports)
        .groupBy("region_code", "epiweek")
        .agg(
            min_by("num_ili", "report_id").alias("first_ili"),
            max_by("num_ili", "report_id").alias("final_ili"),
            (F.min("report_id") < F.max("report_id")).alias("was_resent"),
        )
    )
    revised = valid_ili(weekly_counts.where("was_resent"), regions, study)
    revised = revised.select("region_key", "epiweek", "first_ili", "final_ili")
    log_factor = clamp(
        log(positive_or_null("final_ili") / positive_or_null("first_ili")), -2.0, 2.0
    )
    # Ratios of small counts are noisy, so down-weight weeks with an initial count below 50.
    weight = least("first_ili", lit(50)) / 50
    train_log_factor = when(col("epiweek") < first_epiweek, log_factor)
    fitted = with_pooled_mean(
        revised,
        "region_key",
        train_log_factor,
        weight,
        prior_weight=0.5,
        name="log_factor",
    )
    holdout = fitted.where(col("epiweek") >= first_epiweek)
    return holdout.withColumn(
        "predicted_ili", col("first_ili") * exp("log_factor")
    ).drop("log_factor")


def impute_mean_temperature(daily_weather: DataFrame, holdout_start: date) -> DataFrame:
    """Predict ``tavg`` from ``tmin`` and ``tmax`` for days where it is null and days from ``holdout_start`` onwards.

    The relative offset of the daily mean from the midpoint of the range is fitted per location, using earlier
    days that have all three values. Locations without training data fall back to the global offset.
    """
    tavg = col("tavg")
    tmin = col("tmin")
    tmax = col("tmax")
    valid_days = daily_weather.where(
        (tmin >= COLDEST_PLAUSIBLE) & (tmin <= tmax) & (tmax <= HOTTEST_PLAUSIBLE)
    )
    valid_days = valid_days.select("location_id", "obs_day", "tavg", "tmin", "tmax")
    midpoint = (tmin + tmax) / 2
    temp_range = tmax - tmin
    is_training = tavg.isNotNull() & (col("obs_day") < lit(holdout_start))
    relative_offset = when(
        is_training, clamp(try_divide(tavg - midpoint, temp_range), -0.5, 0.5)
    )
    # Days are weighted by their temperature range in degrees, so the prior is equivalent to five typical days.
    fitted = with_pooled_mean(
        valid_days,
        "location_id",
        relative_offset,
        temp_range,
        prior_weight=50.0,
        name="lean",
    )
    predicted = clamp(midpoint + col("lean") * temp_range, tmin, tmax)
    return fitted.where(~is_training).select(
        "location_id", "obs_day", "tavg", predicted.alias("predicted_tavg")
    )
