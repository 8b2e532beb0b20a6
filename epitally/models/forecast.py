"""One-week-ahead forecasts from a single ridge regression trained on all regions.

Counts are transformed to ln(1 + count) to make small and large regions comparable. The baseline is the average
of last week and the median of the last three weeks. The model learns deviations from that baseline, with less
shrinkage as the training set grows. Each week's features are computed from earlier weeks only.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    date_add,
    expm1,
    greatest,
    lit,
    log1p,
    sin,
    sqrt,
    trunc,
    try_divide,
)

from epitally.analytics.ili import filter_valid_counts
from epitally.folders import materialize
from epitally.functions.measures import yearly_angle
from epitally.functions.statistics import clamp, median_of_three
from epitally.operators.fitting import fit_ridge_weights
from epitally.operators.series import lag_weeks

HISTORY_WEEKS = 4
# Strength of the regularization toward the baseline, as an equivalent number of training rows.
PRIOR_ROWS = 300
# Log growth beyond this is usually a reporting error, so the model gets both raw and clamped growth features.
_TYPICAL_GROWTH = 0.5
_MAX_LOG_COUNT = 44.0


def forecast_weekly_cases(
    weekly: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Forecast cases from ``first_week`` through ``last_week`` with a model trained on earlier weeks.

    A negative weekly count is treated as 0. It also signals that the cumulative total dropped and may rebound.
    """
    log_drop = log1p(
        greatest(-lag_weeks("weekly_cases", 1, "region_key", "week_start"), lit(0))
    )
    log_cases_before_drop = log1p(
        greatest(lag_weeks("weekly_cases", 2, "region_key", "week_start"), lit(0))
    )
    counts = weekly.filter(col("week_start") <= lit(last_week)).select(
        "region_key",
        "week_start",
        greatest("weekly_cases", lit(0)).alias("actual_cases"),
        greatest(log_drop - log_cases_before_drop, lit(0.0)).alias("rebound"),
    )
    forecast = forecast_next_week(
        counts, "week_start", "actual_cases", first_week, ["rebound"]
    )
    return forecast.withColumnsRenamed(
        {"previous": "previous_cases", "predicted": "predicted_cases"}
    )


def forecast_ili(
    weeks: DataFrame, temperatures: DataFrame, first_week: date
) -> DataFrame:
    """Forecast ILI visits from ``first_week`` on, adding seasonality and the latest temperature change as features.

    ``temperatures`` holds ``tavg_f`` per region and Monday. Regions with no temperature data are forecast without it.
    """
    temperature_change = col("tavg_f") - lag_weeks(
        "tavg_f", 1, "region_key", "week_start"
    )
    # The last Monday-based week to end before an epiweek's Sunday starts 13 days before that Sunday.
    weather = temperatures.select(
        "region_key",
        date_add("week_start", 13).alias("week_date"),
        clamp(temperature_change, -15.0, 15.0).alias("warming"),
    )
    angle = yearly_angle("week_date")
    counts = (
        filter_valid_counts(weeks)
        .select(
            "region_key",
            "week_date",
            "num_ili",
            sin(angle).alias("sine"),
            cos(angle).alias("cosine"),
        )
        .join(weather, ["region_key", "week_date"], "left")
    )
    forecast = forecast_next_week(
        counts, "week_date", "num_ili", first_week, ["sine", "cosine", "warming"]
    )
    return forecast.withColumnsRenamed(
        {"previous": "previous_ili", "predicted": "predicted_ili"}
    )


def forecast_next_week(
    counts: DataFrame,
    week_col: str,
    count_col: str,
    first_week: date,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Return ``previous`` and ``predicted`` counts for weeks from ``first_week`` on whose previous count is known.

    The features are the region's own history, last week's mean growth across all regions, and
    ``extra_cols``, whose nulls are filled with 0.
    """
    history_features = _history_features(week_col, count_col)
    lag_columns = {
        f"lag_{lag}": lag_weeks(count_col, lag, "region_key", week_col)
        for lag in range(1, HISTORY_WEEKS + 1)
    }
    log_previous = log1p("lag_1")
    examples = materialize(
        counts.withColumns(lag_columns)
        .withColumns(
            {
                **history_features,
                "previous": col("lag_1"),
                "growth": log1p(count_col) - log_previous,
            }
        )
        .withColumns(
            {"recent_level": log_previous - col("off_median") / 2, "constant": lit(1.0)}
        )
        .filter(col("previous").isNotNull())
        .drop(*lag_columns),
        "examples",
    )
    # One row per study week. Collect it once, because the examples are read several times.
    growth_by_week = (
        examples.groupBy(week_col)
        .agg(avg(clamp(col("growth"), -1.0, 1.0)).alias("common_growth"))
        .toArrow()
    )
    lagged_growth = counts.sparkSession.createDataFrame(growth_by_week).withColumn(
        week_col, date_add(week_col, 7)
    )
    feature_cols = ["constant", *history_features, *extra_cols, "common_growth"]
    examples = examples.join(broadcast(lagged_growth), week_col, "left").fillna(
        0.0, subset=feature_cols
    )

    training = examples.filter(col(week_col) < lit(first_week))
    training = training.withColumn("departure", log1p(count_col) - col("recent_level"))
    weights = fit_ridge_weights(training, feature_cols, "departure", PRIOR_ROWS)
    log_predicted = col("recent_level") + sum(
        weight * col(name) for name, weight in zip(feature_cols, weights)
    )
    predicted = expm1(clamp(log_predicted, 0.0, _MAX_LOG_COUNT)).alias("predicted")
    return examples.filter(col(week_col) >= lit(first_week)).select(
        "region_key", week_col, count_col, "previous", predicted
    )


def forecast_skill(
    forecast: DataFrame,
    week_col: str,
    actual_col: str,
    previous_col: str,
    predicted_col: str,
) -> DataFrame:
    """Compare monthly forecast error with that of a naive forecast that repeats last week's count.

    Both errors are RMSE on the ln(1 + count) scale. ``skill`` is the relative error reduction over the naive
    forecast; a negative value indicates that the model needs retraining.
    """

    def compute_rmsle(forecast_col: str) -> Column:
        return sqrt(avg(F.pow(log1p(forecast_col) - log1p(actual_col), 2)))

    return (
        forecast.groupBy(trunc(week_col, "month").alias("month_start"))
        .agg(
            count("*").alias("n_forecasts"),
            compute_rmsle(predicted_col).alias("model_error"),
            compute_rmsle(previous_col).alias("naive_error"),
        )
        .withColumn("skill", 1 - try_divide("model_error", "naive_error"))
    )


def _history_features(week_col: str, count_col: str) -> dict[str, Column]:
    """Build features from the ``lag_<n>`` columns, backfilling missing weeks from the next available week."""
    log_lags = [
        log1p(coalesce(*[f"lag_{n}" for n in range(lag, 0, -1)]))
        for lag in range(1, HISTORY_WEEKS + 1)
    ]
    history_window = (
        Window.partitionBy("region_key")
        .orderBy(week_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = {
        "off_median": log_lags[0] - median_of_three(*log_lags[:3]),
        "off_long_run": log_lags[0] - avg(log1p(count_col)).over(history_window),
    }
    for lag, (later, earlier) in enumerate(zip(log_lags, log_lags[1:]), start=1):
        features[f"growth_{lag}"] = later - earlier
        features[f"ordinary_growth_{lag}"] = clamp(
            later - earlier, -_TYPICAL_GROWTH, _TYPICAL_GROWTH
        )
    return features
