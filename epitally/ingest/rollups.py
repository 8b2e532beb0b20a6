"""Weekly rollup tables and their incremental refresh from the daily tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    last,
    max_by,
    min_by,
    when,
)

from epitally.functions.measures import celsius_to_fahrenheit
from epitally.functions.weeks import monday_of, monday_week, week_id_of
from epitally.operators.keyed import union_by_name
from epitally.operators.series import cumulative_to_delta
from epitally.sources.records import TEMPERATURES
from epitally.store import Derivation, Store, layouts
from epitally.study import STUDY, Study


def case_weeks(days: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute new cases per region and Monday-based week from a full daily table.

    Totals before the study period are not used as a baseline, and weeks that sum to zero or less are kept.
    """
    study_days = days.filter(study.covers_day("report_day"))
    daily_deltas = cumulative_to_delta(
        study_days, "region_key", "report_day", "cases", "new_cases"
    )
    weeks = daily_deltas.groupBy(
        "region_key", monday_week("report_day").alias("week_id")
    )
    return weeks.agg(F.sum("new_cases").alias("weekly_cases"))


def read_case_weeks(store: Store) -> DataFrame:
    """Read the weekly case table in the ``case_weeks`` schema. Unparseable manually entered weeks get a null id."""
    weeks = store.read(layouts.CASES_WEEKLY)
    return weeks.select(
        "region_key", week_id_of("week_code").alias("week_id"), "weekly_cases"
    )


def _week_bounds(day: Column) -> tuple[Column, Column]:
    return monday_of(day), date_add(monday_of(day), 6)


def _changed_week_ends(days: DataFrame, stored: DataFrame, study: Study) -> DataFrame:
    """Return the weeks with new daily rows, plus those whose new cases changed because their baseline did.

    Daily deltas form a telescoping sum: a week's new cases equal its closing total minus the last non-null
    closing total before it, however old. Daily rows are therefore needed only for weeks with new data.
    """
    study_days = days.filter(study.covers_day("report_day")).withColumn(
        "week_id", monday_week("report_day")
    )
    reported_on = when(col("cases").isNotNull(), col("report_day"))
    # Days are partially aggregated into weeks before the shuffle, and only weeks with new rows are kept.
    updated_weeks = (
        study_days.groupBy("region_key", "week_id")
        .agg(
            bool_or("is_new").alias("is_new"),
            when(count("cases") > 1, min_by("cases", reported_on)).alias("new_opening"),
            max_by("cases", reported_on).alias("new_closing"),
        )
        .filter("is_new")
    )
    has_new_days = bool_or("is_new")
    prior_weeks_window = (
        Window.partitionBy("region_key")
        .orderBy("week_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = coalesce(
        last("closing_total", ignorenulls=True).over(prior_weeks_window),
        "opening_total",
    )
    return (
        union_by_name([updated_weeks, stored])
        .repartition("region_key")
        .groupBy("region_key", "week_id")
        .agg(
            has_new_days.alias("gained"),
            when(has_new_days, F.max("new_opening"))
            .otherwise(F.max("opening_total"))
            .alias("opening_total"),
            when(has_new_days, F.max("new_closing"))
            .otherwise(F.max("closing_total"))
            .alias("closing_total"),
            F.max("weekly_cases").alias("cases_before"),
            bool_or(col("had_cases") | col("weekly_cases").isNotNull()).alias(
                "had_cases"
            ),
        )
        .withColumn("weekly_cases", col("closing_total") - baseline)
        .filter(col("gained") | ~col("weekly_cases").eqNullSafe(col("cases_before")))
    )


def _derive_weekly_cases(
    week_ends: DataFrame, stored: DataFrame, study: Study
) -> DataFrame:
    """Return weeks with a non-null case count, and soft-delete any whose only total was removed by a correction."""
    is_count_null = col("weekly_cases").isNull()
    published = week_ends.filter(~is_count_null | col("had_cases"))
    return published.withColumns({"week_code": col("week_id"), "hidden": is_count_null})


def _changed_weather_weeks(
    days: DataFrame, stored: DataFrame, study: Study
) -> DataFrame:
    """Compute mean Fahrenheit temperatures per location and Monday-based week, for weeks with an ``is_new`` day.

    Each mean ignores nulls independently. ``tmin_f`` and ``tmax_f`` are means of the daily extremes.
    """
    return (
        days.filter(study.covers_day("obs_day"))
        .groupBy("location_id", monday_week("obs_day").alias("week_id"))
        .agg(
            *[
                avg(celsius_to_fahrenheit(name)).alias(f"{name}_f")
                for name in TEMPERATURES
            ],
            count("*").alias("n_days"),
            bool_or("is_new").alias("affected"),
        )
        .filter("affected")
    )


WEEKLY_CASES = (
    Derivation(
        layouts.CASES_DAILY, layouts.CASES_WEEK_ENDS, _changed_week_ends, _week_bounds
    ),
    Derivation(layouts.CASES_WEEK_ENDS, layouts.CASES_WEEKLY, _derive_weekly_cases),
)
WEEKLY_WEATHER = (
    Derivation(
        layouts.WEATHER_DAILY,
        layouts.WEATHER_WEEKLY,
        _changed_weather_weeks,
        _week_bounds,
    ),
)
