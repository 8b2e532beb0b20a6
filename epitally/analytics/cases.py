"""Time series analytics on case counts per region.

``totals`` is a daily table of cumulative counts, ``daily`` is the output of ``daily_new_cases``, and ``weekly``
is the output of ``cases_by_week``.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    date_sub,
    datediff,
    explode,
    lit,
    log,
    sequence,
    trunc,
    when,
)

from epitally.functions.measures import positive_or_null, per_100k
from epitally.functions.weeks import monday_of
from epitally.operators.series import (
    cumulative_to_delta,
    day_of_peak,
    trailing_days_window,
    lag_weeks,
    with_streak_id,
)
from epitally.study import STUDY, Study


def daily_new_cases(totals: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute new cases per report day in the study period as the change in the total since ``previous_day``.

    Totals from before the study are not used as a baseline. Gaps are not filled, and downward corrections are kept.
    """
    study_totals = totals.filter(study.covers_day("report_day")).select(
        "region_key", "report_day", "cases"
    )
    return cumulative_to_delta(
        study_totals,
        "region_key",
        "report_day",
        "cases",
        "new_cases",
        carry={"previous_day": "report_day"},
    )


def cases_by_week(daily: DataFrame) -> DataFrame:
    """Sum new cases per region and week, Monday (``week_start``) to Sunday, without splitting at year boundaries."""
    grouped = daily.groupBy("region_key", monday_of("report_day").alias("week_start"))
    return grouped.agg(F.sum("new_cases").alias("weekly_cases"))


def with_population(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add a ``population`` column, which is null for rows with no match in ``regions``."""
    return df.join(regions.select("region_key", "population"), "region_key", "left")


def incidence(weekly: DataFrame, regions: DataFrame) -> DataFrame:
    """Join weekly cases to regions with a positive population and add the incidence rate ``per_100k``."""
    populated_regions = regions.filter(col("population") > 0)
    return weekly.join(populated_regions, "region_key").withColumn(
        "per_100k", per_100k("weekly_cases")
    )


def rolling_week_average(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the sum, daily mean and rate of new cases over the seven calendar days ending on each report day."""
    summed = daily.withColumn(
        "cases_7d",
        F.sum("new_cases").over(trailing_days_window("region_key", "report_day", 6, 0)),
    )
    return with_population(summed, regions).select(
        "region_key",
        "report_day",
        "cases_7d",
        (col("cases_7d") / 7).alias("mean_7d"),
        per_100k("cases_7d").alias("per_100k"),
    )


def weekly_growth(weekly: DataFrame) -> DataFrame:
    """Add the week-over-week growth ratio (if both weeks are positive) and the doubling time (if cases rose)."""
    ratio = col("growth_ratio")
    return (
        weekly.withColumn(
            "previous_cases", lag_weeks("weekly_cases", 1, "region_key", "week_start")
        )
        .withColumn(
            "growth_ratio",
            positive_or_null("weekly_cases") / positive_or_null("previous_cases"),
        )
        .withColumn("doubling_days", when(ratio > 1, 7 * math.log(2) / log(ratio)))
    )


def period_totals(daily: DataFrame) -> DataFrame:
    """Aggregate new cases and report days per region by month (``yyyy-MM``), year (``yyyy``) and overall (``all``)."""
    monthly = daily.groupBy(
        "region_key", trunc("report_day", "month").alias("month")
    ).agg(F.sum("new_cases").alias("new_cases"), count("*").alias("n_days"))
    # Unlike a rollup, exploding the labels preserves the partitioning by region and avoids a shuffle.
    labels = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly.withColumn("period_label", explode(labels))
        .groupBy("region_key", "period_label")
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("n_days").alias("n_days"))
    )


def spread_gap_growth(daily: DataFrame) -> DataFrame:
    """Fill date gaps by distributing each report's new cases evenly over the days since the previous report."""
    intervals = daily.withColumn("n_days", datediff("report_day", "previous_day"))
    return intervals.withColumn(
        "days_early", explode(sequence(col("n_days") - 1, lit(0)))
    ).select(
        "region_key",
        date_sub("report_day", "days_early").alias("calendar_day"),
        (col("new_cases") / col("n_days")).alias("new_cases"),
        (col("days_early") == 0).alias("reported"),
    )


def epidemic_waves(
    weekly: DataFrame, regions: DataFrame, threshold_per_100k: float = 100
) -> DataFrame:
    """Return one row per region and streak of consecutive weeks at or above the threshold, with its size and peak."""
    high_incidence_weeks = incidence(weekly, regions).filter(
        col("per_100k") >= threshold_per_100k
    )
    return (
        with_streak_id(high_incidence_weeks, "region_key", "week_start", step_days=7)
        .groupBy("region_key", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("n_weeks"),
            F.sum("weekly_cases").alias("total_cases"),
            F.max("weekly_cases").alias("peak_cases"),
            day_of_peak("week_start", "weekly_cases").alias("peak_week"),
        )
        .drop("streak")
    )
