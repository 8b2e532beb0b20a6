"""Data quality metrics for the feeds: completeness, cadence and timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    struct,
    trunc,
    weekday,
    when,
    xxhash64,
)

from epitally.functions.measures import landing_delay
from epitally.operators.keyed import union_by_name
from epitally.sources.records import (
    dated_case_reports,
    build_normalized_code_lookup,
    normalize_region_code,
)
from epitally.study import STUDY, Study


def series_row_counts(
    series: DataFrame,
    cases_daily: DataFrame,
    weather_daily: DataFrame,
    ili_weekly: DataFrame,
) -> DataFrame:
    """Return the stored row count, null count and date range for each ``feed`` and ``series_id`` in ``series``."""

    def profile_feed(
        feed: str, df: DataFrame, key_col: str, date_col: str, value_col: str
    ) -> DataFrame:
        return df.groupBy(lit(feed).alias("feed"), col(key_col).alias("series_id")).agg(
            count("*").alias("n_rows"),
            count_if(col(value_col).isNull()).alias("n_missing"),
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
        )

    profiles = [
        profile_feed("cases", cases_daily, "region_key", "report_day", "cases"),
        profile_feed("weather", weather_daily, "location_id", "obs_day", "tavg"),
        profile_feed("ili", ili_weekly, "region_key", "week_date", "num_ili"),
    ]
    return series.join(union_by_name(profiles), ["feed", "series_id"], "left").fillna(
        {"n_rows": 0, "n_missing": 0}
    )


def audit_region_codes(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """List each region code in the ILI feed with its key or, if unmatched, a suggestion ignoring padding and case."""
    exact_lookup = regions.groupBy("region_code").agg(
        F.min("region_key").alias("region_key")
    )
    return (
        reports.filter(col("region_code").isNotNull())
        .groupBy("region_code")
        .agg(count_distinct("report_id").alias("n_reports"))
        .join(exact_lookup, "region_code", "left")
        .withColumn("tidied", normalize_region_code())
        .join(build_normalized_code_lookup(regions), "tidied", "left")
        .withColumn(
            "suggested_key", when(col("region_key").isNull(), col("likely_key"))
        )
        .select("region_code", "n_reports", "region_key", "suggested_key")
    )


def reporting_gaps(daily: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Find gaps where consecutive reports are more than ``tolerance_days`` apart."""
    days_apart = datediff("report_day", "previous_day")
    return daily.filter(days_apart > tolerance_days).select(
        "region_key",
        col("previous_day").alias("last_day"),
        col("report_day").alias("resumed_day"),
        (days_apart - 1).alias("missing_days"),
        col("new_cases").alias("booked_cases"),
    )


def reporting_cadence(daily: DataFrame) -> DataFrame:
    """Classify each region's cadence from its most common reporting interval and its share of weekend reports.

    The ``cadence`` is ``daily``, ``weekdays`` (daily, but under 5% of reports fall on weekends), ``weekly``
    or ``irregular``. It indicates whether a region's data is meaningful at daily or only at weekly granularity.
    """
    modal_interval = col("usual_days_apart")
    is_weekend = weekday("report_day") >= 5
    cadence = (
        when((modal_interval == 1) & (col("weekend_report_share") < 0.05), "weekdays")
        .when(modal_interval == 1, "daily")
        .when(modal_interval == 7, "weekly")
        .otherwise("irregular")
    )
    interval_counts = daily.groupBy(
        "region_key", datediff("report_day", "previous_day").alias("days_apart")
    ).agg(count("*").alias("n_reports"), count_if(is_weekend).alias("on_weekends"))
    return (
        interval_counts.groupBy("region_key")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            max_by("days_apart", struct("n_reports", -col("days_apart"))).alias(
                "usual_days_apart"
            ),
            (F.sum("on_weekends") / F.sum("n_reports")).alias("weekend_report_share"),
        )
        .withColumn("cadence", cadence)
    )


def reporting_coverage(reports: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Count rows and estimate distinct regions and region-days, per landing month and overall (``all``).

    The monthly HyperLogLog sketches are merged for the total. With ``lg_config_k=15`` the standard error is 0.6%.
    """
    month = trunc(col("landed_at").cast("date"), "month")
    monthly = (
        dated_case_reports(reports)
        .groupBy(month.alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("region_key", lg_config_k).alias("regions"),
            hll_sketch_agg(xxhash64("region_key", "report_day"), lg_config_k).alias(
                "region_days"
            ),
        )
    )
    return (
        monthly.withColumn(
            "landing_month", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("landing_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("regions")).alias("n_regions"),
            hll_sketch_estimate(hll_union_agg("region_days")).alias("n_region_days"),
        )
    )


def landing_delays(reports: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute the maximum, p50, p90 and p99 landing delay of each region's case reports, in days.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact percentiles.
    """
    histogram = (
        dated_case_reports(reports, study)
        .groupBy("region_key", landing_delay("report_day").alias("delay"))
        .agg(count("*").alias("n_rows"))
    )
    region_window = Window.partitionBy("region_key")
    cumulative_pct = (
        F.sum("n_rows").over(region_window.orderBy("delay"))
        * 100
        / F.sum("n_rows").over(region_window)
    )
    percentile_exprs = [
        F.min(when(col("percent_landed") >= percentile, col("delay"))).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    ]
    return (
        histogram.withColumn("percent_landed", cumulative_pct)
        .groupBy("region_key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("delay").alias("max_delay"),
            *percentile_exprs,
        )
    )
