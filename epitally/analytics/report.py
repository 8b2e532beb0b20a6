"""Build the seasonal report: weekly COVID-19 and flu series tagged with summer and winter seasons."""

import logging
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, explode, lit, when

from epitally.functions.binding import evaluate_once
from epitally.functions.measures import count_label
from epitally.functions.weeks import decode_week, month_starts, quarter_label
from epitally.ingest.rollups import read_case_weeks
from epitally.operators.intervals import join_intervals
from epitally.operators.keyed import union_by_name
from epitally.operators.series import day_of_peak
from epitally.store import Store
from epitally.store.layouts import CASES_WEEKLY, ILI_WEEKLY

log = logging.getLogger(__name__)

COVID, FLU = "covid", "flu"
REPORT_ORDER = ("disease", "region_key", "week_id", "season_start")


def tag_seasons(
    df: DataFrame, date_col: str, seasons: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each row to every season interval containing ``date_col``, adding ``season_start`` and ``season``."""
    return join_intervals(
        df, date_col, seasons, "season_start", "season_end", how
    ).drop("season_end")


def filter_regions(df: DataFrame, region_keys: Sequence[int] | None) -> DataFrame:
    """Filter to the given regions, or return all rows if ``region_keys`` is None."""
    return (
        df if region_keys is None else df.filter(col("region_key").isin(*region_keys))
    )


def filter_reportable_weeks(
    weekly: DataFrame, week_id: str, value_col: str, *extra_cols: str
) -> DataFrame:
    """Keep weeks with a positive value and a parseable id, and add each week's Monday as ``week_start``.

    A week split at the year boundary remains two rows with the same date.
    """
    return (
        weekly.filter(col(value_col) > 0)
        .select(
            "region_key",
            week_id,
            evaluate_once(decode_week(week_id)).alias("week_start"),
            value_col,
            *extra_cols,
        )
        .filter(col("week_start").isNotNull())
    )


def cases_series(cases_weekly: DataFrame, week_id: str = "week_id") -> DataFrame:
    """Convert a weekly case table to time series. The ``week_id`` column may contain integers or strings."""
    return filter_reportable_weeks(cases_weekly, week_id, "weekly_cases")


def ili_series(ili_weekly: DataFrame) -> DataFrame:
    """Convert a weekly ILI table to time series of ``total_ili``.

    Its Sunday-based weeks are treated as Monday-based, so both diseases align on the same dates.
    """
    totals = ili_weekly.groupBy("region_key", "week_id").agg(
        F.sum("num_ili").alias("total_ili")
    )
    return filter_reportable_weeks(totals, "week_id", "total_ili")


def seasonal_report(
    cases_weekly: DataFrame, ili_weekly: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return one row per disease, region, reportable week and matching season (null if no season matches)."""

    def to_report_schema(disease: str, series: DataFrame, value_col: str) -> DataFrame:
        return series.select(
            lit(disease).alias("disease"),
            "region_key",
            "week_id",
            "week_start",
            col(value_col).alias("value"),
            count_label(col(value_col)).alias("value_label"),
        )

    covid = to_report_schema(COVID, cases_series(cases_weekly), "weekly_cases")
    flu = to_report_schema(FLU, ili_series(ili_weekly), "total_ili")
    return tag_seasons(covid.unionByName(flu), "week_start", seasons)


def _read_weekly_tables(
    store: Store, region_keys: Sequence[int] | None
) -> tuple[DataFrame, DataFrame]:
    store.require((CASES_WEEKLY, ILI_WEEKLY))
    return filter_regions(read_case_weeks(store), region_keys), filter_regions(
        store.read(ILI_WEEKLY), region_keys
    )


def _union_weekly_values(cases_weekly: DataFrame, ili_weekly: DataFrame) -> DataFrame:
    covid = cases_weekly.withColumnRenamed("weekly_cases", "value").withColumn(
        "disease", lit(COVID)
    )
    flu = ili_weekly.groupBy("region_key", "week_id").agg(
        F.sum("num_ili").alias("value"), lit(FLU).alias("disease")
    )
    return covid.unionByName(flu).filter(col("week_id").isNotNull())


def _find_empty_series(
    weekly_values: DataFrame, regions: Mapping[str | int, int | None]
) -> list[tuple]:
    """Log a warning and return ``(name, key, disease, notice)`` for each series of ``regions`` with no positive value."""
    peak_rows = weekly_values.groupBy("region_key", "disease").max("value").collect()
    peaks = {(key, disease): peak for key, disease, peak in peak_rows}
    empty_series = []
    for (name, key), disease in product(regions.items(), (COVID, FLU)):
        if (peaks.get((key, disease)) or 0) <= 0:
            notice = (
                "unknown_region"
                if key is None
                else "nothing_positive" if (key, disease) in peaks else "no_data"
            )
            log.warning("No %s series for region %r: %s", disease, name, notice)
            empty_series.append((name, key, disease, notice))
    return empty_series


def read_region_series(
    store: Store, regions: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Read both diseases' positive weekly values, loading only the regions that exactly match ``codes``.

    For a series with no positive week, log a warning and return one row whose ``notice`` gives the reason:
    ``unknown_region``, ``no_data`` or ``nothing_positive``.
    """
    matched_regions = regions.filter(col("region_code").isin(*codes)).select(
        "region_code", "region_key"
    )
    key_by_code = dict.fromkeys(codes) | dict(matched_regions.collect())
    weekly_values = _union_weekly_values(
        *_read_weekly_tables(
            store, [key for key in key_by_code.values() if key is not None]
        )
    )
    notices = store.spark.createDataFrame(
        _find_empty_series(weekly_values, key_by_code),
        "region_code STRING, region_key BIGINT, disease STRING, notice STRING",
    )
    positive_weeks = weekly_values.filter(col("value") > 0).join(
        broadcast(matched_regions), "region_key"
    )
    return union_by_name(
        [positive_weeks.withColumn("week_start", decode_week("week_id")), notices]
    ).select(
        "region_code",
        "region_key",
        "disease",
        "week_id",
        "week_start",
        "value",
        "notice",
    )


def build_report_from_store(
    store: Store, seasons: DataFrame, region_keys: Sequence[int] | None = None
) -> DataFrame:
    """Build a store's seasonal report. If ``region_keys`` is given, filter to them and warn about their empty series.

    Raises a single error listing all required tables that are missing.
    """
    weekly_tables = _read_weekly_tables(store, region_keys)
    if region_keys:
        _find_empty_series(
            _union_weekly_values(*weekly_tables), dict(zip(region_keys, region_keys))
        )
    return seasonal_report(*weekly_tables, seasons)


def publish_report(
    store: Store,
    seasons: DataFrame,
    output_dir: str,
    region_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Write the globally sorted seasonal report to ``output_dir``, which must not exist yet, and read it back."""
    report = build_report_from_store(store, seasons, region_keys)
    report.orderBy(*REPORT_ORDER).write.parquet(output_dir)
    return store.spark.read.schema(report.schema).parquet(output_dir)


def season_summary(report: DataFrame) -> DataFrame:
    """Compute week count, total and peak per disease, region and season, merging weeks split at the year boundary."""
    season_keys = ["disease", "region_key", "season_start", "season"]
    season_weeks = report.filter(col("season_start").isNotNull()).repartition(
        "disease", "region_key"
    )
    return (
        season_weeks.groupBy(*season_keys, "week_start")
        .agg(F.sum("value").alias("value"))
        .groupBy(*season_keys)
        .agg(
            count("*").alias("n_weeks"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak_value"),
            day_of_peak("week_start", "value").alias("peak_week"),
        )
    )


def winter_summer_ratio(report: DataFrame) -> DataFrame:
    """Compute the mean weekly value in winter and in summer, and their ratio, per disease and region."""

    def season_mean(season: str) -> Column:
        return avg(when(col("season") == season, col("value"))).alias(f"{season}_mean")

    series_keys = ["disease", "region_key"]
    return (
        report.filter(col("season").isin("winter", "summer"))
        .select(*series_keys, "season", "week_id", "week_start", "value")
        .repartition(*series_keys)
        # Deduplicate weeks that match overlapping season intervals.
        .distinct()
        .groupBy(*series_keys, "season", "week_start")
        .agg(F.sum("value").alias("value"))
        .groupBy(*series_keys)
        .agg(season_mean("winter"), season_mean("summer"))
        .withColumn("ratio", col("winter_mean") / col("summer_mean"))
    )


def month_spine(df: DataFrame, series_col: str, date_col: str) -> DataFrame:
    """Build a date spine of the month starts within each series' date range, with chart axis labels."""
    return (
        df.groupBy(series_col)
        .agg(month_starts(F.min(date_col), F.max(date_col)).alias("months"))
        .select(series_col, explode("months").alias("month_start"))
        .withColumn("month_label", quarter_label("month_start"))
    )
