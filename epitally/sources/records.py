"""Parse, validate and deduplicate record-level feeds: case totals, weather readings and ILI counts.

Sources resend and revise records. Deduplication keeps the first record received for a day or week, even if its
value is null, so that published values never change.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate, trim, when

from epitally.functions.binding import evaluate_once
from epitally.functions.measures import finite_or_null
from epitally.functions.weeks import epiweek_start, parse_day, sunday_week
from epitally.operators.keyed import first_per_key
from epitally.operators.skew import join_skewed
from epitally.sizes import repartition_by_size
from epitally.sources.rejects import to_quarantine_records
from epitally.study import STUDY, Study

TEMPERATURES = ("tavg", "tmin", "tmax")


def with_day(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the date parsed from ``input_col``, or null if it is invalid."""
    return df.withColumn(output_col, evaluate_once(parse_day(input_col)))


def dated_case_reports(reports: DataFrame, study: Study | None = None) -> DataFrame:
    """Return case reports with a valid ``report_day``, filtered to the study period if one is given."""
    if study:
        reports = reports.filter(study.covers_date_text("report_date"))
    return with_day(reports, "report_date", "report_day").filter(
        col("report_day").isNotNull()
    )


def case_days(
    reports: DataFrame, study: Study | None = None, repartition_first: bool = False
) -> DataFrame:
    """Deduplicate reports to one cumulative total per region and day, with the report ID as ``source_id``.

    With ``repartition_first``, reports are repartitioned by region and day before deduplication. This also shuffles
    the duplicates, but no task has to hold all the keys of an input split.
    """
    key_cols = ["region_key", "report_day"]
    dated_df = dated_case_reports(reports, study).select(
        *key_cols, "cases", col("report_id").alias("source_id")
    )
    return first_per_key(
        repartition_by_size(dated_df, *key_cols) if repartition_first else dated_df,
        key_cols,
        "source_id",
    )


def dated_readings(readings: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return weather readings whose ``obs_day`` is in the study period, with non-finite temperatures set to null."""
    return (
        with_day(
            readings.filter(study.covers_date_text("obs_time")), "obs_time", "obs_day"
        )
        .filter(col("obs_day").isNotNull())
        .withColumns({name: finite_or_null(name) for name in TEMPERATURES})
    )


def weather_days(readings: DataFrame, study: Study = STUDY) -> DataFrame:
    """Deduplicate to one reading (in Celsius) per location and study day, with the reading ID as ``source_id``."""
    dated_df = dated_readings(readings, study).select(
        "location_id", "obs_day", *TEMPERATURES, col("reading_id").alias("source_id")
    )
    return first_per_key(dated_df, ["location_id", "obs_day"], "source_id")


def lookup_region_key(
    df: DataFrame, regions: DataFrame, row_id: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Look up ``region_key`` by exact match on ``region_code``. By default, unknown codes get a null key.

    Raw data may be skewed on ``region_code``. Pass the columns that identify a row as ``row_id`` to use a skew join.
    """
    lookup_df = regions.select("region_code", "region_key")
    return (
        join_skewed(df, lookup_df, ["region_code"], row_id, how)
        if row_id
        else df.join(lookup_df, "region_code", how)
    )


def with_ili_dates(df: DataFrame) -> DataFrame:
    """Add the epiweek's Sunday as ``week_date`` and the corresponding Sunday-based week as ``week_id``."""
    dated_df = df.withColumn("week_date", evaluate_once(epiweek_start("epiweek")))
    return dated_df.withColumn("week_id", sunday_week("week_date"))


def normalize_region_code() -> Column:
    """Trim surrounding spaces from ``region_code`` and lowercase its ASCII letters."""
    return translate(
        trim("region_code"), string.ascii_uppercase, string.ascii_lowercase
    )


def build_normalized_code_lookup(regions: DataFrame) -> DataFrame:
    """Map each normalized code (``tidied``) to the lowest matching region key (``likely_key``)."""
    return regions.groupBy(normalize_region_code().alias("tidied")).agg(
        F.min("region_key").alias("likely_key")
    )


def validate_ili(df: DataFrame, regions: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Add the region key and dates to ILI rows, and set ``reject_reason`` and ``bad_value`` on invalid rows."""
    return with_ili_validation(lookup_region_key(df, regions, row_id))


def with_ili_validation(df: DataFrame) -> DataFrame:
    """Apply the ``validate_ili`` checks to rows whose ``region_key`` has already been looked up."""
    is_unknown_region = col("region_key").isNull()
    is_invalid_epiweek = col("week_date").isNull()
    return with_ili_dates(df).withColumns(
        {
            "reject_reason": when(is_unknown_region, "unknown_region").when(
                is_invalid_epiweek, "bad_epiweek"
            ),
            "bad_value": when(is_unknown_region, col("region_code")).when(
                is_invalid_epiweek, col("epiweek").cast("string")
            ),
        }
    )


def valid_ili(
    df: DataFrame, regions: DataFrame, study: Study = STUDY, row_id: Sequence[str] = ()
) -> DataFrame:
    """Return ILI rows with a known region and a valid epiweek in the study period, adding the region key and dates."""
    matched_df = lookup_region_key(
        df.filter(study.covers_epiweek("epiweek")), regions, row_id, "inner"
    )
    return with_ili_dates(matched_df).filter(col("week_date").isNotNull())


def ili_weeks(
    reports: DataFrame, regions: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Deduplicate to one ILI count per known region and study epiweek, with the report ID as ``source_id``."""
    projected_df = reports.select(
        "region_code", "epiweek", "num_ili", col("report_id").alias("source_id")
    )
    # Deduplicate first, so the join gets one row per code and week no matter how often a code was sent.
    deduplicated_df = first_per_key(
        projected_df, ["region_code", "epiweek"], "source_id"
    )
    return valid_ili(deduplicated_df, regions, study).select(
        "region_key", "week_date", "week_id", "epiweek", "num_ili", "source_id"
    )


def _reject_invalid_dates(df: DataFrame, date_col: str) -> DataFrame:
    return df.filter(parse_day(date_col).isNull()).withColumns(
        {"reject_reason": lit("bad_date"), "bad_value": col(date_col)}
    )


def rejected_case_reports(reports: DataFrame) -> DataFrame:
    """Return quarantine records for case reports with an invalid date."""
    return to_quarantine_records(
        _reject_invalid_dates(reports, "report_date"),
        "cases",
        "case_reports",
        reports.columns,
    )


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Return quarantine records for weather readings with an invalid date."""
    return to_quarantine_records(
        _reject_invalid_dates(readings, "obs_time"),
        "weather",
        "weather_readings",
        readings.columns,
    )


def rejected_ili_reports(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Return quarantine records for ILI reports with an unknown region or an invalid epiweek."""
    return to_quarantine_records(
        validate_ili(reports, regions, ["report_id"]),
        "ili",
        "ili_reports",
        reports.columns,
    )
