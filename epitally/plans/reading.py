"""Jobs that parse and validate feed data without loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epitally.folders import materialize, create_scratch_folder
from epitally.functions import weeks
from epitally.operators.keyed import union_by_name
from epitally.plans.inputs import Inputs
from epitally.session import run_concurrently
from epitally.sources import landing, records, responses
from epitally.sources.tables import read_table
from epitally.store import Store
from epitally.store.layouts import QUARANTINE


def gate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every fetched response and quarantine the rejected ones."""
    quarantine = Store.scratch(spark).table(QUARANTINE)

    def validate_feed(
        feed: str, table_name: str, validator: responses.ResponseValidator
    ) -> DataFrame:
        validated_df = materialize(
            validator(read_table(spark, data_dir, table_name)).drop("entries"), "gated"
        )
        quarantine.upsert(
            responses.rejected_responses(validated_df, feed, table_name), feed
        )
        return validated_df.select(
            lit(feed).alias("feed"),
            "response_id",
            "reject_reason",
            "api_message",
            "n_records",
        )

    result_dfs = run_concurrently(
        spark,
        lambda: validate_feed("cases", "case_responses", responses.gate_case_responses),
        lambda: validate_feed("ili", "ili_responses", responses.gate_ili_responses),
    )
    return union_by_name(result_dfs).distinct()


def read_cases_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted case responses into typed rows with their source positions."""
    validated_df = responses.gate_case_responses(
        read_table(spark, data_dir, "case_responses")
    )
    entries_df = responses.case_entries(
        responses.accepted_responses(validated_df, "region_key")
    )
    return entries_df.select(
        "response_id", "src_pos", "region_key", "report_day", "cases"
    )


def read_ili_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted ILI responses into typed rows for the requested regions and the study's epiweeks."""
    validated_df = responses.gate_ili_responses(
        read_table(spark, data_dir, "ili_responses")
    )
    return responses.requested_ili_entries(
        responses.accepted_responses(validated_df, "requested")
    ).drop("requested")


def read_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weather readings to a CSV landing folder and read them back as typed rows within the study period."""
    landing_dir = create_scratch_folder(spark, "landing")
    landing.write_csv(read_table(spark, data_dir, "weather_readings"), landing_dir)
    readings_df = records.dated_readings(
        landing.read_csv(spark, landing_dir, "weather_readings")
    )
    return readings_df.select(
        "reading_id", "location_id", "obs_day", *records.TEMPERATURES
    ).dropDuplicates(["reading_id"])


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with a rejection reason for the data provider."""
    inputs = Inputs(spark, data_dir)
    quarantine = Store.scratch(spark).table(QUARANTINE)
    rejected_dfs = [
        records.rejected_case_reports(inputs.table("case_reports")),
        records.rejected_readings(inputs.table("weather_readings")),
        records.rejected_ili_reports(inputs.table("ili_reports"), inputs.regions()),
    ]
    quarantine.upsert(union_by_name(rejected_dfs), "records")
    return quarantine.read().select("feed", "record_id", "reject_reason", "bad_value")


def week_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct report date string and map it to its Monday-based week, Sunday-based week and epiweek."""
    raw_dates_df = read_table(spark, data_dir, "case_reports").select("report_date")
    raw_dates_df = raw_dates_df.filter(col("report_date").isNotNull()).distinct()
    return records.with_day(raw_dates_df, "report_date", "report_day").withColumns(
        {
            "monday_week": weeks.monday_week("report_day"),
            "sunday_week": weeks.sunday_week("report_day"),
            "epiweek": weeks.epiweek_of("report_day"),
            "week_start": weeks.monday_of("report_day"),
            "epiweek_start": weeks.sunday_of("report_day"),
        }
    )
