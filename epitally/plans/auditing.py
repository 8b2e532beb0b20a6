"""Data quality jobs for the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import quality, revisions
from epitally.ingest.ledger import known_series
from epitally.plans.inputs import Inputs
from epitally.sources.records import case_days
from epitally.sources.tables import read_table


def series_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and date range of every known series, including empty ones."""
    inputs = Inputs(spark, data_dir)
    series = known_series(inputs.regions(), inputs.locations())
    all_case_totals = case_days(inputs.table("case_reports"))
    return quality.series_row_counts(
        series, all_case_totals, inputs.weather_days(), inputs.ili_weeks()
    )


def lookup_region_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the region codes in ILI reports to region keys, and suggest matches for unknown codes."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_region_codes(inputs.table("ili_reports"), inputs.regions())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a week between case totals, and the new cases recorded when reporting resumed."""
    return quality.reporting_gaps(Inputs(spark, data_dir).daily_cases())


def downward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a cumulative total decreased, and when it recovered to its previous value."""
    return revisions.downward_corrections(Inputs(spark, data_dir).daily_cases())


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks whose case counts would change if revised totals replaced the first reported ones."""
    return revisions.ignored_revisions(read_table(spark, data_dir, "case_reports"))


def totals_known_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time snapshot of each region's total at each month start, excluding later arrivals."""
    return revisions.totals_known_as_of(read_table(spark, data_dir, "case_reports"))


def payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days that each fetched case history added, revised or dropped."""
    return revisions.payload_changes(read_table(spark, data_dir, "case_responses"))


def approx_reporting_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly reporting coverage as distinct counts of regions and region-days."""
    return quality.reporting_coverage(read_table(spark, data_dir, "case_reports"))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate case report arrival delays per region, which indicate when its weekly counts are reliable."""
    return quality.landing_delays(read_table(spark, data_dir, "case_reports"))


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region's reporting cadence as daily, weekdays, weekly or irregular."""
    return quality.reporting_cadence(Inputs(spark, data_dir).daily_cases())


def ili_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting triangle of each epiweek's ILI visits over the following twelve weeks."""
    inputs = Inputs(spark, data_dir)
    return revisions.ili_reporting_triangle(
        inputs.table("ili_reports"), inputs.regions()
    )
