"""Seasonal reporting jobs for COVID-19 and flu."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import charts, report
from epitally.ingest import feeds
from epitally.ingest.load import load_all_feeds
from epitally.ingest.rollups import case_weeks
from epitally.plans.inputs import Inputs
from epitally.sources.records import dated_case_reports
from epitally.sources.tables import read_table
from epitally.store import Store
from epitally.study import STUDY

NAMED_REGIONS = ("aa00", "nat", "aa00-001", "zz")


def _build_report_deliveries(inputs: Inputs) -> list[feeds.FeedBatch]:
    case_batch = feeds.from_case_reports(inputs.table("case_reports"))
    return [
        case_batch,
        feeds.from_ili_reports(inputs.table("ili_reports"), inputs.regions()),
    ]


def _collect_and_publish(inputs: Inputs, batches: list[feeds.FeedBatch]) -> DataFrame:
    store = Store.scratch(inputs.spark)
    load_all_feeds(store, batches, "full").raise_on_failure()
    return report.publish_report(
        store, inputs.table("seasons"), f"{store.folder}/seasonal_report"
    )


def _build_report_from_inputs(inputs: Inputs) -> DataFrame:
    return report.seasonal_report(
        case_weeks(inputs.case_totals()), inputs.ili_weeks(), inputs.table("seasons")
    )


def seasonal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the case and ILI reports, then publish each region's weekly series labelled by season."""
    inputs = Inputs(spark, data_dir)
    return _collect_and_publish(inputs, _build_report_deliveries(inputs))


def collect_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: create a store, ingest all raw feeds and publish the seasonal report."""
    inputs = Inputs(spark, data_dir)
    source_dfs = map(
        inputs.table, ("weather_readings", "case_responses", "ili_responses")
    )
    return _collect_and_publish(
        inputs, feeds.from_services(*source_dfs, inputs.regions())
    )


def region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the case and ILI reports, then read the series for ``NAMED_REGIONS``, flagging empty or unknown ones."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    load_all_feeds(store, _build_report_deliveries(inputs), "full").raise_on_failure()
    return report.read_region_series(store, inputs.regions(), NAMED_REGIONS)


def cases_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained weekly case table as time series of positive values."""
    weekly_df = read_table(spark, data_dir, "provisional_weeks").withColumnRenamed(
        "entered_cases", "weekly_cases"
    )
    return report.cases_series(weekly_df, week_id="week_code")


def ili_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's weekly ILI totals as a time series of positive values."""
    return report.ili_series(Inputs(spark, data_dir).ili_weeks())


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart axis of the month starts within each region's case series, labelling every third month."""
    reports_df = dated_case_reports(read_table(spark, data_dir, "case_reports"), STUDY)
    return report.month_spine(reports_df, "region_key", "report_day")


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and peak week per disease, region and season."""
    return report.season_summary(_build_report_from_inputs(Inputs(spark, data_dir)))


def winter_summer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winter-to-summer ratio of mean weekly counts per disease and region."""
    return report.winter_summer_ratio(
        _build_report_from_inputs(Inputs(spark, data_dir))
    )


def seasonal_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each region's weekly COVID-19 and flu series as SVG, with summers and winters shaded."""
    inputs = Inputs(spark, data_dir)
    return charts.render_seasonal_charts(
        _build_report_from_inputs(inputs), inputs.regions(), inputs.table("seasons")
    )
