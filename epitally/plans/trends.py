"""Time series jobs for each region's cases and ILI visits."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import cases, ili, panel
from epitally.plans.inputs import Inputs


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each region's cumulative totals into new cases per reported day."""
    return Inputs(spark, data_dir).daily_cases()


def rolling_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average and population-adjusted rate of new cases over seven calendar days."""
    inputs = Inputs(spark, data_dir)
    return cases.rolling_week_average(inputs.daily_cases(), inputs.regions())


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's week-over-week case growth and doubling time."""
    return cases.weekly_growth(Inputs(spark, data_dir).weekly_cases())


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each region's new cases by month, by year and over the whole study period."""
    return cases.period_totals(Inputs(spark, data_dir).daily_cases())


def spread_gap_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute new cases evenly across reporting gaps, so that daily and weekly reporters are comparable."""
    return cases.spread_gap_growth(Inputs(spark, data_dir).daily_cases())


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each region's waves: consecutive weeks with at least 100 cases per 100,000 people."""
    inputs = Inputs(spark, data_dir)
    return cases.epidemic_waves(inputs.weekly_cases(), inputs.regions())


def ili_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekly ILI count with the same epiweek of the previous year."""
    return ili.year_over_year(Inputs(spark, data_dir).ili_weeks())


def ili_outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks in which a region's ILI visits far exceed the trailing eight-week baseline."""
    return ili.outbreak_alerts(Inputs(spark, data_dir).ili_weeks())


def smoothed_ili_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the underlying level of each region's ILI series with exponential smoothing."""
    return ili.with_smoothed_level(Inputs(spark, data_dir).ili_weeks())


def cases_ili_by_epiweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new cases and ILI visits by region and epiweek (Sunday to Saturday)."""
    inputs = Inputs(spark, data_dir)
    return panel.cases_ili_by_epiweek(inputs.daily_cases(), inputs.ili_weeks())


def ili_season_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onset, peak and end weeks of each region's flu seasons."""
    return ili.season_timing(Inputs(spark, data_dir).ili_weeks())


def covid_flu_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of weeks by which ILI visits lead or lag new cases in each region."""
    return panel.covid_flu_lead_lag(cases_ili_by_epiweek(spark, data_dir))
