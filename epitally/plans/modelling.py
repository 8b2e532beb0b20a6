"""Model fitting jobs. Predictive models train on the study's first two years and hold out the third."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.analytics import panel, weather
from epitally.analytics.report import COVID, FLU
from epitally.models import attribution, curves, forecast, ili, repair, transmission
from epitally.operators.keyed import union_by_name
from epitally.plans.inputs import Inputs
from epitally.session import run_concurrently

# Start of the holdout (third) year in each calendar, and the Monday of the study's last full week.
HELD_OUT_DAY = date(2022, 3, 1)
HELD_OUT_SUNDAY = date(2022, 3, 6)
HELD_OUT_MONDAY = date(2022, 3, 7)
HELD_OUT_EPIWEEK = 202210
LAST_FULL_WEEK = date(2023, 2, 20)


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's new cases one week ahead with a model trained on all regions."""
    return forecast.forecast_weekly_cases(
        Inputs(spark, data_dir).weekly_cases(), HELD_OUT_MONDAY, LAST_FULL_WEEK
    )


def forecast_ili_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's ILI visits one week ahead from past visits, seasonality and weather."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_ili(
        inputs.ili_weeks(), inputs.regional_temperatures(), HELD_OUT_SUNDAY
    )


def forecast_skill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the case and ILI forecasts by month against a naive baseline of the previous week's count."""

    def evaluate_forecast(
        disease: str, job: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        forecast_df = job(spark, data_dir).drop("region_key")
        return forecast.forecast_skill(forecast_df, *forecast_df.columns).select(
            lit(disease).alias("disease"), "*"
        )

    covid_task = partial(evaluate_forecast, COVID, forecast_weekly_cases)
    flu_task = partial(evaluate_forecast, FLU, forecast_ili_with_weather)
    return union_by_name(run_concurrently(spark, covid_task, flu_task))


def nowcast_ili_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast final ILI counts from initial reports, based on historical revisions."""
    inputs = Inputs(spark, data_dir)
    return repair.nowcast_ili_revisions(
        inputs.table("ili_reports"), inputs.regions(), HELD_OUT_EPIWEEK
    )


def impute_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily mean temperatures from the daily minimum and maximum and the location's history."""
    return repair.impute_mean_temperature(
        Inputs(spark, data_dir).weather_days(), HELD_OUT_DAY
    )


def monotone_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make cumulative case totals non-decreasing with minimal deviation from the reported values."""
    return repair.monotone_case_totals(Inputs(spark, data_dir).case_totals())


def ili_temperature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each region's ILI visits on the previous week's temperature."""
    inputs = Inputs(spark, data_dir)
    return ili.temperature_regression(
        inputs.ili_weeks(), inputs.regional_temperatures()
    )


def ili_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal ILI baseline per region and return expected and observed counts."""
    return ili.seasonal_baseline(Inputs(spark, data_dir).ili_weeks())


def ili_region_week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit region and week effects to separate local ILI surges from the shared trend."""
    inputs = Inputs(spark, data_dir)
    return ili.region_week_effects(inputs.ili_weeks(), inputs.regions())


def similar_case_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region, find the five regions with the most similar case curves."""
    return curves.similar_case_curves(Inputs(spark, data_dir).weekly_cases())


def cluster_epidemic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into four clusters by their normalised epidemic curves."""
    return curves.cluster_epidemic_curves(Inputs(spark, data_dir).daily_cases())


def case_trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change points between phases of steady growth or decline in each region's cases."""
    totals_df = Inputs(spark, data_dir).case_totals(small_tasks=True)
    return transmission.fit_trend_phases(transmission.daily_incidence(totals_df))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number (Rt) per region and day, with a 95% interval."""
    totals_df = Inputs(spark, data_dir).case_totals(small_tasks=True)
    return transmission.reproduction_number(transmission.daily_incidence(totals_df))


def temperature_attributable_illness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cold-attributable illness from lagged, non-linear temperature effects pooled across regions."""
    inputs = Inputs(spark, data_dir)
    plausible_days_df = weather.filter_plausible_days(inputs.weather_days())
    temperatures_df = weather.regional_weekly_temperature(
        plausible_days_df, inputs.locations()
    )
    panel_df = panel.weekly_panel(
        inputs.weekly_cases(), inputs.ili_weeks(), temperatures_df, inputs.regions()
    )
    return attribution.cold_attributable_illness(panel_df)
