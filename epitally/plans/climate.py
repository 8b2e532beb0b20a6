"""Jobs that analyse weather and its correlation with illness."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import panel, weather
from epitally.plans.inputs import Inputs
from epitally.store import Store


def regional_weekly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's weekly mean temperature across its locations."""
    return Inputs(spark, data_dir).regional_temperatures()


def season_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum temperature per location for each summer and winter."""
    inputs = Inputs(spark, data_dir)
    return weather.season_temperatures(inputs.weather_days(), inputs.table("seasons"))


def cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's runs of three or more consecutive days with a maximum below freezing."""
    return weather.cold_spells(Inputs(spark, data_dir).weather_days())


def weather_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with inconsistent or out-of-range temperatures that would distort the weekly means."""
    return weather.quality_flags(Inputs(spark, data_dir).weather_days())


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cases, ILI and temperature by region and week, and upsert the result into a table."""
    table = Store.scratch(spark).table(panel.WEEKLY_PANEL)
    table.upsert(Inputs(spark, data_dir).panel(), "full")
    return table.read()


def temperature_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each disease's counts with temperature per region, at lags of zero to four weeks."""
    return panel.temperature_lag_correlation(Inputs(spark, data_dir).panel())


def illness_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weekly rates of both diseases by temperature band, across all regions."""
    return panel.illness_by_temperature_band(Inputs(spark, data_dir).panel())
