"""Weather analytics by location and region. ``daily_weather`` has one row per location and day, in Celsius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from epitally.analytics.report import tag_seasons
from epitally.functions.measures import celsius_to_fahrenheit
from epitally.functions.weeks import monday_of
from epitally.operators.series import with_streak_id
from epitally.operators.skew import join_skewed
from epitally.sources.records import TEMPERATURES

# Bounds just outside the record low and high air temperatures, in Celsius.
COLDEST_PLAUSIBLE, HOTTEST_PLAUSIBLE = -90, 60


def filter_plausible_days(daily_weather: DataFrame) -> DataFrame:
    """Keep rows whose mean temperature is within the plausible range."""
    return daily_weather.filter(
        col("tavg").between(COLDEST_PLAUSIBLE, HOTTEST_PLAUSIBLE)
    )


def _weekly_temperature_by_location(daily_weather: DataFrame) -> DataFrame:
    return (
        daily_weather.filter(col("tavg").isNotNull())
        .groupBy("location_id", monday_of("obs_day").alias("week_start"))
        .agg(avg(celsius_to_fahrenheit("tavg")).alias("tavg_f"))
    )


def regional_weekly_temperature(
    daily_weather: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the mean Fahrenheit temperature per region and week (Monday to Sunday).

    Averages the per-location weekly means, so each location has equal weight regardless of how often it reported.
    """
    location_regions = locations.filter(col("region_key").isNotNull()).select(
        "location_id", "region_key"
    )
    return (
        _weekly_temperature_by_location(daily_weather)
        .join(location_regions, "location_id")
        .groupBy("region_key", "week_start")
        .agg(avg("tavg_f").alias("tavg_f"), count("*").alias("n_locations"))
    )


def nearby_weekly_temperature(
    daily_weather: DataFrame, nearest: DataFrame
) -> DataFrame:
    """Estimate each region's weekly Fahrenheit temperature by inverse distance weighting of nearby locations.

    ``nearest`` lists each region's locations with their ``distance_km``, which is clamped to at least 1 km for
    weighting. Days with an implausible mean temperature are excluded.
    """
    weight = 1 / greatest("distance_km", lit(1.0))
    return (
        join_skewed(
            nearest,
            _weekly_temperature_by_location(filter_plausible_days(daily_weather)),
            ["location_id"],
            ["region_key"],
            "inner",
        )
        .groupBy("region_key", "week_start")
        .agg(
            (F.sum(col("tavg_f") * weight) / F.sum(weight)).alias("tavg_f"),
            count("*").alias("n_locations"),
            F.min("distance_km").alias("nearest_km"),
        )
    )


def season_temperatures(daily_weather: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the day count and the mean, minimum and maximum Fahrenheit temperature per location and season."""
    return (
        tag_seasons(daily_weather, "obs_day", seasons, how="inner")
        .groupBy("location_id", "season_start", "season")
        .agg(
            count("*").alias("n_days"),
            avg(celsius_to_fahrenheit("tavg")).alias("tavg_f"),
            F.min(celsius_to_fahrenheit("tmin")).alias("coldest_f"),
            F.max(celsius_to_fahrenheit("tmax")).alias("hottest_f"),
        )
    )


def quality_flags(daily_weather: DataFrame) -> DataFrame:
    """Return one row per location, day and failed temperature quality check. Nulls are not flagged."""
    tavg, tmin, tmax = map(col, TEMPERATURES)
    too_cold = least(*TEMPERATURES) < COLDEST_PLAUSIBLE
    too_hot = greatest(*TEMPERATURES) > HOTTEST_PLAUSIBLE
    flags = [
        when(tmin > tmax, "min_above_max"),
        when((tavg < tmin) | (tavg > tmax), "mean_outside_extremes"),
        when(too_cold | too_hot, "implausible"),
    ]
    return (
        daily_weather.filter(coalesce(*flags).isNotNull())
        .select("location_id", "obs_day", explode(array(*flags)).alias("flag"))
        .filter(col("flag").isNotNull())
    )


def cold_spells(daily_weather: DataFrame, min_days: int = 3) -> DataFrame:
    """Return one row per location and streak of at least ``min_days`` consecutive days with ``tmax`` below freezing."""
    return (
        with_streak_id(
            daily_weather.filter(col("tmax") < 0), "location_id", "obs_day", step_days=1
        )
        .groupBy("location_id", "streak")
        .agg(
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
            count("*").alias("n_days"),
            F.min("tmin").alias("lowest_tmin"),
        )
        .filter(col("n_days") >= min_days)
        .drop("streak")
    )
