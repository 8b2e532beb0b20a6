"""Jobs that compare regions with the nation, their parents, their peers and their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import geography, weather
from epitally.plans.inputs import Inputs


def national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of national weekly new cases and its relative per capita rate."""
    inputs = Inputs(spark, data_dir)
    return geography.national_share(inputs.weekly_cases(), inputs.regions())


def top_incidence_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by incidence for each week and region kind."""
    inputs = Inputs(spark, data_dir)
    return geography.top_incidence_regions(inputs.weekly_cases(), inputs.regions())


def approx_incidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly incidence quantiles across regions, as a reference band for any one region."""
    inputs = Inputs(spark, data_dir)
    return geography.incidence_quantiles(inputs.weekly_cases(), inputs.regions())


def parent_child_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's weekly cases with the sum over its direct children."""
    inputs = Inputs(spark, data_dir)
    return geography.parent_child_reconciliation(
        inputs.weekly_cases(), inputs.regions()
    )


def region_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly cases from leaf regions to districts, states and the nation."""
    inputs = Inputs(spark, data_dir)
    return geography.hierarchy_rollup(inputs.weekly_cases(), inputs.regions())


def nearest_weather_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four weather locations closest to each region's centre, within 35 km."""
    inputs = Inputs(spark, data_dir)
    return geography.nearest_weather_locations(inputs.regions(), inputs.locations())


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week, cluster high-incidence counties and towns within 20 km of each other."""
    inputs = Inputs(spark, data_dir)
    return geography.hotspot_clusters(inputs.weekly_cases(), inputs.regions())


def nearby_weekly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse-distance-weighted weekly temperature for each region with a nearby weather location."""
    nearest_df = nearest_weather_locations(spark, data_dir)
    return weather.nearby_weekly_temperature(
        Inputs(spark, data_dir).weather_days(), nearest_df
    )
