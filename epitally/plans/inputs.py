"""Access to the input tables and the derived time series shared by most jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import cases, panel, weather
from epitally.sources import records
from epitally.sources.tables import read_table
from epitally.study import STUDY, Study


@dataclass(frozen=True)
class Inputs:
    """Lazy views over the tables in ``data_dir`` that match a loaded store's contents without writing one."""

    spark: SparkSession
    data_dir: str
    study: Study = STUDY

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def regions(self) -> DataFrame:
        """Read the health regions table."""
        return self.table("health_regions")

    def locations(self) -> DataFrame:
        """Read the weather locations table."""
        return self.table("weather_locations")

    def case_totals(self, small_tasks: bool = False) -> DataFrame:
        """Return cumulative cases per region and day in the study period; see ``records.case_days``."""
        return records.case_days(self.table("case_reports"), self.study, small_tasks)

    def daily_cases(self) -> DataFrame:
        """Return new cases per region and reported day."""
        return cases.daily_new_cases(self.case_totals(), self.study)

    def weekly_cases(self) -> DataFrame:
        """Return new cases per region and week (Monday to Sunday)."""
        return cases.cases_by_week(self.daily_cases())

    def ili_weeks(self) -> DataFrame:
        """Return the ILI count per region and epiweek in the study period."""
        return records.ili_weeks(self.table("ili_reports"), self.regions(), self.study)

    def weather_days(self) -> DataFrame:
        """Return temperatures per location and day in the study period."""
        return records.weather_days(self.table("weather_readings"), self.study)

    def regional_temperatures(self) -> DataFrame:
        """Return the mean temperature per region and week (Monday to Sunday)."""
        return weather.regional_weekly_temperature(
            self.weather_days(), self.locations()
        )

    def panel(self) -> DataFrame:
        """Return cases, ILI and temperature per region and week (Monday to Sunday)."""
        return panel.weekly_panel(
            self.weekly_cases(),
            self.ili_weeks(),
            self.regional_temperatures(),
            self.regions(),
        )
