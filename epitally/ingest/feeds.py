"""Feed definitions, and functions that convert each input type into a feed batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from epitally.ingest.rollups import WEEKLY_CASES, WEEKLY_WEATHER
from epitally.sources import records, responses
from epitally.store import Derivation, Layout, layouts
from epitally.study import STUDY, Study


@dataclass(frozen=True)
class Feed:
    """A feed's series key column, target table and weekly rollup steps."""

    name: str
    series: str
    table: Layout
    rollups: tuple[Derivation, ...] = ()


CASES = Feed("cases", "region_key", layouts.CASES_DAILY, WEEKLY_CASES)
WEATHER = Feed("weather", "location_id", layouts.WEATHER_DAILY, WEEKLY_WEATHER)
ILI = Feed("ili", "region_key", layouts.ILI_WEEKLY)
ILI_REQUESTS = Feed("ili_requests", "requested", layouts.ILI_BY_REQUEST)


@dataclass(frozen=True)
class FeedBatch:
    """The data to load into a feed in one run.

    ``rows`` has one row per key of the feed's table, and ``rejects`` holds the records that failed validation.
    The run is recorded for every series in ``rows``, even those with no new rows, unless ``participants`` lists
    the series explicitly. ``reused`` lists expensive upstream DataFrames to cache during the load. If the batch
    belongs to a ``stream``, a row replaces one with a higher ``source_id`` written by the same stream, so the
    result does not depend on batch order.
    """

    feed: Feed
    rows: DataFrame
    rejects: DataFrame | None = None
    participants: DataFrame | None = None
    reused: tuple[DataFrame, ...] = ()
    stream: str | None = None


def from_case_reports(reports: DataFrame) -> FeedBatch:
    """Build a batch from case reports. Days outside the study period are stored but not rolled up."""
    return FeedBatch(
        CASES, records.case_days(reports), records.rejected_case_reports(reports)
    )


def from_weather_readings(readings: DataFrame, study: Study = STUDY) -> FeedBatch:
    """Build a batch from the weather readings within the study period."""
    return FeedBatch(
        WEATHER,
        records.weather_days(readings, study),
        records.rejected_readings(readings),
    )


def from_ili_reports(
    reports: DataFrame, regions: DataFrame, study: Study = STUDY
) -> FeedBatch:
    """Build a batch from the ILI reports within the study period."""
    return FeedBatch(
        ILI,
        records.ili_weeks(reports, regions, study),
        records.rejected_ili_reports(reports, regions),
    )


def from_case_responses(fetched: DataFrame) -> FeedBatch:
    """Build a batch from case service responses, keeping the earliest entry per region and day."""
    validated = responses.gate_case_responses(fetched)
    days = responses.extract_case_days(validated)
    accepted = validated.filter("reject_reason IS NULL").select(CASES.series)
    return FeedBatch(
        CASES,
        days,
        responses.case_rejects(validated),
        participants=accepted,
        reused=(validated,),
    )


def from_ili_responses(
    fetched: DataFrame, regions: DataFrame, study: Study = STUDY
) -> FeedBatch:
    """Build a batch from ILI service responses, keeping the earliest entry per region and epiweek."""
    validated = responses.gate_ili_responses(fetched)
    weeks = responses.extract_ili_weeks(validated, regions, study)
    return FeedBatch(
        ILI, weeks, responses.ili_rejects(validated, regions), reused=(validated,)
    )


def from_records(
    readings: DataFrame,
    case_reports: DataFrame,
    ili_reports: DataFrame,
    regions: DataFrame,
    study: Study = STUDY,
) -> list[FeedBatch]:
    """Build the weather, case and ILI batches when cases and ILI arrive as individual records."""
    return [
        from_weather_readings(readings, study),
        from_case_reports(case_reports),
        from_ili_reports(ili_reports, regions, study),
    ]


def from_services(
    readings: DataFrame,
    case_responses: DataFrame,
    ili_responses: DataFrame,
    regions: DataFrame,
    study: Study = STUDY,
) -> list[FeedBatch]:
    """Build the weather, case and ILI batches when cases and ILI arrive as service responses."""
    return [
        from_weather_readings(readings, study),
        from_case_responses(case_responses),
        from_ili_responses(ili_responses, regions, study),
    ]
