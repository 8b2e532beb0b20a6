"""Jobs that replay archived feeds through the streaming queries, with restarts, and return the final tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.ingest.rollups import read_case_weeks
from epitally.plans.inputs import Inputs
from epitally.plans.loading import read_stored_ili, read_stored_weekly_weather
from epitally.store import Store
from epitally.streaming import alerts, boards, ingest, pairing
from epitally.streaming.runner import replay


def stream_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily totals and weekly new cases from the case report stream."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(ingest.ingest_case_reports, store),
        case_reports=inputs.table("case_reports"),
    )
    return read_case_weeks(store)


def stream_cases_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and store the case response stream, and incrementally update weekly new cases."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(ingest.ingest_case_responses, store),
        case_responses=inputs.table("case_responses"),
    )
    return read_case_weeks(store)


def stream_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily readings and weekly Fahrenheit means from the weather stream."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(ingest.ingest_weather_readings, store),
        weather_readings=inputs.table("weather_readings"),
    )
    return read_stored_weekly_weather(store)


def stream_ili_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and store the ILI response stream."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(ingest.ingest_ili_responses, store, inputs.regions()),
        ili_responses=inputs.table("ili_responses"),
    )
    return read_stored_ili(store)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily response, rejection and byte counts for the case and ILI response streams."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(boards.track_feed_health, store),
        case_responses=inputs.table("case_responses"),
        ili_responses=inputs.table("ili_responses"),
    )
    return store.read(boards.FEED_HEALTH)


def stream_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's latest case total and last arrival time from the case report stream."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(boards.track_latest_totals, store),
        case_reports=inputs.table("case_reports"),
    )
    return store.read(boards.LATEST_TOTALS)


def stream_cases_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily case totals to same-day weather readings from two independent streams."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(pairing.pair_cases_with_weather, store, inputs.locations()),
        case_reports=inputs.table("case_reports"),
        weather_readings=inputs.table("weather_readings"),
    )
    return store.read(pairing.CASE_WEATHER_PAIRS)


def stream_ili_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit outbreak alerts from the ILI report stream, and retract those invalidated by late-arriving data."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(alerts.watch_for_outbreaks, store, inputs.regions()),
        ili_reports=inputs.table("ili_reports"),
    )
    return alerts.get_active_alerts(store)
