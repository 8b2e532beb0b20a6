"""Join daily case totals with same-day weather readings from two independent streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from epitally.functions.measures import landing_delay
from epitally.ingest.load import precedes_in_stream
from epitally.operators.keyed import first_per_key, union_by_name
from epitally.operators.skew import join_skewed
from epitally.session import run_concurrently
from epitally.sources.records import dated_case_reports, dated_readings
from epitally.store import Layout, Store
from epitally.store.layouts import LINEAGE
from epitally.store.reach import ScanFilter, build_scan_filter
from epitally.streaming.runner import for_each_batch

TIMELY_TOTALS = Layout(
    "timely_totals",
    f"region_key BIGINT, obs_day DATE, cases BIGINT, {LINEAGE}",
    key=("region_key", "obs_day"),
    day="obs_day",
)
TIMELY_READINGS = Layout(
    "timely_readings",
    f"location_id BIGINT, obs_day DATE, tavg DOUBLE, {LINEAGE}",
    key=("location_id", "obs_day"),
    day="obs_day",
)
CASE_WEATHER_PAIRS = Layout(
    "case_weather_pairs",
    "location_id BIGINT, obs_day DATE, region_key BIGINT, cases BIGINT, tavg DOUBLE",
    key=("location_id", "obs_day"),
    revisable=True,
)


def pair_cases_with_weather(
    store: Store,
    locations: DataFrame,
    reports: DataFrame,
    readings: DataFrame,
    max_delay_days: int = 14,
) -> DataStreamWriter:
    """Write a joined row once a location's reading and its region's total for the same day have both arrived.

    Only rows that arrived within ``max_delay_days`` of their event date are used, keeping the lowest id per
    series and day. Both sides are buffered in tables, so either feed can stall indefinitely without losing matches.
    """

    def buffer_on_time_rows(
        layout: Layout, df: DataFrame, id_column: str, run_id: str
    ) -> DataFrame:
        on_time = df.filter(landing_delay("obs_day").between(0, max_delay_days))
        deduplicated = first_per_key(
            on_time.withColumnRenamed(id_column, "source_id"), layout.key, "source_id"
        )
        precedes = precedes_in_stream(CASE_WEATHER_PAIRS.name)
        store.table(layout).insert_if_absent(
            deduplicated.withColumn("run_id", lit(run_id)), run_id, precedes
        )
        return on_time

    def process_batch(batch: DataFrame, run_id: str) -> None:
        pairs_table = store.table(CASE_WEATHER_PAIRS)
        if any(part.label == run_id for part in pairs_table.parts()):
            return
        # Each row populates only its own feed's date column, so parsing the dates also separates the two feeds.
        totals = dated_case_reports(batch, store.study).withColumnRenamed(
            "report_day", "obs_day"
        )
        on_time_dfs = run_concurrently(
            store.spark,
            partial(buffer_on_time_rows, TIMELY_TOTALS, totals, "report_id", run_id),
            partial(
                buffer_on_time_rows,
                TIMELY_READINGS,
                dated_readings(batch, store.study),
                "reading_id",
                run_id,
            ),
        )
        scan_filter = build_scan_filter(
            union_by_name(on_time_dfs), series="obs_day", day="obs_day"
        )
        pairs_table.upsert(
            _find_new_pairs(store, locations, scan_filter, run_id), run_id
        )

    return for_each_batch(
        union_by_name([reports, readings]),
        store,
        CASE_WEATHER_PAIRS.name,
        process_batch,
    )


def _find_new_pairs(
    store: Store, locations: DataFrame, scan_filter: ScanFilter, run_id: str
) -> DataFrame:
    """Return the joined rows where this run wrote at least one side. ``scan_filter`` must cover all of them.

    A national daily total matches the readings of all its locations, so such skewed join keys are salted.
    """
    totals, readings = (
        store.table(layout)
        .read(scan_filter)
        .withColumn(flag_column, col("run_id") == run_id)
        .drop("run_id", "source_id")
        for layout, flag_column in (
            (TIMELY_TOTALS, "new_total"),
            (TIMELY_READINGS, "new_reading"),
        )
    )
    readings_with_region = readings.join(
        locations.select("location_id", "region_key"), "location_id"
    )
    return join_skewed(
        readings_with_region, totals, TIMELY_TOTALS.key, ["location_id"], "inner"
    ).filter("new_total OR new_reading")
