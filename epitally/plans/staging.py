"""Jobs for staged backfills and the load ledger that controls them."""

import uuid
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from epitally.analytics.report import filter_reportable_weeks
from epitally.ingest import backfill, ledger
from epitally.ingest.backfill import STAGES
from epitally.ingest.feeds import CASES, ILI, ILI_REQUESTS
from epitally.ingest.upkeep import adopt
from epitally.plans.inputs import Inputs
from epitally.sources.tables import read_table
from epitally.store import Store
from epitally.store.layouts import CASES_WEEKLY, LOAD_LEDGER

# Exclusive arrival-time cutoffs, one per run. A final run with no cutoff reads all the data.
CALL_DAYS = (
    date(2021, 1, 1),
    date(2021, 7, 1),
    date(2022, 1, 1),
    date(2022, 7, 1),
    date(2023, 1, 1),
)


def staged_backfill_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each region's cases in five staged runs, one per accepted response, and return per-run stats."""
    return backfill.backfill_cases(
        Store.scratch(spark), read_table(spark, data_dir, "case_responses"), "backfill"
    )


def staged_backfill_ili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ILI in five staged runs per requested list of regions, and return per-run stats."""
    inputs = Inputs(spark, data_dir)
    return backfill.backfill_ili(
        Store.scratch(spark),
        inputs.table("ili_responses"),
        inputs.regions(),
        "backfill",
    )


def staged_backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each location's weather in six runs: four batches, a full load and a no-op."""
    store = Store.scratch(spark)
    run_ids = [
        f"backfill-{run_number}" for run_number in range(1, STAGES.total_runs + 2)
    ]
    backfill.backfill_weather(
        store, read_table(spark, data_dir, "weather_readings"), run_ids
    )
    return ledger.growth_by_run(store.read(LOAD_LEDGER), run_ids).select(
        col("series_id").alias("location_id"),
        "run_number",
        "run_count",
        "rows_before",
        "rows_after",
        "rows_added",
        "weekly_rows",
    )


def collect_next_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance all three feeds by one stage every six months as data arrives, and return stats for all six runs."""
    inputs = Inputs(spark, data_dir)
    store_dir = Store.scratch(spark).folder
    arrival_cols = {
        "weather_readings": "landed_at",
        "case_responses": "fetched_at",
        "ili_responses": "fetched_at",
    }
    run_ids = [f"call-{run_number}" for run_number in range(1, len(CALL_DAYS) + 2)]
    for run_id, cutoff in zip_longest(run_ids, CALL_DAYS):
        source_dfs = [
            inputs.table(table_name).filter(
                col(arrival_col) < lit(cutoff).cast("timestamp_ntz")
                if cutoff
                else lit(True)
            )
            for table_name, arrival_col in arrival_cols.items()
        ]
        backfill.backfill_all_feeds(
            Store(spark, store_dir), *source_dfs, inputs.regions(), run_id
        ).raise_on_failure()
    skip_reason = when(col("run_count") < STAGES.total_runs, "waiting").otherwise(
        "complete"
    )
    return ledger.growth_by_run(
        Store(spark, store_dir).read(LOAD_LEDGER), run_ids
    ).select(
        col("run_number").alias("call_number"),
        when(col("feed") == ILI_REQUESTS.name, ILI.name)
        .otherwise(col("feed"))
        .alias("feed"),
        "series_id",
        "requested",
        when(col("took_part"), "loaded").otherwise(skip_reason).alias("outcome"),
        "run_count",
        "rows_before",
        "rows_after",
        "weekly_rows",
    )


def take_over_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy store, run its next two staged case loads, and return the migrated and newly loaded weeks."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    adopt(store, inputs.table("provisional_weeks"), inputs.table("load_ledger"))
    store.ensure_tables()
    weekly_table = store.table(CASES_WEEKLY)
    origin = when(col("version") > weekly_table.version(), "loaded").otherwise(
        "adopted"
    )
    # Use random run IDs to avoid collisions with those in the legacy store.
    backfill.backfill_case_reports(
        store, inputs.table("case_reports"), uuid.uuid4().hex
    )
    store.compact()
    backfill.backfill_case_reports(
        store, inputs.table("case_reports"), uuid.uuid4().hex
    )
    weekly_df = filter_reportable_weeks(
        weekly_table.current().withColumn("origin", origin),
        "week_code",
        "weekly_cases",
        "origin",
    )
    state_df = ledger.series_state(store.read(LOAD_LEDGER), CASES).withColumnRenamed(
        "stored_rows", "next_offset"
    )
    return weekly_df.join(state_df, "region_key", "left").fillna(
        {"run_count": 0, "next_offset": 0}
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of completed loads and the next load type for each known series."""
    inputs = Inputs(spark, data_dir)
    series_df = ledger.known_series(inputs.regions(), inputs.locations())
    return ledger.with_run_counts(inputs.table("load_ledger"), series_df).withColumn(
        "next_load", STAGES.next_load()
    )


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the case reports for each region's next staged run."""
    inputs = Inputs(spark, data_dir)
    return backfill.next_batch(
        inputs.table("case_reports"), inputs.table("load_ledger")
    )


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for each recorded run, and the number of rows written by runs missing from the ledger."""
    return ledger.load_stats(read_table(spark, data_dir, "load_ledger"))
