"""Jobs that load feeds into a new scratch store and return the resulting contents."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, quarter, when, year

from epitally.folders import materialize, create_scratch_folder
from epitally.functions.measures import landing_delay
from epitally.functions.statistics import clamp
from epitally.functions.weeks import parse_day, week_id_of
from epitally.ingest import feeds
from epitally.ingest.history import ILI_HISTORY, merge_ili_revisions
from epitally.ingest.ledger import growth_by_run
from epitally.ingest.load import load_all_feeds, load, store_and_roll_up, store_rows
from epitally.ingest.rollups import case_weeks, read_case_weeks
from epitally.ingest.upkeep import adopt, replay_ili_quarantine
from epitally.operators.keyed import full_outer_join, union_by_name
from epitally.plans.inputs import Inputs
from epitally.session import run_concurrently
from epitally.sources.landing import read_response_files, save_response_files
from epitally.sources.tables import read_table, split_by_arrival
from epitally.store import Layout, Store, layouts

# Cutoff for two-batch jobs: records that arrived before this date go into the first load.
SECOND_LOAD_FROM = date(2022, 1, 1)
# A record is late if it arrives more than this many days after its event date.
ON_TIME_DAYS = 7


def _is_in_first_load(rows: DataFrame) -> Column:
    arrival_col = "landed_at" if "landed_at" in rows.columns else "fetched_at"
    return col(arrival_col) < lit(SECOND_LOAD_FROM).cast("timestamp_ntz")


def _split_by_arrival(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(_is_in_first_load(rows)), rows.filter(~_is_in_first_load(rows))


def _split_by_lateness(rows: DataFrame, date_col: str) -> tuple[DataFrame, DataFrame]:
    is_late = coalesce(landing_delay(parse_day(date_col)) > ON_TIME_DAYS, lit(False))
    return rows.filter(~is_late), rows.filter(is_late)


def read_stored_ili(store: Store) -> DataFrame:
    """Read the store's ILI table without its metadata columns."""
    return store.read(layouts.ILI_WEEKLY).select(
        "region_key", "week_date", "week_id", "num_ili"
    )


def read_stored_weekly_weather(store: Store) -> DataFrame:
    """Read the store's weekly weather table without its metadata columns."""
    return store.read(layouts.WEATHER_WEEKLY).drop("n_days")


def weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reported cumulative totals and derive new cases per region and week (Monday to Sunday)."""
    store = Store.scratch(spark)
    load(
        store,
        feeds.from_case_reports(read_table(spark, data_dir, "case_reports")),
        "full",
    )
    return read_case_weeks(store)


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily Celsius readings and aggregate to Fahrenheit means per location and week (Monday to Sunday)."""
    store = Store.scratch(spark)
    load(
        store,
        feeds.from_weather_readings(read_table(spark, data_dir, "weather_readings")),
        "full",
    )
    return read_stored_weekly_weather(store)


def normalize_ili(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ILI reports as one row per region and week, with a region key, a date and a week id."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    load(
        store,
        feeds.from_ili_reports(inputs.table("ili_reports"), inputs.regions()),
        "full",
    )
    return read_stored_ili(store)


def load_cases_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the case service's raw responses into daily totals, and return the weekly new cases."""
    store = Store.scratch(spark)
    load(
        store,
        feeds.from_case_responses(read_table(spark, data_dir, "case_responses")),
        "full",
    )
    return read_case_weeks(store)


def load_ili_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ILI service's raw responses into one row per region and week."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    load(
        store,
        feeds.from_ili_responses(inputs.table("ili_responses"), inputs.regions()),
        "full",
    )
    return read_stored_ili(store)


def collect_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather, cases and ILI in two runs split by arrival time, and report rows added per run and series."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    run_ids = ["early", "rest"]
    feed_splits = [
        _split_by_arrival(inputs.table(name))
        for name in ("weather_readings", "case_responses", "ili_responses")
    ]
    for run_id, *source_dfs in zip(run_ids, *feed_splits):
        load_all_feeds(
            store, feeds.from_services(*source_dfs, inputs.regions()), run_id
        ).raise_on_failure()
    run_stats = growth_by_run(store.read(layouts.LOAD_LEDGER), run_ids)
    return run_stats.filter(col("rows_after") > 0).drop(
        "requested", "run_count", "took_part"
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily case table in two batches; the second inserts new days without updating existing ones."""
    store = Store.scratch(spark)
    for load_number, reports in enumerate(
        _split_by_arrival(read_table(spark, data_dir, "case_reports")), start=1
    ):
        store_rows(store, feeds.from_case_reports(reports), run_id=str(load_number))
    return store.read(layouts.CASES_DAILY).select(
        "region_key",
        "report_day",
        "cases",
        col("source_id").alias("report_id"),
        col("run_id").cast("int").alias("load_number"),
    )


def upsert_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert computed weekly cases into the manually maintained weekly table, and return each row's outcome."""
    inputs = Inputs(spark, data_dir)
    table = Store.scratch(spark).table(layouts.CASES_WEEKLY)
    table.append(
        inputs.table("provisional_weeks").withColumnRenamed(
            "entered_cases", "weekly_cases"
        ),
        "hand-kept",
    )
    base_version = table.version()
    table.upsert(
        case_weeks(inputs.case_totals()).withColumnRenamed("week_id", "week_code"),
        "computed",
    )
    return table.compare_with(base_version).drop("weekly_cases_before")


def refresh_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time case reports, then late-arriving ones, and return the weeks changed by the late data."""
    store = Store.scratch(spark)
    weekly_table = store.table(layouts.CASES_WEEKLY)
    on_time, late = _split_by_lateness(
        read_table(spark, data_dir, "case_reports"), "report_date"
    )
    store_and_roll_up(store, feeds.from_case_reports(on_time), "on-time")
    base_version = weekly_table.version()
    store_and_roll_up(store, feeds.from_case_reports(late), "late")
    cases_before = col("weekly_cases_before")
    cases_after = col("weekly_cases")
    return (
        weekly_table.compare_with(base_version)
        .filter(~cases_before.eqNullSafe(cases_after))
        .withColumn("week_id", week_id_of("week_code"))
        .select(
            "region_key",
            "week_id",
            cases_before.alias("cases_before"),
            cases_after.alias("cases_after"),
        )
    )


def refresh_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time readings, then late-arriving ones, and return the weeks that gained days, with updated means."""
    store = Store.scratch(spark)
    weekly_table = store.table(layouts.WEATHER_WEEKLY)
    on_time, late = _split_by_lateness(
        read_table(spark, data_dir, "weather_readings"), "obs_time"
    )
    store_and_roll_up(store, feeds.from_weather_readings(on_time), "on-time")
    base_version = weekly_table.version()
    store_and_roll_up(store, feeds.from_weather_readings(late), "late")
    return (
        weekly_table.compare_with(base_version)
        .filter(col("outcome") != "kept")
        .withColumns(
            {
                "days_before": coalesce("n_days_before", lit(0)),
                "days_after": col("n_days"),
            }
        )
        .select(
            "location_id",
            "week_id",
            "days_before",
            "days_after",
            "tavg_f",
            "tmin_f",
            "tmax_f",
        )
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the second of two case loads, restart it, then replay it.

    Return a per-region summary of the final tables and ledger, which match those of uninterrupted loads.
    """
    store = Store.scratch(spark)
    first_batch, second_batch = map(
        feeds.from_case_reports,
        _split_by_arrival(read_table(spark, data_dir, "case_reports")),
    )
    load(store, first_batch, "first")
    # Simulate a failure right after the daily rows are written.
    store_rows(store, second_batch, "second")
    reopened_store = Store(spark, store.folder)
    load(reopened_store, second_batch, "second")
    load(reopened_store, second_batch, "second")

    def aggregate_by_region(layout: Layout, **aggs: Column) -> DataFrame:
        return (
            reopened_store.read(layout)
            .groupBy("region_key")
            .agg(*[expr.alias(name) for name, expr in aggs.items()])
        )

    rows_added = when(col("run_id") == "second", col("rows_after") - col("rows_before"))
    summaries = [
        aggregate_by_region(
            layouts.LOAD_LEDGER,
            finished_runs=count("*"),
            added_by_run_2=F.sum(rows_added),
        ),
        aggregate_by_region(layouts.CASES_DAILY, stored_days=count("*")),
        aggregate_by_region(
            layouts.CASES_WEEKLY,
            weekly_rows=count("*"),
            total_cases=F.sum("weekly_cases"),
        ),
    ]
    return (
        full_outer_join(summaries, ["region_key"])
        .fillna(0)
        .select(
            "region_key",
            "finished_runs",
            "stored_days",
            "added_by_run_2",
            "weekly_rows",
            "total_cases",
        )
    )


def ensure_and_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the two legacy tables, create any missing tables, and audit the store before and after creation."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    adopt(store, inputs.table("provisional_weeks"), inputs.table("load_ledger"))
    audit_before = store.audit().select(
        "table_name", col("present").alias("present_before")
    )
    store.ensure_tables()
    return audit_before.join(
        store.audit(strict=True).withColumnRenamed("present", "present_after"),
        "table_name",
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2020 and 2021 case reports by quarter, compact, load the rest, and return the table contents."""
    store = Store.scratch(spark)
    reports = read_table(spark, data_dir, "case_reports")
    load_number = clamp(4 * (year("landed_at") - 2020) + quarter("landed_at"), 1, 9)
    # Partition by load number so that partition pruning limits each load to its own reports.
    partitioned = materialize(
        reports.withColumn("load_number", load_number),
        "reports",
        partition_by="load_number",
    )

    def load_batches(target_store: Store, load_numbers: range) -> None:
        for number in load_numbers:
            batch = partitioned.filter(col("load_number") == number).drop("load_number")
            load(target_store, feeds.from_case_reports(batch), str(number))

    load_batches(store, range(1, 9))
    store.compact()
    # Replay load 8, which is skipped because the compacted ledger still records it.
    load_batches(Store(spark, store.folder), range(8, 10))
    columns_by_layout = {
        layouts.CASES_DAILY: ("report_day", "cases"),
        layouts.CASES_WEEKLY: ("week_code", "weekly_cases"),
        layouts.LOAD_LEDGER: ("run_id", "rows_after"),
    }
    return union_by_name(
        store.read(layout)
        .select(lit(layout.name), "region_key", col(key_col).cast("string"), value_col)
        .toDF("table_name", "region_key", "row_key", "value")
        for layout, (key_col, value_col) in columns_by_layout.items()
    )


def read_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save case and ILI response bodies as raw JSON files, load a store from only those, and return its rows."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)

    def save_and_reload(table_name: str) -> DataFrame:
        folder = create_scratch_folder(spark, "landing")
        save_response_files(inputs.table(table_name), folder)
        return read_response_files(spark, folder, table_name)

    cases, ili = run_concurrently(
        spark,
        partial(save_and_reload, "case_responses"),
        partial(save_and_reload, "ili_responses"),
    )
    batches = [
        feeds.from_case_responses(cases),
        feeds.from_ili_responses(ili, inputs.regions()),
    ]
    load_all_feeds(store, batches, "saved").raise_on_failure()
    return union_by_name(
        store.read(feed.table)
        .select(lit(feed.name), *feed.table.key, value_col, "source_id")
        .toDF("feed", "region_key", "stored_day", "value", "response_id")
        for feed, value_col in ((feeds.CASES, "cases"), (feeds.ILI, "num_ili"))
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ILI reports, reprocess quarantined ones with normalized region codes, and return their outcomes."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    load(
        store,
        feeds.from_ili_reports(inputs.table("ili_reports"), inputs.regions()),
        "full",
    )
    return replay_ili_quarantine(store, inputs.regions(), "replay")


def ili_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of ILI counts from an initial load, then merge in an incremental load."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    for run_id, reports in zip(
        ("earlier", "later"), split_by_arrival(inputs.table("ili_reports"), 2)
    ):
        merge_ili_revisions(store, reports, inputs.regions(), run_id)
    return store.read(ILI_HISTORY).drop("report_id")
