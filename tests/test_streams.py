from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from epitally.ingest import feeds, ledger
from epitally.ingest.load import load
from epitally.ingest.rollups import read_case_weeks
from epitally.plans import replays, replays_sql
from epitally.session import run_concurrently
from epitally.sources.landing import read_stream
from epitally.store import layouts
from epitally.streaming import alerts, boards, ingest, pairing, runner
from epitally.streaming.runner import run_available_now
from tests.awkward import LOCATIONS, REGIONS
from tests.support import (
    LANDED_AT,
    assert_matches_sql,
    day,
    create_dataframe,
    collect_sorted_rows,
)


class LandingZone:
    """Landing directories that tests append to incrementally and read as streaming sources."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def stream(self, table):
        (self.root / table).mkdir(exist_ok=True)
        return read_stream(self.spark, str(self.root / table), table)

    def deliver(self, table, *rows):
        create_dataframe(self.spark, table, rows).write.mode("append").parquet(
            str(self.root / table)
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.mark.parametrize("fails_after_the_ledger", [False, True])
def test_failed_batch_is_loaded_exactly_once_on_restart(
    store, landing, monkeypatch, fails_after_the_ledger
):
    writer = ingest.ingest_case_reports(store, landing.stream("case_reports"))
    landing.deliver(
        "case_reports",
        (1, 1, "2021-01-04", 10, LANDED_AT),
        (2, 1, "2021-01-18", 40, LANDED_AT),
    )
    run_available_now(writer)
    assert collect_sorted_rows(read_case_weeks(store)) == [(1, 202103, 30)]

    original_record_run = ledger.record_run

    def failing_record_run(*args):
        if fails_after_the_ledger:
            original_record_run(*args)
        raise OSError("connection lost")

    landing.deliver(
        "case_reports",
        (3, 1, "2021-01-11", 15, LANDED_AT),
        (4, 1, "2021-01-18", 99, LANDED_AT),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ledger, "record_run", failing_record_run)
        run_available_now(writer)
    run_available_now(writer)
    run_available_now(writer)
    assert collect_sorted_rows(read_case_weeks(store)) == [
        (1, 202102, 5),
        (1, 202103, 25),
    ]
    assert collect_sorted_rows(
        store.read(layouts.LOAD_LEDGER), "rows_before", "rows_after"
    ) == [(0, 2), (2, 3)]


@pytest.mark.usefixtures("any_batch_size")
def test_late_arriving_week_retracts_alert(spark, store, landing):
    writer = alerts.watch_for_outbreaks(
        store,
        create_dataframe(spark, "health_regions", REGIONS),
        landing.stream("ili_reports"),
    )
    baseline_reports = [
        (week, "aa", 202100 + week, 10, LANDED_AT) for week in range(2, 8)
    ]
    for reports in (baseline_reports, [(8, "aa", 202108, 30, LANDED_AT)]):
        landing.deliver("ili_reports", *reports)
        run_available_now(writer)
    assert collect_sorted_rows(alerts.get_active_alerts(store)) == [
        (1, day("2021-02-21"), 30, 10.0, 20.0)
    ]
    landing.deliver("ili_reports", (9, "aa", 202101, 80, LANDED_AT))
    run_available_now(writer)
    assert alerts.get_active_alerts(store).isEmpty()
    assert collect_sorted_rows(
        store.read(alerts.ILI_ALERTS), "week_date", "is_alert"
    ) == [(day("2021-02-21"), False)]


def test_latest_totals_are_independent_of_arrival_order(store, landing):
    writer = boards.track_latest_totals(store, landing.stream("case_reports"))
    later_landed_at = datetime(2022, 1, 1)
    landing.deliver(
        "case_reports",
        (5, 1, "2021-01-09", 50, LANDED_AT),
        (6, 2, "2021-01-01", 7, LANDED_AT),
    )
    run_available_now(writer)
    landing.deliver(
        "case_reports",
        (4, 1, "2021-01-09", 49, LANDED_AT),
        (9, 1, "2021-01-02", 10, later_landed_at),
    )
    run_available_now(writer)
    assert collect_sorted_rows(store.read(boards.LATEST_TOTALS)) == [
        (1, day("2021-01-09"), 49, later_landed_at),
        (2, day("2021-01-01"), 7, LANDED_AT),
    ]


@pytest.mark.usefixtures("any_batch_size")
def test_feed_health_deduplicates_responses_across_batches(store, landing):
    writer = boards.track_feed_health(
        store, landing.stream("case_responses"), landing.stream("ili_responses")
    )
    failed_response = (1, 1, LANDED_AT, 200, "é")
    landing.deliver("case_responses", failed_response)
    run_available_now(writer)
    landing.deliver(
        "case_responses",
        failed_response,
        (2, 1, LANDED_AT, 200, '{"actualsTimeseries": [1]}'),
    )
    landing.deliver("ili_responses", (1, "nat", LANDED_AT, None, None))
    run_available_now(writer)
    assert collect_sorted_rows(store.read(boards.FEED_HEALTH)) == [
        ("cases", LANDED_AT.date(), 2, 1, 28),
        ("ili", LANDED_AT.date(), 1, 1, 0),
    ]


def test_stream_join_emits_row_once_both_sides_arrive(spark, store, landing):
    streams = landing.stream("case_reports"), landing.stream("weather_readings")
    writer = pairing.pair_cases_with_weather(
        store, create_dataframe(spark, "weather_locations", LOCATIONS), *streams
    )
    landing.deliver(
        "case_reports",
        (1, 1, "2021-05-30", 10, LANDED_AT),
        (2, 1, "2021-05-01", 5, LANDED_AT),
    )
    landing.deliver(
        "weather_readings", (1, 2, "2021-05-31", 21.0, None, None, LANDED_AT)
    )
    run_available_now(writer)
    assert store.read(pairing.CASE_WEATHER_PAIRS).isEmpty()
    landing.deliver(
        "case_reports",
        (3, 1, "2021-05-31", None, LANDED_AT),
        (4, 1, "2021-05-30", 11, LANDED_AT),
    )
    landing.deliver(
        "weather_readings",
        *[(n, 1, f"2021-05-{n:02}", 20.0, None, None, LANDED_AT) for n in (1, 30)],
    )
    run_available_now(writer)
    assert collect_sorted_rows(store.read(pairing.CASE_WEATHER_PAIRS)) == [
        (1, day("2021-05-30"), 1, 10, 20.0),
        (2, day("2021-05-31"), 1, None, 21.0),
    ]


@pytest.mark.usefixtures("any_batch_size")
def test_late_lower_id_overrides_streamed_rows_but_not_batch_loaded_rows(
    spark, store, landing, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_PARTS", 3)
    load(
        store,
        feeds.from_case_reports(
            create_dataframe(
                spark, "case_reports", [(9, 1, "2021-01-04", 10, LANDED_AT)]
            )
        ),
        "batch",
    )
    writer = ingest.ingest_case_reports(store, landing.stream("case_reports"))
    micro_batches = [
        [(3, "2021-01-11", 99), (6, "2021-03-01", 100), (7, "2021-05-03", 120)],
        [(1, "2021-01-04", 0), (2, "2021-01-11", 20), (8, "2021-05-03", 0)],
        [(5, "2021-03-01", None)],
    ]
    for batch in micro_batches:
        landing.deliver(
            "case_reports",
            *[
                (report_id, 1, report_date, cases, LANDED_AT)
                for report_id, report_date, cases in batch
            ],
        )
        run_available_now(writer)
    assert collect_sorted_rows(read_case_weeks(store)) == [
        (1, 202102, 10),
        (1, 202118, 100),
    ]
    assert collect_sorted_rows(
        store.read(layouts.LOAD_LEDGER), "entry_id", "rows_after", "weekly_rows"
    )[-1] == (4, 4, 2)
    assert store.table(layouts.CASES_DAILY).parts()[0].kind == "snapshot"


def test_reversed_batch_order_produces_same_tables(spark, awkward_dir, monkeypatch):
    def assert_replay_matches_sql(name):
        result_df = getattr(replays, f"stream_{name}")(spark, awkward_dir)
        return assert_matches_sql(
            result_df, getattr(replays_sql, f"STREAM_{name.upper()}"), awkward_dir
        )

    original_split_by_arrival = runner.split_by_arrival
    monkeypatch.setattr(
        runner,
        "split_by_arrival",
        lambda feed, parts: original_split_by_arrival(feed, parts)[::-1],
    )
    replay_names = [
        "weekly_cases",
        "cases_ingest",
        "weekly_weather",
        "ili_ingest",
        "cases_with_weather",
        "ili_alerts",
    ]
    assert all(
        run_concurrently(
            spark, *[partial(assert_replay_matches_sql, name) for name in replay_names]
        )
    )
