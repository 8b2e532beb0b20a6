import json
import math
import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from epitally import Store, Study, sizes
from epitally.analytics.report import build_report_from_store
from epitally.ingest import backfill, feeds, ledger
from epitally.ingest.history import ILI_HISTORY, merge_ili_revisions
from epitally.ingest.load import (
    FeedLoadError,
    load_all_feeds,
    load,
    store_and_roll_up,
    store_rows,
)
from epitally.ingest.rollups import case_weeks, read_case_weeks
from epitally.ingest.upkeep import adopt, replay_ili_quarantine
from epitally.sources import responses
from epitally.store import layouts
from tests.awkward import REGIONS
from tests.support import LANDED_AT, day, create_dataframe, collect_sorted_rows

CUMULATIVE_CASES = [
    ("2020-02-29", 1),
    ("2020-12-26", 100),
    ("2020-12-27", 110),
    ("2020-12-28", 125),
    ("2020-12-29", None),
    ("2020-12-31", 160),
    ("2021-01-01", 170),
    ("2021-01-03", 200),
    ("2021-01-04", 190),
    ("2021-01-11", 190),
    ("2021-01-18", 250),
    ("2023-03-01", 300),
    ("2023-03-02", 999),
]
EXPECTED_WEEKLY_CASES = {
    202051: 10,
    202052: 50,
    202100: 40,
    202101: -10,
    202102: 0,
    202103: 60,
    202309: 50,
}
LATE_CUMULATIVE_CASES = [("2021-01-10", 195), ("2020-12-29", 140), ("someday", 1)]
EXPECTED_WEEKLY_CASES_AFTER_LATE_DATA = EXPECTED_WEEKLY_CASES | {202101: -5, 202102: -5}


def create_case_totals(spark, daily_totals, region=1):
    reports = [
        (i, region, report_date, cases, LANDED_AT)
        for i, (report_date, cases) in enumerate(daily_totals)
    ]
    return feeds.from_case_reports(create_dataframe(spark, "case_reports", reports))


def read_weekly_cases(store):
    return dict(collect_sorted_rows(read_case_weeks(store), "week_id", "weekly_cases"))


def read_load_ledger(store):
    return collect_sorted_rows(
        store.read(layouts.LOAD_LEDGER),
        "run_id",
        "rows_before",
        "rows_after",
        "weekly_rows",
    )


@pytest.mark.usefixtures("any_batch_size")
def test_late_report_rewrites_only_its_week_and_next_reported_week(spark, store):
    load(store, create_case_totals(spark, CUMULATIVE_CASES), "a")
    assert read_weekly_cases(store) == EXPECTED_WEEKLY_CASES
    load(store, create_case_totals(spark, LATE_CUMULATIVE_CASES), "b")
    assert read_weekly_cases(store) == EXPECTED_WEEKLY_CASES_AFTER_LATE_DATA
    assert collect_sorted_rows(
        store.table(layouts.CASES_WEEKLY).additions(after=1), "week_code"
    ) == [("202101",), ("202102",)]
    assert collect_sorted_rows(
        store.read(layouts.QUARANTINE), "reject_reason", "bad_value"
    ) == [("bad_date", "someday")]


def test_ledger_records_noop_run_but_skips_repeated_run_id(spark, store):
    assert [
        load(store, create_case_totals(spark, CUMULATIVE_CASES), run_id)
        for run_id in "aba"
    ] == [True, True, False]
    assert read_load_ledger(store) == [("a", 0, 13, 7), ("b", 13, 13, 7)]


@pytest.mark.parametrize("steps_before_the_stop", [store_rows, store_and_roll_up])
def test_restarted_load_matches_uninterrupted_load(spark, store, steps_before_the_stop):
    load(store, create_case_totals(spark, CUMULATIVE_CASES), "a")
    steps_before_the_stop(store, create_case_totals(spark, LATE_CUMULATIVE_CASES), "b")
    assert len(read_load_ledger(store)) == 1
    load(
        Store(spark, store.folder),
        create_case_totals(spark, LATE_CUMULATIVE_CASES),
        "b",
    )
    assert read_weekly_cases(store) == EXPECTED_WEEKLY_CASES_AFTER_LATE_DATA
    assert read_load_ledger(store) == [("a", 0, 13, 7), ("b", 13, 14, 7)]


@pytest.mark.usefixtures("any_batch_size")
def test_next_run_refreshes_rollups_left_stale_by_abandoned_run(spark, store):
    load(store, create_case_totals(spark, CUMULATIVE_CASES), "a")
    store_rows(store, create_case_totals(spark, LATE_CUMULATIVE_CASES), "abandoned")
    assert read_weekly_cases(store) == EXPECTED_WEEKLY_CASES
    load(store, create_case_totals(spark, CUMULATIVE_CASES[:1]), "c")
    assert read_weekly_cases(store) == EXPECTED_WEEKLY_CASES_AFTER_LATE_DATA
    assert collect_sorted_rows(
        ledger.load_stats(store.read(layouts.LOAD_LEDGER)), "run_id", "unlogged_rows"
    ) == [("a", 0), ("c", 1)]


@pytest.mark.usefixtures("any_batch_size")
def test_incremental_loads_continue_after_compaction(spark, store):
    load(store, create_case_totals(spark, CUMULATIVE_CASES[:6]), "a")
    load(store, create_case_totals(spark, CUMULATIVE_CASES[6:]), "b")
    for layout in layouts.REQUIRED_LAYOUTS:
        store.table(layout).compact()
    assert not load(store, create_case_totals(spark, LATE_CUMULATIVE_CASES), "a")
    assert load(store, create_case_totals(spark, LATE_CUMULATIVE_CASES), "c")
    assert read_weekly_cases(store) == EXPECTED_WEEKLY_CASES_AFTER_LATE_DATA


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.usefixtures("any_batch_size")
def test_out_of_order_batches_match_full_load(spark, store, seed):
    rng = random.Random(seed)
    days = [day("2020-02-20") + timedelta(offset) for offset in range(120)] + [
        day("1970-01-01"),
        day("2202-01-01"),
    ]
    region_days = [
        (region, date)
        for region in range(12)
        for date in rng.sample(days, 10 * region + 1)
    ]
    region_days.sort(key=lambda report: report[1].toordinal() + rng.expovariate(0.1))
    totals = [rng.choice([None, *range(9)]) for _ in region_days]
    reports = [
        (n, region, str(date), totals[n], LANDED_AT)
        for n, (region, date) in enumerate(region_days)
    ]
    for batch in (
        reports[:300],
        reports[450:600],
        reports[300:450],
        reports[600:-3],
        reports[-3:],
    ):
        store_and_roll_up(
            store,
            feeds.from_case_reports(create_dataframe(spark, "case_reports", batch)),
            "piece",
        )
    expected_df = case_weeks(
        feeds.from_case_reports(create_dataframe(spark, "case_reports", reports)).rows
    )
    assert collect_sorted_rows(read_case_weeks(store)) == collect_sorted_rows(
        expected_df
    )


def test_rollup_uses_store_study_period(spark, store):
    store = replace(
        store, study=Study(day("2021-01-01"), day("2021-01-04"), 202101, 202101)
    )
    load(store, create_case_totals(spark, CUMULATIVE_CASES), "a")
    assert read_weekly_cases(store) == {202100: 30, 202101: -10}


def test_weekly_means_skip_missing_values_per_column(spark, store):
    daily_rows = [
        ("2020-12-28", 0.0, -5.0, 5.0),
        ("2020-12-31", 10.0, math.nan, 15.0),
        ("2020-12-31", 30.0, 30.0, 30.0),
        ("2021-01-01", -40.0, -40.0, -10.0),
        ("2021-01-04", None, -10.0, 0.0),
        ("2021-01-05", math.inf, 0.0, 10.0),
    ]
    readings_df = create_dataframe(
        spark,
        "weather_readings",
        [(i, 1, *row, LANDED_AT) for i, row in enumerate(daily_rows)],
    )
    load(store, feeds.from_weather_readings(readings_df), "a")
    assert collect_sorted_rows(store.read(layouts.WEATHER_WEEKLY)) == [
        (1, 202052, 41, 23, 50, 2),
        (1, 202100, -40, -40, 14, 1),
        (1, 202101, None, 23, 41, 2),
    ]


@pytest.mark.usefixtures("any_batch_size")
def test_late_reading_is_included_in_weekly_mean(spark, store):
    batches = [
        [(1, "2021-01-03", 5.0), (1, "2021-01-04", 0.0), (2, "2021-01-05", 0.0)],
        [(1, "2021-01-10", 20.0)],
        [],
    ]
    for batch in batches:
        readings_df = create_dataframe(
            spark,
            "weather_readings",
            [(n, *row, None, None, LANDED_AT) for n, row in enumerate(batch)],
        )
        store_and_roll_up(store, feeds.from_weather_readings(readings_df), "a")
    weekly_rows = collect_sorted_rows(
        store.read(layouts.WEATHER_WEEKLY), "location_id", "week_id", "tavg_f"
    )
    assert weekly_rows == [(1, 202100, 41), (1, 202101, 50), (2, 202101, 32)]


def test_quarantines_invalid_responses_and_entries_and_stores_valid_rows(spark, store):
    # Synthetic ILI API responses.
    records = [
        ("nat", 202053, 10),
        ("nat", 202053, 99),
        ("zz", 202101, 5),
        ("aa", 202153, 1),
        ("aa", 202009, 1),
    ]
    entries = [
        dict(zip(("region", "epiweek", "num_ili"), record)) for record in records
    ]
    bodies = [
        json.dumps({"result": 1, "epidata": entries}),
        '{"result": -2, "message": "no results"}',
    ]
    responses_df = create_dataframe(
        spark,
        "ili_responses",
        [(i, "aa,nat", LANDED_AT, 200, body) for i, body in enumerate(bodies)],
    )
    for run_id in "ab":
        load(
            store,
            feeds.from_ili_responses(
                responses_df, create_dataframe(spark, "health_regions", REGIONS)
            ),
            run_id,
        )
    assert collect_sorted_rows(store.read(layouts.ILI_WEEKLY)) == [
        (2, day("2020-12-27"), 202052, 202053, 10, 0, "a")
    ]
    assert collect_sorted_rows(
        store.read(layouts.QUARANTINE),
        "record_id",
        "src_pos",
        "reject_reason",
        "bad_value",
        "api_message",
    ) == [
        (0, 2, "unknown_region", "zz", None),
        (0, 3, "bad_epiweek", "202153", None),
        (1, None, "api_error", None, "no results"),
    ]


def test_feed_failure_is_isolated_and_recovers_on_retry(spark, store):
    weather = feeds.from_weather_readings(
        create_dataframe(
            spark, "weather_readings", [(1, 1, "2021-01-01", 1.0, 0.0, 2.0, LANDED_AT)]
        )
    )
    failing_weather = replace(
        weather, rows=weather.rows.withColumn("tavg", raise_error("unreadable"))
    )
    result = load_all_feeds(
        store, [failing_weather, create_case_totals(spark, CUMULATIVE_CASES)], "a"
    )
    assert not result.succeeded and read_weekly_cases(store) == EXPECTED_WEEKLY_CASES
    with pytest.raises(FeedLoadError, match="weather"):
        result.raise_on_failure()
    assert load_all_feeds(
        store, [weather, create_case_totals(spark, CUMULATIVE_CASES)], "a"
    ).succeeded
    assert collect_sorted_rows(
        store.read(layouts.LOAD_LEDGER), "feed", "rows_after"
    ) == [("cases", 13), ("weather", 1)]


def build_history_response(day_offsets):
    days = [day("2021-01-01") + timedelta(offset) for offset in day_offsets]
    return json.dumps(
        {
            "actualsTimeseries": [
                {"date": str(date), "cases": date.toordinal()} for date in days
            ]
        }
    )


def test_backfill_runs_four_batches_then_full_load_and_is_idempotent(spark, store):
    bodies = {
        1: build_history_response(range(130)),
        2: build_history_response(range(30)),
        3: build_history_response([0, *range(129)]),
    }
    rows = [
        (10 * run + region, region, LANDED_AT, 200, body)
        for run in range(6)
        for region, body in bodies.items()
    ]
    responses_df = create_dataframe(
        spark, "case_responses", [*rows, (15, 1, LANDED_AT, 500, bodies[1])]
    )
    for _ in range(2):
        runs = collect_sorted_rows(
            backfill.backfill_cases(store, responses_df, "fill"),
            "region_key",
            "run_count",
            "rows_after",
        )
        assert [run_count for _, run_count, _ in runs] == [1, 2, 3, 4, 5, 5] * 3
        assert {
            key: [row_count for region, _, row_count in runs if region == key]
            for key in bodies
        } == {
            1: [25, 50, 75, 100, 130, 130],
            2: [25, 30, 30, 30, 30, 30],
            3: [24, 48, 72, 96, 129, 129],
        }
    assert collect_sorted_rows(
        read_case_weeks(store).groupBy("region_key").sum("weekly_cases")
    ) == [(1, 129), (2, 29), (3, 128)]


def test_backfill_tracks_progress_per_location(spark, store):
    readings = [
        (10 * location + n, location, f"2021-01-0{n}", 1.0, 0.0, 2.0, LANDED_AT)
        for location in (1, 2)
        for n in range(1, 8)
    ]
    schedule = backfill.BackfillSchedule(batch_size=3, batch_runs=1)
    backfill.backfill_weather(
        store,
        create_dataframe(spark, "weather_readings", readings[:7]),
        ["a"],
        schedule,
    )
    backfill.backfill_weather(
        store,
        create_dataframe(spark, "weather_readings", readings),
        ["b", "c", "d"],
        schedule,
    )
    assert collect_sorted_rows(
        store.read(layouts.LOAD_LEDGER), "location_id", "run_id", "rows_after"
    ) == [
        (1, "a", 3),
        (1, "b", 7),
        (2, "b", 3),
        (2, "c", 7),
    ]


def test_ili_backfill_populates_weekly_table(spark, store):
    def build_body(num_ili):
        return json.dumps(
            {
                "result": 1,
                "epidata": [{"region": "nat", "epiweek": 202101, "num_ili": num_ili}],
            }
        )

    responses_df = create_dataframe(
        spark,
        "ili_responses",
        [
            (1, "nat", LANDED_AT, 200, build_body(7)),
            (2, "aa,nat", LANDED_AT, 200, build_body(8)),
        ],
    )
    backfill.backfill_ili(
        store,
        responses_df,
        create_dataframe(spark, "health_regions", REGIONS),
        "fill",
        backfill.BackfillSchedule(batch_runs=0),
    )
    assert collect_sorted_rows(
        store.read(layouts.ILI_BY_REQUEST), "requested", "num_ili"
    ) == [("aa,nat", 8), ("nat", 7)]
    assert collect_sorted_rows(
        store.read(layouts.ILI_WEEKLY), "region_key", "num_ili"
    ) == [(2, 7)]


def test_overlapping_loads_merge_revisions_without_duplicates(spark, store):
    landed_at = [LANDED_AT + timedelta(offset) for offset in range(6)]
    reports = [
        (i, "nat", 202101, num_ili, landed_at[i])
        for i, num_ili in enumerate([5, 5, None, None, 5, 6])
    ]
    regions_df = create_dataframe(spark, "health_regions", REGIONS)
    for run_id, batch in enumerate([reports[:3], reports[1:5], reports]):
        merge_ili_revisions(
            store,
            create_dataframe(spark, "ili_reports", batch),
            regions_df,
            str(run_id),
        )
    assert collect_sorted_rows(
        store.read(ILI_HISTORY), "version_number", "num_ili", "valid_from", "valid_to"
    ) == [
        (1, 5, landed_at[0], landed_at[2]),
        (2, None, landed_at[2], landed_at[4]),
        (3, 5, landed_at[4], landed_at[5]),
        (4, 6, landed_at[5], None),
    ]


@pytest.mark.parametrize(
    "feed", [feeds.CASES, feeds.WEATHER], ids=lambda feed: feed.name
)
def test_single_row_load_prunes_unaffected_month_partitions(
    spark, store, feed, monkeypatch
):
    monkeypatch.setattr(sizes, "FILE_OPEN_BYTES", 0)

    def build_batch(day_offsets):
        daily_rows = [
            (n, 1, str(day("2021-01-01") + timedelta(n))) for n in day_offsets
        ]
        if feed is feeds.CASES:
            return feeds.from_case_reports(
                create_dataframe(
                    spark,
                    "case_reports",
                    [(*row, row[0], LANDED_AT) for row in daily_rows],
                )
            )
        readings = [(*row, 1.0, 0.0, 2.0, LANDED_AT) for row in daily_rows]
        return feeds.from_weather_readings(
            create_dataframe(spark, "weather_readings", readings)
        )

    load(store, build_batch([*range(120), *range(220, 700)]), "history")
    # Corrupt the existing files so that the load fails if it reads any of them.
    partition_files = list(
        Path(store.table(feed.table).folder).glob("*/month=*/*.parquet")
    )
    for path in partition_files:
        path.write_bytes(bytes(path.stat().st_size))
    load(store, build_batch([166]), "sixteenth-of-june")
    assert len(partition_files) == 21 and read_load_ledger(store)[1][:3] == (
        "sixteenth-of-june",
        600,
        601,
    )
    if feed is feeds.CASES:
        assert (read_weekly_cases(store)[202124], read_weekly_cases(store)[202132]) == (
            166 - 119,
            226 - 166,
        )


@pytest.mark.parametrize("names", ["ffffff", "abcdef"], ids=["one name", "new names"])
def test_backfill_resumes_across_calls(spark, store, names):
    response_rows, row_counts = [], []
    for response_id, name in zip([50, 10, 20, 30, 40, 60], names):
        response_rows.append(
            (
                response_id,
                1,
                LANDED_AT,
                200,
                build_history_response(range(110 + response_id)),
            )
        )
        runs_df = backfill.backfill_cases(
            store, create_dataframe(spark, "case_responses", response_rows), name
        )
        row_counts.append(
            dict(collect_sorted_rows(runs_df, "response_id", "rows_after"))[response_id]
        )
    assert row_counts == [25, 50, 75, 100, 150, 150]


def test_migrated_store_advances_offsets_and_preserves_provisional_weeks(spark, store):
    provisional_weeks = [
        (1, "20217", 70),
        (1, "202103", 1),
        (1, "202050", 5),
        (1, "tbd", 9),
    ]
    ledger_entries = [(900, "old", "weather", None, 1, 0, 0, LANDED_AT)]
    adopt(
        store,
        create_dataframe(spark, "provisional_weeks", provisional_weeks),
        create_dataframe(spark, "load_ledger", ledger_entries),
    )
    store.ensure_tables()
    readings = [
        (n, 1, str(day("2021-01-01") + timedelta(n)), 1.0, 0.0, 2.0, LANDED_AT)
        for n in range(90)
    ]
    backfill.backfill_weather(
        store, create_dataframe(spark, "weather_readings", readings), ["a", "b", "c"]
    )
    assert collect_sorted_rows(
        ledger.load_stats(store.read(layouts.LOAD_LEDGER)), "run_number", "rows_after"
    ) == [(1, 0), (2, 25), (3, 50), (4, 75)]
    load(store, create_case_totals(spark, [("2020-12-15", 1), ("2021-01-18", 61)]), "d")
    assert collect_sorted_rows(
        build_report_from_store(store, create_dataframe(spark, "seasons", [])),
        "week_id",
        "value",
    ) == [(202050, 5), (202103, 60), (202107, 70)]


def test_quarantine_replay_recovers_valid_rows_without_overwriting_stored_weeks(
    spark, store
):
    region_weeks = [
        ("NAT", 202101),
        ("nat", 202101),
        (" nat", 202102),
        ("Nat", 202102),
        ("NAT", 202153),
        ("zz", 202101),
    ]
    reports_df = create_dataframe(
        spark,
        "ili_reports",
        [
            (n, *row, n, LANDED_AT)
            for n, row in enumerate([*region_weeks, ("NAT", 201901)])
        ],
    )
    regions_df = create_dataframe(spark, "health_regions", REGIONS)
    load(store, feeds.from_ili_reports(reports_df, regions_df), "a")
    assert [
        outcome
        for _, outcome in collect_sorted_rows(
            replay_ili_quarantine(store, regions_df, "b"), "report_id", "outcome"
        )
    ] == [
        "already_stored",
        "added",
        "already_stored",
        "bad_epiweek",
        "unknown_region",
        "out_of_range",
    ]
    replay_ili_quarantine(store, regions_df, "c")
    assert collect_sorted_rows(
        store.read(layouts.ILI_WEEKLY), "epiweek", "num_ili"
    ) == [(202101, 1), (202102, 2)]
    assert collect_sorted_rows(
        store.read(layouts.QUARANTINE), "record_id", "reject_reason"
    ) == [(4, "bad_epiweek"), (5, "unknown_region")]


def test_resumed_backfill_parses_only_new_and_scheduled_responses(
    spark, store, monkeypatch
):
    parsed_ids = []
    original_validate = responses.gate_case_responses

    def validate_spy(responses_df):
        parsed_ids.append(
            [
                response_id
                for (response_id,) in collect_sorted_rows(responses_df, "response_id")
            ]
        )
        return original_validate(responses_df)

    monkeypatch.setattr(responses, "gate_case_responses", validate_spy)
    response_rows = [
        (i, 1, LANDED_AT, 500 if i == 1 else 200, build_history_response(range(90)))
        for i in range(1, 6)
    ]
    backfill.backfill_cases(
        store, create_dataframe(spark, "case_responses", response_rows[:4]), ["a"]
    )
    runs_df = backfill.backfill_cases(
        store, create_dataframe(spark, "case_responses", response_rows), ["b"]
    )
    assert parsed_ids == [[1, 2, 3, 4], [3, 5]]
    assert collect_sorted_rows(runs_df, "response_id", "rows_added") == [
        (2, 25),
        (3, 25),
        (4, 0),
        (5, 0),
    ]
    assert collect_sorted_rows(
        store.read(layouts.QUARANTINE), "record_id", "reject_reason"
    ) == [(1, "http_error")]


def test_weather_backfill_assigns_row_numbers_only_to_candidate_days(
    spark, store, monkeypatch
):
    row_counts = []
    original_materialize = backfill.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        if purpose == "numbered":
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(backfill, "materialize", materialize_spy)
    day_offsets = [0, 0, *range(400)]
    readings = [
        (n, 1, str(day("2021-01-01") + timedelta(offset)), 1.0, 0.0, 2.0, LANDED_AT)
        for n, offset in enumerate(day_offsets)
    ]
    schedule = backfill.BackfillSchedule(batch_size=70, batch_runs=1)
    for run_id in "abc":
        backfill.backfill_weather(
            store,
            create_dataframe(spark, "weather_readings", readings * 2),
            [run_id],
            schedule,
        )
    assert row_counts[0] < 70 + 64 and row_counts[1:] == [400, 0]
    assert collect_sorted_rows(
        store.read(layouts.LOAD_LEDGER), "run_id", "rows_after"
    ) == [("a", 68), ("b", 400)]
