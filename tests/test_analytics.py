"""Test the analytics functions on small inputs with hand-computed expected results."""

import json
from datetime import datetime, timedelta

import pytest

from epitally.analytics import cases, ili, panel, quality, revisions, weather
from tests.support import LANDED_AT, day, create_dataframe, collect_sorted_rows

FIRST_SUNDAY_OF_JULY = day("2021-07-04")


def week(offset):
    return FIRST_SUNDAY_OF_JULY + timedelta(weeks=offset)


def test_season_spans_consecutive_weeks_around_peak(spark):
    ili_by_region = {
        "summer blip": [5, 5, 300, 5, 5, 5, 60, 90, 100, 0, 90, 80, 10, 5],
        "still running": [5, 5, 5, 60, 90, 100],
        "joined late": [90, 80, 10, 5],
        "one week": [7],
        "quiet": [0, 0, 0],
    }
    rows = [
        (name, week(offset), num_ili)
        for name, series in ili_by_region.items()
        for offset, num_ili in enumerate(series)
    ]
    seasons = ili.season_timing(
        create_dataframe(
            spark, "region_key STRING, week_date DATE, num_ili BIGINT", rows
        )
    )
    assert collect_sorted_rows(
        seasons, "region_key", "onset_week", "peak_week", "end_week", "status"
    ) == [
        ("joined late", None, week(0), week(1), "no_onset_seen"),
        ("one week", None, week(0), None, "neither_seen"),
        ("quiet", None, None, None, "no_season"),
        ("still running", week(3), week(5), None, "no_end_seen"),
        ("summer blip", week(6), week(8), week(11), "complete"),
    ]


def test_reporting_triangle_aggregates_states_and_counties_separately(spark):
    hierarchy = [(1, "s", "state", None), (2, "a", "county", 1), (3, "b", "county", 1)]
    regions = [
        (key, code, None, region_type, parent_key, 1, None, None)
        for key, code, region_type, parent_key in hierarchy
    ]
    # Epiweek 202101 ends on 9 January.
    submissions = [("s", 100, 11), ("a", 30, 11), ("b", 40, 18), ("a", 60, 25)]
    reports = [
        (n, code, 202101, num_ili, datetime(2021, 1, landed_day))
        for n, (code, num_ili, landed_day) in enumerate(submissions)
    ]
    triangle = revisions.ili_reporting_triangle(
        create_dataframe(spark, "ili_reports", reports),
        create_dataframe(spark, "health_regions", regions),
        max_weeks=2,
    )
    assert collect_sorted_rows(triangle.drop("epiweek")) == [
        ("county", 0, 1, 30, 0.3),
        ("county", 1, 2, 70, 0.7),
        ("county", 2, 2, 100, 1.0),
        *[("state", weeks_after, 1, 100, 1.0) for weeks_after in range(3)],
    ]


def test_lead_lag_finds_known_lead_and_reports_reason_when_undefined(spark):
    counts = [3, 40, 7, 90, 15, 2, 60, 33, 8, 120, 5, 70, 21, 11]
    rows = [(1, week(n), counts[n - 2], counts[n]) for n in range(14)]
    rows += [(2, week(n), counts[n], 4) for n in range(14)] + [(3, week(0), 5, None)]
    rows += [(4, week(n), counts[n], counts[n]) for n in range(2)]
    weekly_df = create_dataframe(
        spark,
        "region_key BIGINT, epiweek_start DATE, weekly_cases BIGINT, num_ili BIGINT",
        rows,
    )
    assert collect_sorted_rows(
        panel.covid_flu_lead_lag(weekly_df).drop("correlation")
    ) == [
        (1, 2, 12, pytest.approx(1), None),
        (2, None, 14, None, "no_variation"),
        (3, None, 0, None, "no_common_weeks"),
        (4, 0, 2, -1.0, None),
    ]


def test_classifies_each_reporting_cadence(spark):
    day_offsets = {
        "daily": range(28),
        "irregular": [0, 3, 6, 20],
        "weekdays": [offset for offset in range(28) if offset % 7 not in (0, 6)],
        "weekly": [1, 8, 15, 29],
    }
    rows = [
        (name, week(0) + timedelta(offset), offset)
        for name, offsets in day_offsets.items()
        for offset in offsets
    ]
    daily_df = cases.daily_new_cases(
        create_dataframe(
            spark, "region_key STRING, report_day DATE, cases BIGINT", rows
        )
    )
    assert collect_sorted_rows(quality.reporting_cadence(daily_df)) == [
        ("daily", 27, 1, 7 / 27, "daily"),
        ("irregular", 3, 3, 2 / 3, "irregular"),
        ("weekdays", 19, 1, 0.0, "weekdays"),
        ("weekly", 3, 7, 0.0, "weekly"),
    ]


def test_nearby_temperature_uses_inverse_distance_weights_and_ignores_invalid_readings(
    spark,
):
    monday = day("2021-01-04")
    readings = [
        (1, monday, 0.0),
        (1, monday + timedelta(1), 99.9),
        (2, monday, 25.0),
        (3, monday, None),
    ]
    schema = "location_id BIGINT, obs_day DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE"
    daily_df = create_dataframe(
        spark, schema, [(*reading, None, None) for reading in readings]
    )
    distances = [(7, 1, 0.2), (7, 2, 4.0), (7, 3, 0.1)]
    nearest_df = create_dataframe(
        spark, "region_key BIGINT, location_id BIGINT, distance_km DOUBLE", distances
    )
    assert collect_sorted_rows(
        weather.nearby_weekly_temperature(daily_df, nearest_df)
    ) == [(7, monday, (32 + 77 / 4) / 1.25, 2, 0.2)]


def test_payload_changes_sizes_partitions_by_entry_count(spark, monkeypatch):
    monkeypatch.setattr(revisions, "ENTRIES_PER_TASK", 2)
    n_responses = spark.sparkContext.defaultParallelism + 3

    # Synthetic case API responses: each removes one day, revises one and adds one.
    def make_payload(index):
        return json.dumps(
            {
                "actualsTimeseries": [
                    {"date": str(week(index + n)), "cases": index} for n in (0, 1)
                ]
            }
        )

    responses = [
        (index, 1, LANDED_AT, 200, make_payload(index)) for index in range(n_responses)
    ]
    changes = revisions.payload_changes(
        create_dataframe(spark, "case_responses", responses)
    )
    assert changes.rdd.getNumPartitions() == n_responses
    assert collect_sorted_rows(changes) == [
        (0, 1, None, 2, 0, 0),
        *[(n, 1, n - 1, 1, 1, 1) for n in range(1, n_responses)],
    ]
