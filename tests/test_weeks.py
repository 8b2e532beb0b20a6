from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from epitally import STUDY, Study
from epitally.functions import measures, weeks
from tests.awkward import BAD_DATES
from tests.support import day, create_dataframe, collect_sorted_rows, settings

FIFTY_YEAR_DATE_RANGE = [
    date(1990, 1, 1) + timedelta(offset) for offset in range(18_628)
]


def apply_column_function(spark, function, data_type, values):
    df = create_dataframe(spark, f"place INT, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", function(F.col("value")))
        )
    ]


@pytest.mark.parametrize(
    ("function", "pattern"), [(weeks.monday_week, "%Y%W"), (weeks.sunday_week, "%Y%U")]
)
def test_week_ids_match_strftime(spark, function, pattern):
    assert apply_column_function(spark, function, "DATE", FIFTY_YEAR_DATE_RANGE) == [
        int(dt.strftime(pattern)) for dt in FIFTY_YEAR_DATE_RANGE
    ]


def test_epiweeks_match_reference_definition(spark):
    week_starts, epiweek = {}, None
    for sunday in (dt for dt in FIFTY_YEAR_DATE_RANGE if dt.weekday() == 6):
        jan_4_dates = [
            dt
            for dt in (sunday + timedelta(n) for n in range(7))
            if (dt.month, dt.day) == (1, 4)
        ]
        if jan_4_dates or epiweek:
            epiweek = jan_4_dates[0].year * 100 + 1 if jan_4_dates else epiweek + 1
            week_starts[epiweek] = sunday
    week_ids = [year * 100 + week for year in range(1991, 2040) for week in range(56)]
    assert apply_column_function(spark, weeks.epiweek_start, "INT", week_ids) == [
        week_starts.get(week_id) for week_id in week_ids
    ]
    for offset in (0, 6):
        days = [sunday + timedelta(offset) for sunday in week_starts.values()]
        assert apply_column_function(spark, weeks.epiweek_of, "DATE", days) == list(
            week_starts
        )


def test_epiweek_start_returns_null_for_invalid_ids(spark):
    invalid_week_ids = [None, -202110, 0, 2021, 20211, 202199, 2021001, 2**31 - 1]
    assert set(
        apply_column_function(spark, weeks.epiweek_start, "INT", invalid_week_ids)
    ) == {None}


def test_decode_week_matches_strptime(spark):
    year_weeks = [(year, week) for year in range(1990, 2041) for week in range(54)]
    mondays = [
        datetime.strptime(f"{year} {week} 1", "%Y %W %w").date()
        for year, week in year_weeks
    ]
    assert (
        apply_column_function(
            spark,
            weeks.decode_week,
            "INT",
            [year * 100 + week for year, week in year_weeks],
        )
        == mondays
    )
    assert (
        apply_column_function(
            spark,
            weeks.decode_week,
            "STRING",
            [f"{year}{week}" for year, week in year_weeks],
        )
        == mondays
    )


def test_decode_week_handles_malformed_strings(spark):
    week_codes = [
        "2021",
        "202154",
        "2021007",
        "21",
        "",
        "tbd",
        " 202101",
        "202101\n",
        "2021-1",
        "٢٠٢١٠١",
        None,
    ]
    assert (
        apply_column_function(spark, weeks.decode_week, "STRING", week_codes)
        == [day("2020-12-28")] + [None] * 10
    )


def test_parse_day_requires_iso_date_prefix(spark):
    date_strings = ["2020-02-29", "2020-02-29 23:59:59", "2020-02-29junk", *BAD_DATES]
    assert apply_column_function(spark, weeks.parse_day, "STRING", date_strings) == [
        day("2020-02-29")
    ] * 3 + [None] * len(BAD_DATES)
    assert apply_column_function(
        spark, weeks.parse_day, "TIMESTAMP_NTZ", [datetime(2021, 1, 1, 23, 59)]
    ) == [day("2021-01-01")]


def test_strict_parse_day_raises_on_invalid_date(spark):
    with pytest.raises(SparkRuntimeException, match="Not a day: 2021-02-30"):
        apply_column_function(
            spark,
            lambda col: weeks.parse_day(col, strict=True),
            "STRING",
            ["2021-02-30"],
        )


def test_study_string_filter_matches_date_filter(spark):
    rows = [
        (f"{dt}{suffix}",)
        for dt in FIFTY_YEAR_DATE_RANGE[11_000:12_200]
        for suffix in ("", "T23:59:59", "~")
    ]
    df = create_dataframe(spark, "text STRING", rows).withColumn(
        "day", weeks.parse_day("text")
    )
    assert df.filter(
        STUDY.covers_date_text("text") != STUDY.covers_day("day")
    ).isEmpty()
    assert df.filter(STUDY.covers_day("day")).count() == 1096 * 3


@pytest.mark.parametrize(
    "zone", ["America/Los_Angeles", "America/Asuncion", "Australia/Lord_Howe"]
)
def test_month_starts_are_independent_of_daylight_saving_time(spark, zone):
    month_starts = [dt for dt in FIFTY_YEAR_DATE_RANGE[9_800:12_400] if dt.day == 1]
    date_ranges = [
        (start + timedelta(offset), end)
        for start in month_starts
        for end in month_starts[::7]
        for offset in (0, 1)
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual_rows = (
            create_dataframe(spark, "a DATE, b DATE", date_ranges)
            .select("*", weeks.month_starts("a", "b"))
            .collect()
        )
    assert all(
        (months or []) == [dt for dt in month_starts if start <= dt <= end]
        for start, end, months in actual_rows
    )


def test_study_rejects_end_date_before_start_date():
    with pytest.raises(ValueError):
        Study(day("2021-01-02"), day("2021-01-01"), 202101, 202102)


def test_count_label_truncates_toward_zero(spark):
    assert apply_column_function(
        spark, measures.count_label, "DOUBLE", [1234567.9, -1234.9, 999.0]
    ) == ["1,234,567", "-1,234", "999"]
    assert apply_column_function(
        spark, measures.count_label, "BIGINT", [2**63 - 1]
    ) == [f"{2**63 - 1:,}"]
