import re
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from epitally.analytics import charts, report
from epitally.plans import reporting, reporting_sql
from epitally.store import MissingTablesError
from epitally.store.layouts import CASES_WEEKLY, ILI_WEEKLY
from tests.awkward import REGIONS, SEASONS
from tests.support import day, create_dataframe, collect_sorted_rows, run_sql, settings

CASE_WEEKS = [
    (1, 202152, 1_000),
    (1, 202200, 234_567),
    (1, 202215, 7),
    (1, 202216, 0),
    (1, 202217, -3),
    (1, 202254, 9),
]


def build_sample_report(spark):
    cases_df = create_dataframe(
        spark, "region_key BIGINT, week_id INT, weekly_cases BIGINT", CASE_WEEKS
    )
    ili_df = create_dataframe(spark, ILI_WEEKLY.columns, [])
    return report.seasonal_report(
        cases_df, ili_df, create_dataframe(spark, "seasons", SEASONS)
    )


def test_both_parts_of_year_boundary_week_appear_in_all_matching_seasons(spark):
    monday = day("2021-12-27")
    assert collect_sorted_rows(
        build_sample_report(spark),
        "week_id",
        "week_start",
        "value_label",
        "season_start",
    ) == [
        (202152, monday, "1,000", day("2021-12-01")),
        (202152, monday, "1,000", day("2021-12-20")),
        (202200, monday, "234,567", day("2021-12-01")),
        (202200, monday, "234,567", day("2021-12-20")),
        (202215, day("2022-04-11"), "7", None),
    ]


def test_publish_report_error_lists_all_missing_tables(spark, store, tmp_path):
    with pytest.raises(MissingTablesError, match="cases_weekly, ili_weekly"):
        report.publish_report(
            store, create_dataframe(spark, "seasons", SEASONS), str(tmp_path / "report")
        )


def test_report_is_globally_sorted_across_files(spark, store, tmp_path):
    store.ensure_tables()
    weekly_rows = [
        (region, 202130 - offset, 5) for offset in range(20) for region in (3, 1, 2)
    ]
    store.table(CASES_WEEKLY).upsert(
        create_dataframe(
            spark, CASES_WEEKLY.columns.replace("STRING", "INT"), weekly_rows
        ),
        "load",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report.publish_report(
            store,
            create_dataframe(spark, "seasons", []),
            str(tmp_path / "report"),
            region_keys=[1, 3],
        )
    files = sorted(Path(tmp_path, "report").glob("*.parquet"))
    actual = [
        (row["region_key"], row["week_id"], row["value"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) > 1 and actual == sorted(
        row for row in weekly_rows if row[0] != 2
    )


def test_chart_is_valid_svg_with_one_point_per_week_within_plot_area(spark):
    regions_df = create_dataframe(
        spark,
        "health_regions",
        [(1, "aa", 'Fish & "Chips" <100%>', "state", None, 1, None, None)],
    )
    [chart] = charts.render_seasonal_charts(
        build_sample_report(spark),
        regions_df,
        create_dataframe(spark, "seasons", SEASONS),
    ).collect()
    svg_root = ElementTree.fromstring(chart.svg)
    labels = [element.text for element in svg_root.findall("{*}text")]
    markers = svg_root.findall("{*}circle")
    assert {
        'Fish & "Chips" <100%>: weekly new COVID-19 cases',
        "400,000",
        "Mar 2020",
        "Mar 2023",
    } <= set(labels)
    assert [band.get("class") for band in svg_root.findall("{*}rect")] == [
        "summer",
        "Summer",
        "winter",
        "winter",
    ]
    assert [marker.findtext("{*}title") for marker in markers] == [
        "Week of 2021-12-27: 235,567",
        "Week of 2022-04-11: 7",
    ]
    for marker in markers:
        assert charts.LEFT <= float(marker.get("cx")) <= charts.RIGHT
        assert charts.TOP <= float(marker.get("cy")) <= charts.BOTTOM


def test_chart_tooltips_match_report_values(spark, awkward_dir):
    expected = Counter()
    report_pdf = run_sql(reporting_sql.SEASONAL_REPORT, awkward_dir).to_pandas()
    for row in report_pdf.drop_duplicates(
        ["disease", "region_key", "week_id"]
    ).itertuples():
        expected[row.disease, row.region_key, f"Week of {row.week_start}"] += row.value
    actual = {}
    for chart in reporting.seasonal_charts(spark, awkward_dir).collect():
        for tooltip in ElementTree.fromstring(chart.svg).findall("{*}circle/{*}title"):
            week_label, value_label = tooltip.text.split(": ")
            actual[chart.disease, chart.region_key, week_label] = int(
                value_label.replace(",", "")
            )
    assert actual == expected


def test_region_filter_is_pushed_down_and_empty_series_are_reported(
    spark, store, caplog, capsys
):
    store.ensure_tables()
    weekly_rows = [
        (1, "202101", 5),
        (1, "202102", 0),
        (2, "202101", -1),
        (3, "202101", 9),
    ]
    store.table(CASES_WEEKLY).upsert(
        create_dataframe(spark, CASES_WEEKLY.columns, weekly_rows), "a"
    )
    series_df = report.read_region_series(
        store,
        create_dataframe(spark, "health_regions", REGIONS),
        ["aa", "nat", "AA ", "aa"],
    )
    assert collect_sorted_rows(
        series_df, "region_code", "disease", "value", "notice"
    ) == [
        ("AA ", "covid", None, "unknown_region"),
        ("AA ", "flu", None, "unknown_region"),
        ("aa", "covid", 5, None),
        ("aa", "flu", None, "no_data"),
        ("nat", "covid", None, "nothing_positive"),
        ("nat", "flu", None, "no_data"),
    ]
    assert (
        len(caplog.messages) == 5
        and "No covid series for region 'nat': nothing_positive" in caplog.messages
    )
    series_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*In\(region_key, \[1,2\]\)", capsys.readouterr().out
    )
