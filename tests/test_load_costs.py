"""Tests for the file scan and shuffle costs of a load."""

from epitally.ingest.rollups import WEEKLY_CASES
from epitally.plans import loading
from epitally.study import STUDY
from tests.support import day, create_dataframe, collect_sorted_rows


def test_quarterly_loads_scan_each_report_file_once(spark, awkward_dir, monkeypatch):
    file_counts = {}

    def record_file_counts(store, batch, run_id):
        scan = batch.rows._jdf.queryExecution().sparkPlan().collectLeaves().head()
        file_counts[run_id] = scan.selectedPartitions().totalNumberOfFiles(), len(
            batch.rows.inputFiles()
        )

    monkeypatch.setattr(loading, "load", record_file_counts)
    loading.compact_store(spark, awkward_dir)
    assert len(file_counts) == 9
    assert (
        sum(n_scanned for n_scanned, _ in file_counts.values()) == file_counts["1"][1]
    )


def test_weekly_rollup_partially_aggregates_before_shuffle(spark):
    rollup = WEEKLY_CASES[0]
    totals = [
        (1, day("2021-01-04"), 5, False),
        (1, day("2021-01-11"), 7, False),
        (1, day("2021-01-12"), 9, True),
    ]
    daily_df = create_dataframe(
        spark,
        "region_key BIGINT, report_day DATE, cases BIGINT, is_new BOOLEAN",
        totals,
    )
    stored_df = create_dataframe(
        spark,
        rollup.target.columns,
        [(1, 202101, None, 5, None, False), (1, 202102, None, 7, 2, False)],
    )
    weekly_df = rollup.derive(daily_df, stored_df, STUDY)
    stages = weekly_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "partial_min_by" in stages[-1]
    assert collect_sorted_rows(
        weekly_df, "week_id", "opening_total", "closing_total", "weekly_cases"
    ) == [(202102, 7, 9, 4)]
