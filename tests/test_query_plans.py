"""Test the physical plan properties that determine whether a job scales to large inputs."""

import re
from pathlib import Path

import pytest

from epitally import sizes
from epitally.plans import jobs
from tests.support import settings

# Maximum shuffle count for each lazy job (one that only builds a plan), assuming lookup tables are broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "daily_new_cases": 2,
    "rolling_week_average": 2,
    "weekly_growth": 2,
    "period_totals": 2,
    "spread_gap_growth": 2,
    "epidemic_waves": 2,
    "reporting_cadence": 2,
    "downward_corrections": 2,
    "ignored_revisions": 2,
    "totals_known_as_of": 2,
    "approx_landing_delay": 2,
    "reproduction_number": 2,
    "top_incidence_regions": 3,
    "parent_child_reconciliation": 3,
    "ili_outbreak_alerts": 2,
    "smoothed_ili_level": 2,
    "ili_seasonal_baseline": 2,
    "cold_spells": 2,
    "season_temperatures": 2,
    "season_summary": 5,
    "month_spine": 1,
    "read_cases_feed": 1,
    "read_ili_feed": 1,
    "cases_series": 0,
}


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            jobs()[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_is_distributed_jvm_only_and_within_shuffle_limit(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|Pandas", plan
    )


def test_reports_use_predicate_pushdown_and_partial_aggregation(plan_of):
    first_stage = plan_of("daily_new_cases").split("Exchange")[-1]
    assert re.search(r"HashAggregate.*partial_min_by", first_stage)
    assert "GreaterThanOrEqual(report_date,2020-03-01)" in first_stage
    assert "landed_at" not in first_stage
    assert first_stage.count("RLIKE") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*10, Partial", plan_of("top_incidence_regions"))


def test_response_json_is_parsed_in_single_plan_node(plan_of):
    assert (
        sum("from_json" in line for line in plan_of("read_cases_feed").splitlines())
        == 1
    )


@pytest.mark.parametrize("name", ["case_trend_change_points", "reproduction_number"])
def test_partition_count_scales_with_input_size(
    plan_of, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sizes, "TASK_SOURCE_BYTES", 1)
    n_partitions = Path(awkward_dir, "case_reports.parquet").stat().st_size
    *_, region_stage, day_stage = plan_of(name).split("Exchange")
    assert all(
        f", {n_partitions}), REPARTITION_BY_NUM" in stage
        for stage in (region_stage, day_stage)
    )
    assert "Aggregate" not in day_stage
