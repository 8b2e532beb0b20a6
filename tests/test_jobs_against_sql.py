"""Check that every job with a SQL equivalent matches its reference query."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from epitally.plans import jobs
from tests.support import assert_matches_sql


def get_reference_sql(job):
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [name for name, job in jobs().items() if get_reference_sql(job)]
# These jobs use a different code path when their lookup tables are too large to broadcast.
SALTING_JOBS = [
    "quarantine_records",
    "next_batch",
    "ili_revision_history",
    "region_hierarchy_rollup",
    "nearby_weekly_temperature",
    "hotspot_clusters",
    "replay_quarantine",
    "stream_cases_with_weather",
]
TEST_CASES = [
    (name, scenario)
    for scenario in ("awkward", "sample", "empty")
    for name in JOBS_WITH_SQL
]
TEST_CASES += [(name, "no_broadcast") for name in SALTING_JOBS]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Yield a future per selected test case. Cases run concurrently because one small job leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    args_by_scenario = {
        "awkward": (spark, awkward_dir),
        "empty": (spark, empty_dir),
        "no_broadcast": (no_broadcast_session, awkward_dir),
    }
    with suppress(pytest.skip.Exception):
        args_by_scenario["sample"] = (spark, request.getfixturevalue("sample_dir"))

    def run_comparison(name, scenario):
        job, (session, data_dir) = jobs()[name], args_by_scenario[scenario]
        return assert_matches_sql(
            job(session, data_dir), get_reference_sql(job), data_dir
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_comparison, *case)
        for case in selected_cases
        if case[1] in args_by_scenario
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", TEST_CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    if case not in comparisons:
        pytest.skip("Set TEST_DATA_DIR to the folder of sample tables")
    rows_compared = comparisons[case].result()
    assert rows_compared > 0 or "empty" in case
