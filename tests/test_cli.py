import shutil

from epitally.cli import main
from epitally.plans import jobs, loading_sql, reporting_sql
from epitally.plans.loading import read_stored_ili, read_stored_weekly_weather
from epitally.store.layouts import LOAD_LEDGER
from tests.support import assert_matches_sql


def test_collect_compact_report_and_chart(spark, awkward_dir, store, tmp_path, capsys):
    path_args = ["--data", awkward_dir, "--store", store.folder]
    assert main(["report", *path_args, "--out", str(tmp_path / "report")]) == 1
    assert main(["audit", "--store", store.folder, "--strict"]) == 1
    for run_id in ("monday", "tuesday"):
        assert main(["collect", *path_args, "--run-id", run_id]) == 0
    summaries = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if "cases|" in line
    ]
    assert [int(summary[-2]) > 0 for summary in summaries] == [True, False]
    assert main(["compact", "--store", store.folder]) == 0
    assert main(["audit", "--store", store.folder, "--strict"]) == 0
    assert "weather_weekly" in capsys.readouterr().out

    assert main(["report", *path_args, "--out", str(tmp_path / "report")]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")),
        reporting_sql.COLLECT_AND_REPORT,
        awkward_dir,
    )
    assert (
        main(["chart", *path_args, "--out", str(tmp_path / "charts"), "--regions", "2"])
        == 0
    )
    assert sorted(path.name for path in (tmp_path / "charts").iterdir()) == [
        "covid-2.svg",
        "flu-2.svg",
    ]


def test_backfill_runs_one_stage_per_call_and_matches_full_load(awkward_dir, store):
    for run_id in ("batch", "full"):
        args = [
            "--data",
            awkward_dir,
            "--store",
            store.folder,
            "--run-id",
            run_id,
            "--batch-runs",
            "1",
        ]
        assert main(["backfill", *args]) == 0
    row_counts = dict(
        store.read(LOAD_LEDGER).groupBy("run_id").max("rows_after").collect()
    )
    assert row_counts["batch"] <= 25 < row_counts["full"]
    assert_matches_sql(
        read_stored_weekly_weather(store), loading_sql.WEEKLY_WEATHER, awkward_dir
    )


def test_adopted_store_supports_replay_and_series_export(
    spark, awkward_dir, store, tmp_path, caplog
):
    path_args = ["--data", awkward_dir, "--store", store.folder]
    assert (
        main(["adopt", *path_args])
        == main(["replay", *path_args, "--run-id", "again"])
        == 0
    )
    assert (
        main(
            [
                "series",
                *path_args,
                "--out",
                str(tmp_path / "series"),
                "--codes",
                "aa",
                "zz",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "series"))
        .filter("region_code = 'aa' AND value > 0")
        .count()
        > 0
    )
    assert "No flu series for region 'zz': unknown_region" in caplog.messages


def test_stream_ingests_files_from_landing_directory(awkward_dir, store, tmp_path):
    (tmp_path / "ili_responses").mkdir()
    shutil.copy(f"{awkward_dir}/ili_responses.parquet", tmp_path / "ili_responses")
    assert (
        main(
            [
                "stream",
                "ili-responses",
                "--data",
                awkward_dir,
                "--store",
                store.folder,
                "--landing",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(read_stored_ili(store), loading_sql.LOAD_ILI_FEED, awkward_dir)


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    assert (
        main(
            [
                "run",
                "cases_series",
                "--data",
                awkward_dir,
                "--out",
                str(tmp_path / "series"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "series")),
        reporting_sql.CASES_SERIES,
        awkward_dir,
    )
