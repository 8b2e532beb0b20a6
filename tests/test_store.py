from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, nullif, xxhash64

from epitally import folders, sizes
from epitally.store import Layout, MissingTablesError, layouts
from epitally.store.reach import build_scan_filter
from tests.support import day, create_dataframe, collect_sorted_rows

SCHEMA = "id INT, value STRING"
INSERT_ONLY_LAYOUT = Layout("fixed", SCHEMA, key=("id",))
UPSERT_LAYOUT = Layout("revisable", SCHEMA, key=("id",), revisable=True)


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_insert_if_absent_preserves_existing_rows_and_files(spark, store):
    table = store.table(INSERT_ONLY_LAYOUT)
    table.insert_if_absent(
        create_dataframe(spark, SCHEMA, [(1, None), (2, "b")]), "one"
    )
    mtimes_before = get_parquet_mtimes(table.folder)
    for _ in range(2):
        table.insert_if_absent(
            create_dataframe(spark, SCHEMA, [(1, "revised"), (3, "c")]), "two"
        )
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "b"), (3, "c")]
    assert mtimes_before.items() <= get_parquet_mtimes(table.folder).items()


@pytest.mark.usefixtures("any_batch_size")
def test_insert_if_absent_matches_on_full_composite_key(spark, store):
    table = store.table(
        Layout(
            "dated", "id BIGINT, day DATE, value BIGINT", key=("id", "day"), day="day"
        )
    )
    day_col = date_from_unix_date((col("id") % 100).cast("int"))
    table.append(
        spark.range(5_000).withColumns({"day": day_col, "value": col("id")}), "history"
    )
    incoming_rows = [
        (1, day("1970-01-02"), -1),
        (1, day("1970-01-03"), -2),
        (1, day("2021-01-01"), -3),
    ]
    table.insert_if_absent(
        create_dataframe(spark, table.layout.columns, incoming_rows), "batch"
    )
    assert collect_sorted_rows(table.read().filter("id = 1")) == [
        (1, day("1970-01-02"), 1),
        *incoming_rows[1:],
    ]


def test_scan_filter_prunes_month_partitions_across_parts_and_keeps_corrections(
    spark, store, monkeypatch
):
    monkeypatch.setattr(sizes, "FILE_OPEN_BYTES", 0)
    schema = "id BIGINT, day DATE, value BIGINT"
    days = [day(f"2021-0{month}-15") for month in (1, 2, 3)]
    table = store.table(Layout("dated", schema, key=("id", "day"), day="day"))
    for keys in ([], [1], [2]):
        table.insert_if_absent(
            create_dataframe(
                spark, schema, [(key, dt, 0) for key in keys for dt in days]
            ),
            "history",
        )
    batch_df = create_dataframe(spark, schema, [(1, days[0], 7), (2, days[2], 8)])
    scan_filter = build_scan_filter(batch_df, "id", "day")
    scan = (
        table.read(scan_filter)._jdf.queryExecution().sparkPlan().collectLeaves().head()
    )
    assert "month" in scan.partitionFilters().toString()
    expected_files = [
        path
        for path in get_parquet_mtimes(table.folder)
        if path.parent.name != "month=202102"
    ]
    assert (
        scan.selectedPartitions().totalNumberOfFiles()
        == len(expected_files)
        < len(get_parquet_mtimes(table.folder))
    )
    table.insert_if_absent(batch_df, "late", precedes=lambda stored: lit(True))
    assert collect_sorted_rows(table.read(scan_filter)) == [
        (1, days[0], 7),
        (1, days[2], 0),
        (2, days[0], 0),
        (2, days[2], 8),
    ]
    assert table.read().count() == table.additions().count() == 6


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, store):
    table = store.table(UPSERT_LAYOUT)
    table.upsert(create_dataframe(spark, SCHEMA, [(1, "a"), (2, "b")]), "one")
    version = table.version()
    for _ in range(2):
        table.upsert(create_dataframe(spark, SCHEMA, [(2, None), (3, "c")]), "two")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert collect_sorted_rows(table.compare_with(version)) == [
        (1, "a", "a", "kept"),
        (2, None, "b", "replaced"),
        (3, "c", None, "inserted"),
    ]


def test_insert_only_table_rejects_upsert(spark, store):
    with pytest.raises(ValueError, match="never revised"):
        store.table(INSERT_ONLY_LAYOUT).upsert(
            create_dataframe(spark, SCHEMA, []), "one"
        )


def test_append_rejects_path_traversal_in_label(spark, store):
    with pytest.raises(ValueError, match="letters"):
        store.table(INSERT_ONLY_LAYOUT).append(
            create_dataframe(spark, SCHEMA, []), "../elsewhere"
        )


def test_uncommitted_write_is_not_visible(spark, store):
    table = store.table(UPSERT_LAYOUT)
    table.upsert(create_dataframe(spark, SCHEMA, [(1, "a")]), "one")
    # Simulate a writer that crashes before committing, leaving data files but no _SUCCESS marker.
    uncommitted_writer = create_dataframe(
        spark, f"{SCHEMA}, version INT", [(1, "lost", 2), (9, "lost", 2)]
    ).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table.folder}/000002-rows-two")
    assert (table.version(), collect_sorted_rows(table.read())) == (1, [(1, "a")])
    table.upsert(create_dataframe(spark, SCHEMA, [(1, "b")]), "two")
    assert (table.version(), collect_sorted_rows(table.read())) == (3, [(1, "b")])


def test_compaction_preserves_rows_and_supersedes_older_parts(spark, store):
    table = store.table(UPSERT_LAYOUT)
    for rows in ([(1, "a"), (2, "b")], [(2, "c")]):
        table.upsert(create_dataframe(spark, SCHEMA, rows), "load")
    table.compact()
    assert all("snapshot" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.additions(after=1)) == [(2, "c", 2)]
    table.upsert(create_dataframe(spark, SCHEMA, [(1, "d")]), "load")
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "c")]


def test_key_mismatch_raises_on_read_and_write(spark, store):
    weekly_table = store.table(layouts.CASES_WEEKLY)
    for week_code in ("202101", "tbd"):
        weekly_table.upsert(
            create_dataframe(spark, weekly_table.layout.columns, [(1, week_code, 5)]),
            "entered",
        )
    mismatched_table = store.table(
        Layout(
            weekly_table.layout.name,
            "region_key BIGINT, week_id INT",
            key=("region_key", "week_id"),
        )
    )
    for operation in (mismatched_table.read, mismatched_table.compact):
        with pytest.raises(ValueError, match="week_id"):
            operation()
    with pytest.raises(ValueError, match="week_code"):
        weekly_table.upsert(
            create_dataframe(spark, mismatched_table.layout.columns, [(1, 202101)]),
            "derived",
        )
    assert weekly_table.read().count() == 2


def test_small_upsert_is_merged_without_full_table_aggregation(spark, store):
    table = store.table(UPSERT_LAYOUT)
    base_df = spark.range(20_000).select(
        nullif("id", lit(0)).alias("id"), F.hex(xxhash64("id")).alias("value")
    )
    table.upsert(base_df, "large")
    changes = [(None, "a", None), (1, "b", False), (2, "c", True)]
    table.upsert(create_dataframe(spark, f"{SCHEMA}, hidden BOOLEAN", changes), "few")
    assert table.read()._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
    for _ in range(2):
        assert collect_sorted_rows(table.read().filter("coalesce(id, 0) < 3")) == [
            (None, "a"),
            (1, "b"),
        ]
        table.compact()


def test_strict_audit_reports_all_missing_tables(store):
    store.ensure_tables(layouts.REQUIRED_LAYOUTS[:4])
    with pytest.raises(MissingTablesError, match="cases_weekly, ili_weekly"):
        store.audit(strict=True)


def test_ensure_tables_is_idempotent_and_preserves_existing_rows(spark, store):
    store.table(INSERT_ONLY_LAYOUT).append(
        create_dataframe(spark, SCHEMA, [(1, "a")]), "one"
    )
    assert collect_sorted_rows(store.audit([INSERT_ONLY_LAYOUT, UPSERT_LAYOUT])) == [
        ("fixed", True, 1),
        ("revisable", False, 0),
    ]
    store.ensure_tables([INSERT_ONLY_LAYOUT, UPSERT_LAYOUT])
    mtimes_before = get_parquet_mtimes(store.folder)
    store.ensure_tables([INSERT_ONLY_LAYOUT, UPSERT_LAYOUT])
    assert get_parquet_mtimes(store.folder) == mtimes_before
    assert collect_sorted_rows(store.audit([INSERT_ONLY_LAYOUT, UPSERT_LAYOUT])) == [
        ("fixed", True, 1),
        ("revisable", True, 0),
    ]
    assert spark.read.parquet(store.table(UPSERT_LAYOUT).parts()[0].path).dtypes[
        :2
    ] == [("id", "int"), ("value", "string")]


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        folders.get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(mock_cluster_session({}))
