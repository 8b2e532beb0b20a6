"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from epitally.llm import warc
from epitally.llm.warc_records import parse_records, serialize_record, sha1_label
from tests.llm.corpus import VERY_LONG_TEXT, prose
from tests.support import create_dataframe, collect_sorted_rows, settings

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SMALL_SIZE_LIMITS = {"shard_bytes": 20_000, "file_bytes": 6_000}


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(10)
    bodies = ["<p>Not found</p>" if i % 3 == 0 else prose(rng, 100) for i in range(200)]
    return create_dataframe(
        spark,
        PAGES_SCHEMA,
        [
            (i - 50, f"https://example.org/{i % 9}", body)
            for i, body in enumerate(bodies)
        ],
    )


def read_resolved_records(spark, archive_dir):
    records = warc.read_warc(spark, str(archive_dir))
    return warc.resolve_revisits(
        records, html=col("payload").cast("string"), original=col("page_id")
    )


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_through_sorted_size_limited_files(spark, pages, tmp_path):
    manifest = warc.write_warc(pages, str(tmp_path), **SMALL_SIZE_LIMITS).collect()
    assert collect_sorted_rows(
        read_resolved_records(spark, tmp_path), *pages.columns
    ) == collect_sorted_rows(pages)
    files = read_warc_files(tmp_path)
    assert {entry.file: entry.n_bytes for entry in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert (
        max(map(len, files.values())) <= 6_000
        and len(files) > len({entry.shard for entry in manifest}) > 1
    )
    records = list(parse_records(io.BytesIO(gzip.decompress(b"".join(files.values())))))
    assert [
        (record["url"], record["page_id"]) for record in records
    ] == collect_sorted_rows(pages, "url", "page_id")
    assert sum(record["record_type"] == "revisit" for record in records) == 66


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, pages, tmp_path
):
    warc.write_warc(pages, str(tmp_path / "one"), **SMALL_SIZE_LIMITS)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        warc.write_warc(
            pages.orderBy("html").repartition(5),
            str(tmp_path / "other 100%"),
            **SMALL_SIZE_LIMITS,
        )
    assert read_warc_files(tmp_path / "one") == read_warc_files(tmp_path / "other 100%")


def test_write_recovers_partial_archive_but_does_not_overwrite_complete_archive(
    spark, pages, tmp_path, monkeypatch
):
    def fail_before_manifest_write(df, path):
        df.collect()
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warc, "publish", fail_before_manifest_write)
        warc.write_warc(pages.limit(20), str(tmp_path))
    warc.write_warc(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_warc(pages.limit(1), str(tmp_path))
    assert collect_sorted_rows(
        read_resolved_records(spark, tmp_path), *pages.columns
    ) == collect_sorted_rows(pages)


def test_read_fails_when_file_does_not_match_manifest(spark, pages, tmp_path):
    [entry] = warc.write_warc(pages, str(tmp_path)).collect()
    (tmp_path / entry.file).write_bytes(gzip.compress(b""))
    with pytest.raises(PythonException, match="manifest"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_parser_rejects_corrupt_records():
    page = {
        "page_id": 1,
        "url": b"https://example.org",
        "payload": b"hello",
        "original": None,
        "sort_key": b"k",
    }
    record = serialize_record(page, "2020-01-01T00:00:00Z")
    assert sha1_label(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for corrupt_record in (
        record.replace(b"hello", b"jello"),
        record[:-6],
        b"junk" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_record)))


def test_archives_edge_case_pages(spark, tmp_path):
    header_like_html = "é\r\n\r\nWARC/1.1\r\n"
    rows = [
        (None, "u", header_like_html),
        (5, "a b\r\nX: é", header_like_html),
        (1, None, None),
        (2, "", ""),
        *[(3, "u", VERY_LONG_TEXT)] * 2,
    ]
    edge_case_pages = create_dataframe(spark, PAGES_SCHEMA, rows).withColumns(
        {"payload": lit(1), "shard": lit("old")}
    )
    warc.write_warc(edge_case_pages, str(tmp_path), min_revisit_bytes=1)
    assert collect_sorted_rows(
        read_resolved_records(spark, tmp_path),
        "page_id",
        "url",
        "html",
        "record_type",
        "original",
    ) == [
        (None, "u", header_like_html, "revisit", 5),
        (1, None, "", "response", 1),
        (2, None, "", "response", 2),
        (3, "u", VERY_LONG_TEXT, "response", 3),
        (5, "a%20b%0D%0AX:%20%C3%A9", header_like_html, "response", 5),
    ]
