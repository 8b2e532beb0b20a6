"""Write web pages to deterministic WARC archives and read them back.

Pages are range-partitioned and sorted by URL and id. The bounds come from a hash-based sample, because Spark's
range partitioner samples differently on each run. Each task streams a range to temporary files and renames them
on completion. Final names include a content digest, which makes retried and speculative tasks idempotent.
The manifest is committed last and is the only source of truth for readers.
"""

import gzip
import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    first,
    length,
    lit,
    lpad,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.folders import exists, full_uri, passing_folder, publish
from epitally.llm.frames import bounded_sample, freeing_shuffles, materialize
from epitally.llm.warc_records import gzip_member, parse_records, serialize_record
from epitally.llm.words import CHUNK_BYTES, iter_chunk_slices
from epitally.operators.skew import join_skewed

# Limits on the number and length of keys collected to compute range bounds. Larger inputs get larger ranges.
_MAX_RANGES = 20_000
_KEYS_PER_RANGE = 32
_BOUND_BYTES = 512

_MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
    min_revisit_bytes: int = 0,
    shard_bytes: int = 16 << 20,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits of it. Each shard holds about ``shard_bytes`` of payload. Its files roll
    over before exceeding ``file_bytes`` compressed, unless a single record is larger. ``folder`` must be on
    a file system that all executors can access through PyArrow. An archive with a manifest is immutable;
    call this function again to complete an unfinished one.

    A null ``html`` is written as an empty payload, and a null or empty ``url`` reads back as null. A page with
    a null id is written without one and ranks last among equal payloads. Exact duplicates produce one record.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a finished archive")
    keyed_pages = _with_sort_key(pages)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_shards, uri=full_uri(spark, folder), date=date, file_bytes=file_bytes
    )
    with passing_folder(spark, "warc") as temp_dir:
        keys = materialize(
            keyed_pages.withColumn("size", length("payload"))
            .drop("payload")
            .distinct(),
            "keys",
            temp_dir,
        )
        # Union the revisit metadata into the same shuffle as the pages to avoid joining the payloads.
        records = (
            keyed_pages.drop("fingerprint")
            .unionByName(
                _find_revisits(keys.where(col("size") >= min_revisit_bytes), temp_dir),
                allowMissingColumns=True,
            )
            .withColumn(
                "shard",
                _range_partition_id(col("sort_key"), _range_bounds(keys, shard_bytes)),
            )
            .repartition("shard")
            .groupBy("shard", "sort_key")
            .agg(
                *[
                    first(name, ignorenulls=True).alias(name)
                    for name in ("page_id", "url", "payload", "original")
                ]
            )
            .sortWithinPartitions("shard", "sort_key")
        )
        with freeing_shuffles(spark):
            publish(
                records.mapInArrow(write_partition, from_arrow_schema(_MANIFEST)),
                f"{folder}/manifest",
            )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file``, ``shard``, ``n_records``, ``n_bytes`` and ``sha256`` of each file in a finished archive."""
    return spark.read.schema(from_arrow_schema(_MANIFEST)).parquet(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files in an archive's manifest, raising on a file or record digest mismatch.

    Responses include their ``payload``. Revisits do not; their ``refers_to`` is the response's ``record_id``.
    """
    read_partition = partial(_read_files, uri=full_uri(spark, folder))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_manifest(spark, folder)
        .repartition(n_partitions, "file")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS))
    )


def resolve_revisits(records: DataFrame, **response_columns: Column) -> DataFrame:
    """Evaluate ``response_columns`` on each response, join the results to its revisits and drop the payloads.

    For example, ``html=F.col("payload").cast("string")`` restores every page.
    """
    is_response = col("record_type") == "response"
    derived_columns = {
        name: when(is_response, column) for name, column in response_columns.items()
    }
    response_id = when(is_response, col("record_id")).otherwise(col("refers_to"))
    records = materialize(
        records.withColumns(derived_columns | {"response_id": response_id}).drop(
            "payload"
        ),
        "records",
    )
    responses = records.where(is_response).select("response_id", *derived_columns)
    return join_skewed(
        records.drop(*derived_columns), responses, ["response_id"], ["record_id"]
    ).drop("response_id")


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a binary ``sort_key`` that orders pages by URL, id and content hash. Only exact duplicates share a key."""
    url, payload = (
        coalesce(col(name).cast("binary"), lit(b"")) for name in ("url", "html")
    )
    page_id = col("page_id").cast("bigint")
    fingerprint = unhex(sha2(payload, 256))
    unsigned_id = unhex(lpad(F.hex(page_id.bitwiseXOR(lit(-(2**63)))), 16, "0"))
    columns = {
        "page_id": page_id,
        "url": url,
        "payload": payload,
        "fingerprint": fingerprint,
    }
    sort_key = concat("url", lit(b"\0"), coalesce(unsigned_id, lit(b"")), "fingerprint")
    return pages.select(
        *[column.alias(name) for name, column in columns.items()]
    ).withColumn("sort_key", sort_key)


def _find_revisits(keys: DataFrame, folder: str) -> DataFrame:
    """Return the ``sort_key`` of each page with a duplicate payload, and the ``original`` it duplicates."""
    priority = struct(
        col("page_id").isNull().alias("lacks_id"), "page_id", "sort_key", "url"
    )
    originals = keys.groupBy("fingerprint").agg(
        F.min(priority).alias("original"), count("*").alias("n")
    )
    duplicate_groups = materialize(originals.where("n > 1"), "originals", folder)
    duplicates = join_skewed(
        keys, duplicate_groups, ["fingerprint"], ["sort_key"], "inner"
    )
    return duplicates.where(col("sort_key") != col("original.sort_key")).select(
        "sort_key", "original"
    )


def _range_bounds(keys: DataFrame, shard_bytes: int) -> list[bytes]:
    n_ranges = min(
        math.ceil((keys.select(F.sum("size")).first()[0] or 1) / shard_bytes),
        _MAX_RANGES,
    )
    sample = bounded_sample(keys, n_ranges * _KEYS_PER_RANGE, "sort_key")
    sampled_keys = sorted(
        bytes(row[0])
        for row in sample.select(substring("sort_key", 1, _BOUND_BYTES)).collect()
    )
    return [sampled_keys[len(sampled_keys) * i // n_ranges] for i in range(1, n_ranges)]


def _range_partition_id(sort_key: Column, bounds: list[bytes]) -> Column:
    def find_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    return arrow_udf(find_partition_ids, "int")(sort_key)


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        members = (gzip_member(serialize_record(page, date)) for page in shard_pages)
        for file_number, file_members in groupby(
            _assign_file_numbers(members, file_bytes), itemgetter(0)
        ):
            entry = _write_file(
                map(itemgetter(1), file_members), uri, f"{shard:05d}-{file_number:05d}"
            )
            yield pa.RecordBatch.from_pylist([entry | {"shard": shard}], _MANIFEST)


def _assign_file_numbers(
    members: Iterable[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(file_number, member)`` pairs, rolling over when a non-empty file would exceed ``file_bytes``."""
    file_number = current_bytes = 0
    for member in members:
        if current_bytes and current_bytes + len(member) > file_bytes:
            file_number, current_bytes = file_number + 1, 0
        current_bytes += len(member)
        yield file_number, member


def _write_file(members: Iterable[bytes], uri: str, stem: str) -> dict:
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    temp_path = f"{root}/_{stem}-{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            digest.update(member)
            n_records += 1
        n_bytes = stream.tell()
    file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    file_system.move(temp_path, f"{root}/{file_name}")
    return {
        "file": file_name,
        "n_records": n_records,
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
    }


def _read_files(
    manifest: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for record in (
        record
        for batch in manifest
        for entry in batch.to_pylist()
        for record in _read_file(entry, uri)
    ):
        records.append(record)
        n_bytes += len(record["payload"] or record["record_id"])
        if n_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORDS)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS)


def _read_file(entry: dict, uri: str) -> Iterator[dict]:
    file_system, root = FileSystem.from_uri(uri)
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as stream:
        reader = _HashingReader(stream)
        yield from (
            record | {"file": entry["file"]}
            for record in parse_records(gzip.GzipFile(fileobj=reader, mode="rb"))
        )
    if reader.digest.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match the manifest")


class _HashingReader:
    """A stream wrapper that computes the SHA-256 of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.digest.update(data)
        return data
