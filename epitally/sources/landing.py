"""Readers and writers for landing folders, which hold raw files from upstream producers and fetchers."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, timestamp_millis
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from epitally.folders import exists, full_uri, list_names, make_folder, materialize
from epitally.operators.keyed import conform_columns
from epitally.sizes import source_bytes, task_count
from epitally.sources.tables import SCHEMAS

# Whitespace and line breaks inside a value affect date validation, so both must survive a CSV round trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Cap folder name length to fit any file system, and use Spark's default partition name for empty values.
_LONGEST_NAME = 200
_UNNAMED = "__HIVE_DEFAULT_PARTITION__"
# Target bytes of response bodies per task, and maximum files per output Arrow batch.
_TASK_BYTES, _BATCH_FILES = 64 << 20, 32


def write_csv(rows: DataFrame, folder: str) -> None:
    """Append ``rows`` to a landing folder as CSV files with a header, preserving values exactly."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    rows.write.mode("append").options(
        **_CSV_OPTIONS, timestampNTZFormat=timestamp_format
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files from a landing folder using the declared schema of the input table ``table``.

    ``columns`` lists the source columns in order; by default they are inferred from one file's header. Missing
    columns are read as null and unknown ones are ignored. A mismatched header fails the read instead of
    shifting values into the wrong columns.
    """
    if columns is None:
        columns = spark.read.options(**_CSV_OPTIONS).csv(folder).columns
    declared_fields = {
        field.name: field for field in StructType.fromDDL(SCHEMAS[table])
    }
    schema = StructType(
        [declared_fields.get(name, StructField(name, StringType())) for name in columns]
    )
    # Use a null marker that never appears in the data, or quoted empty strings would also be read as null.
    rows = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema="false", nullValue="\0")
        .csv(folder)
    )
    return conform_columns(rows, SCHEMAS[table])


def save_response_files(responses_df: DataFrame, folder: str) -> None:
    """Save the bodies of ``case_responses`` or ``ili_responses`` as raw files for ``read_response_files``.

    Null and empty bodies are skipped. Files are written atomically via rename, and existing files are skipped.
    A region list that is too long for a folder name is truncated and suffixed with a hash.
    """
    series_col = responses_df.columns[1]
    uri = full_uri(responses_df.sparkSession, folder)

    def write_partition(responses: Iterator[Row]) -> None:
        file_system, root = FileSystem.from_uri(uri)
        for response_id, series_value, body in responses:
            encoded_value = quote(str(series_value), safe=",") or _UNNAMED
            if len(encoded_value) > _LONGEST_NAME:
                encoded_value = f"{encoded_value[:_LONGEST_NAME]}~{hashlib.sha256(encoded_value.encode()).hexdigest()[:16]}"
            series_dir = f"{root}/{series_col}={encoded_value}"
            if file_system.get_file_info(f"{series_dir}/{response_id}.json").is_file:
                continue
            file_system.create_dir(series_dir)
            temp_path = f"{series_dir}/_{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body)
            file_system.move(temp_path, f"{series_dir}/{response_id}.json")

    make_folder(responses_df.sparkSession, folder)
    bodies_df = responses_df.filter(col("body") != "").select(
        "response_id", series_col, col("body").cast("binary")
    )
    bodies_df.foreachPartition(write_partition)


def read_response_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read saved response bodies as ``case_responses`` or ``ili_responses``.

    Files are named ``region_key=<key>/<response id>.json`` or ``requested=<codes>/<response id>.json``.
    Each response gets HTTP status 200, and the file's modification time as ``fetched_at``.

    Files are listed and read on the executors, so the driver never holds the listing. File systems that
    PyArrow cannot open fall back to Spark's reader, which keeps the full file listing on the driver.
    """
    series_field = StructType.fromDDL(SCHEMAS[table])[1]
    uri = full_uri(spark, folder)
    if _arrow_reaches(uri):
        files_df = _read_listed_files(
            _list_response_files(spark, uri, series_field.name), uri
        ).withColumnRenamed("series", series_field.name)
    elif exists(spark, folder) and not list_names(spark, folder):
        return spark.createDataFrame([], SCHEMAS[table])
    else:
        files_df = _read_whole_text_files(spark, folder, series_field)
    responses_df = files_df.withColumns(
        {"response_id": substring_index("file_name", ".", 1), "http_status": lit(200)}
    )
    return conform_columns(responses_df, SCHEMAS[table])


def _arrow_reaches(uri: str) -> bool:
    try:
        file_system, root = FileSystem.from_uri(uri)
        return file_system.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_response_files(spark: SparkSession, uri: str, series: str) -> DataFrame:
    """Materialize a listing with one row per response file, so that later steps and retries see the same files."""

    def list_series_dirs(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        entries = file_system.get_file_info(FileSelector(root))
        series_dirs = [
            entry.path
            for entry in entries
            if not entry.is_file and entry.base_name.startswith(f"{series}=")
        ]
        # An unpartitioned folder may hold response files at its root. Their series is null.
        yield pa.record_batch({"place": series_dirs or [root]})

    def is_response_file(file: FileInfo) -> bool:
        return (
            file.is_file
            and file.size > 0
            and file.extension == "json"
            and file.base_name[0] not in "._"
        )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(uri)
        for series_dir in (
            path for batch in batches for path in batch["place"].to_pylist()
        ):
            partition_col, _, encoded_value = series_dir.rpartition("/")[2].partition(
                "="
            )
            series_value = (
                unquote(encoded_value)
                if partition_col == series and encoded_value != _UNNAMED
                else None
            )
            if files := list(
                filter(
                    is_response_file,
                    file_system.get_file_info(FileSelector(series_dir)),
                )
            ):
                yield pa.record_batch(
                    {
                        "series": pa.array([series_value] * len(files), pa.string()),
                        "path": [file.path for file in files],
                        "n_bytes": [file.size for file in files],
                        "written_ms": [file.mtime_ns // 10**6 for file in files],
                    }
                )

    dirs_df = spark.range(1, numPartitions=1).mapInArrow(
        list_series_dirs, "place STRING"
    )
    repartitioned_df = dirs_df.repartition(
        spark.sparkContext.defaultParallelism, "place"
    )
    listing_df = repartitioned_df.mapInArrow(
        list_files, "series STRING, path STRING, n_bytes BIGINT, written_ms BIGINT"
    )
    return materialize(listing_df, "listing")


def _read_listed_files(listing_df: DataFrame, uri: str) -> DataFrame:
    """Read each listed file into ``body``, repartitioning by path because series sizes may be skewed."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(uri)

        def read_body(path: str) -> bytes:
            with file_system.open_input_file(path) as file:
                return file.read()

        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_FILES):
                chunk = batch.slice(start, _BATCH_FILES)
                yield chunk.append_column(
                    "body",
                    pa.array(map(read_body, chunk["path"].to_pylist()), pa.binary()),
                )

    n_tasks = task_count(
        listing_df.sparkSession,
        listing_df.select(F.sum("n_bytes")).first()[0] or 0,
        _TASK_BYTES,
    )
    schema = StructType([*listing_df.schema, StructField("body", BinaryType())])
    files_df = listing_df.repartition(n_tasks, "path").mapInArrow(read_batches, schema)
    return files_df.withColumns(
        {
            "file_name": substring_index("path", "/", -1),
            "fetched_at": timestamp_millis("written_ms"),
        }
    )


def _read_whole_text_files(
    spark: SparkSession, folder: str, series: StructField
) -> DataFrame:
    schema = StructType([StructField("body", StringType()), series])
    files_df = spark.read.schema(schema).text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    with_metadata_df = files_df.select(
        "*",
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return with_metadata_df.coalesce(
        task_count(spark, source_bytes(files_df), _TASK_BYTES)
    )


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files from a landing folder using the schema of the input table ``table``."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)
