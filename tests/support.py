"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from epitally.sources.tables import SCHEMAS

LANDED_AT = datetime(2021, 6, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

day = date.fromisoformat


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[sql_type])
            for (name, sql_type), values in zip(fields, columns)
        }
    )


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        create_arrow_table(schema, list(rows)), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _sort_key(row):
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of tuples are equal, ignoring row order and allowing for floating-point error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
    return actual.num_rows
