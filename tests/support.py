"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallyard.plans import sql

NOW = datetime(2025, 7, 1, tzinfo=UTC)

# Disable automatic broadcast joins and partition coalescing to mimic plans for large inputs.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(text):
    return date.fromisoformat(text)


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def physical_plan(df):
    """Return the physical plan as text. After `collect`, this includes the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with each extract registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_reference_query(connection, name):
    return connection.sql(sql.statement(name)).to_arrow_table()


def _strip_timezones(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    ]
    return table.cast(pa.schema(list(zip(table.column_names, types))))


def _sorted_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- differs from --\n{expected.schema}"
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    if not actual.equals(expected):
        for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                map(_close, row.values(), expected_row.values())
            ), f"{row}\n!=\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
