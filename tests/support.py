"""Helpers for building small test tables and comparing results."""

import datetime
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtally import plain_sql
from claimtally.sources.schema import ENCOUNTER_COLUMNS, LEDGER_COLUMNS


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    "patients": _string_fields(
        "id",
        "birthdate",
        "deathdate",
        "drivers",
        "passport",
        "gender",
        "county",
        "income",
    ),
    "payers": _string_fields("id", "name", "ownership"),
    "encounters": _string_fields(*ENCOUNTER_COLUMNS),
    "conditions": _string_fields(
        "start", "stop", "patient", "encounter", "code", "description"
    ),
    "claims_transactions": _string_fields(*LEDGER_COLUMNS),
    "payer_transitions": _string_fields("patient", "start_date", "end_date", "payer"),
    "encounter_changes": [
        ("change_id", pa.int64()),
        ("changed_at", pa.timestamp("us", "UTC")),
        *_string_fields("change_type", *ENCOUNTER_COLUMNS),
    ],
    "export_files": [
        ("file_id", pa.int64()),
        ("export_id", pa.int64()),
        *_string_fields("file_name", "body"),
    ],
}

# Forces small data through the large-data execution paths: no broadcast joins, and multiple partitions per window.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def sample_dir(scale: str) -> str:
    """Return a sample data directory under ``TEST_DATA_DIR``, or skip the calling test if the variable is unset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_raw_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of :func:`make_raw_table` as a DataFrame."""
    return spark.createDataFrame(make_raw_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and literal rows."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every raw table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Sequence[tuple]
) -> list:
    """Evaluate a column expression on each row and return the values."""
    return [
        value for (value,) in rows_of(make_df(spark, schema, rows).select(expression))
    ]


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def select(data_dir: str, columns: str, relation: str) -> list[tuple]:
    """Select columns from one of the library's plain SQL relations using DuckDB."""
    return query_duckdb(
        data_dir, f"SELECT {columns} FROM ({plain_sql.build_statement(relation)})"
    )[1]


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting decimals to floats and timestamps to naive UTC datetimes."""
    return [tuple(map(_normalize_value, row)) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = query_duckdb(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(rows_of(df), expected)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.10g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
