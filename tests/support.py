"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loginrisk import schema
from loginrisk.sources.files import Folder

ALL_TABLES = [
    value for value in vars(schema).values() if isinstance(value, schema.Table)
]

_ARROW_TYPES = {
    schema.ID_TYPE: pa.int64(),
    schema.TEXT_TYPE: pa.string(),
    schema.TIME: pa.timestamp("us"),
    schema.COORDINATE_TYPE: pa.decimal128(9, 6),
    "int": pa.int32(),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_login(
    event_id,
    timestamp,
    user=1,
    device=1,
    location=1,
    application=1,
    status="success",
    address="192.0.2.1",
):
    timestamp = parse_timestamp(timestamp) if isinstance(timestamp, str) else timestamp
    return (event_id, user, device, location, application, timestamp, status, address)


def to_arrow_table(table: schema.Table, rows) -> pa.Table:
    columns = [
        pa.array([row[i] for row in rows], _ARROW_TYPES[field.type])
        for i, field in enumerate(table.fields)
    ]
    return pa.table(columns, names=table.columns)


def frame(spark, table: schema.Table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write every declared table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def _sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a tolerance only for floating-point values."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir: str, query: str) -> list[tuple]:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, expected)
    return expected


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_before_commit(root: str | None = None):
    """Make the enclosed job fail after it writes all its files but before it commits them.

    If ``root`` is given, only a commit to that store fails.
    """
    original_publish = Folder.publish_text

    def failing_publish(folder: Folder, *args) -> None:
        if root is None or folder.path == f"{root}/_commits":
            raise RuntimeError("stopped by the test")
        original_publish(folder, *args)

    with mock.patch.object(Folder, "publish_text", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
