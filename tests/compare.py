"""Helpers for comparing tables as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from readloom.schemas import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **table_overrides: pa.Table) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory, optionally overriding some of them."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            if table in table_overrides:
                connection.register(table, table_overrides[table])
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(row: dict) -> tuple:
    exact_key = [
        repr(value) for value in row.values() if isinstance(value, str | int | list)
    ]
    approx_key = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
        for value in row.values()
    ]
    return exact_key, approx_key


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                is_equal = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = actual_row[name] == value and type(actual_row[name]) is type(
                    value
                )
            assert (
                is_equal
            ), f"{name} differs:\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"extra: {actual[len(expected) :][:3]}, missing: {expected[len(actual) :][:3]}"
