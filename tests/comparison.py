"""Compare Spark results against DuckDB results computed from the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tracklore.schemas import SOURCE_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both collections contain the same rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of running ``sql`` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())
