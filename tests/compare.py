"""Compare the rows and schemas of Spark results against the SQL definitions."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickwake import definitions
from tickwake.sources.schemas import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows as dictionaries."""
    result = connect(data_dir).sql(definitions.sql(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the schema and rows of a DuckDB query over ``data_dir``."""
    expected = connect(data_dir).sql(query)
    types = [str(data_type).lower() for data_type in expected.types]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(data_type, data_type))
        for name, data_type in zip(expected.columns, types)
    ], f"{actual_df.dtypes} != {list(zip(expected.columns, types))}"
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_matches_definition(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the result of the named SQL definition."""
    assert_matches_sql(actual_df, definitions.sql(name), data_dir)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(
        [(is_null, _normalize_value(value)) for is_null, value in non_floats]
    ), [value for value in row if isinstance(value, float)]


def _normalize_value(value):
    """Normalize numbers so that equal decimals with different scales get the same sort key."""
    return value.as_integer_ratio() if hasattr(value, "as_integer_ratio") else value
