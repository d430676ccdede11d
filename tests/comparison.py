"""Comparison of a query's rows with those of its SQL statement."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact = [
        cell.timestamp() if isinstance(cell, datetime) else cell
        for cell in row
        if not isinstance(cell, float)
    ]
    return repr(exact), [cell for cell in row if isinstance(cell, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    got, wanted = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(got, wanted):
        assert all(map(_values_equal, left, right)), f"{left} instead of {right}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(statement, data_dir))
