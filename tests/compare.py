"""Helpers for running reference SQL in DuckDB and comparing results as multisets of rows."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                # Load through Arrow, because Parquet statistics would make DuckDB assume the file has no NaNs.
                connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's columns, types and rows. Floats are compared with a tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(col.name, col.type) for col in actual.schema] == [
        (col.name, col.type) for col in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (index, repr(value))
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    rounded_floats = [
        round(value, 7) if value == value else math.inf
        for value in row
        if isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None or value != value for value in row],
        rounded_floats,
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
