"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import inspect
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def fetch_sql_rows(sql: str, folder: str | Path) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_equals_sql(actual_df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Doubles are compared with a tolerance for rounding error.
    """
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        types = [str(dtype).lower() for dtype in relation.types]
        types = [_SPARK_TYPES.get(dtype, dtype) for dtype in types]
        assert actual_df.dtypes == list(zip(relation.columns, types, strict=True))
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def is_report(member: object) -> bool:
    """Return whether ``member`` is a function of ``(spark, source, ...)`` returning a DataFrame."""
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation == "DataFrame"


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    On small tables Spark query planning dominates the runtime, so several concurrent jobs take
    little longer than one. Yields a dict of futures keyed by test.
    """
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        test: pool.submit(check, **test.callspec.params)
        for test in selected_tests
        if request.fixturename in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
