"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from stallbook.plans.sql import render_sql
from stallbook.sources.exports import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Result(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect())


def query(data_dir: str, sql: str) -> Result:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return Result(list(zip(relation.columns, types)), relation.fetchall())


def assert_matches_sql(
    actual: DataFrame | Result, query_name: str, data_dir: str
) -> None:
    """Assert that `actual` has the same columns, types and rows as the named SQL query run in DuckDB."""
    actual = Result.of(actual) if isinstance(actual, DataFrame) else actual
    expected = query(data_dir, render_sql(query_name))
    assert actual.columns == expected.columns
    assert_same_rows(actual.rows, expected.rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_in_parallel(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call `func` concurrently for each name, since a single small job leaves most cores idle.

    Return one future per name, holding that call's result or exception.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_selected_params(request, param_name: str) -> list[str]:
    """Return the distinct values of `param_name` among the module's selected tests that use the requesting fixture."""
    tests = [test for test in request.session.items if test.module is request.module]
    return sorted(
        {
            test.callspec.params[param_name]
            for test in tests
            if request.fixturename in test.fixturenames
        }
    )


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted
