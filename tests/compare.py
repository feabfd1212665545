"""Helpers for comparing results with each other, reference SQL and brute-force implementations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from spendscope.plans import sql
from spendscope.sources.parquet import table_path
from tests.builders import AS_OF, SOURCE_TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def collect_by_key(df: DataFrame, key: str, column: str | None = None) -> dict:
    """Collect rows, or one column's values, into a dict by ``key``, asserting it is unique."""
    collected = df.collect()
    by_key = {row[key]: row[column] if column else row for row in collected}
    assert len(by_key) == len(collected), f"{key} is not unique"
    return by_key


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    """Assert that rows match, comparing floats within a tolerance and other values exactly."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"\n   found {actual_row}\nexpected {expected_row}"


def run_sql(source_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.read_parquet(table_path(source_dir, table)).create_view(table.name)
    return connection.sql(statement)


def run_reference_sql(
    name: str, source_dir: str, as_of: date = AS_OF
) -> duckdb.DuckDBPyRelation:
    return run_sql(source_dir, sql.render_statement(name, as_of))


def assert_matches_sql(df: DataFrame, name: str, source_dir: str, as_of: date = AS_OF):
    """Assert that schema and rows match the reference SQL, in order if it ends with ORDER BY."""
    expected = run_reference_sql(name, source_dir, as_of)
    types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
    ordered = sql.render_statement(name).splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(df.collect(), expected.fetchall(), ordered)


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    scores = np.array(list(scores), dtype=float)
    labels = np.array(list(labels))
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean(np.sign(margins) + 1) / 2)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]
