"""Assertion helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from undertone.operators.svd import estimate_factor_errors
from undertone.sources.tables import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-7
):
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_concepts(
    actual: np.ndarray, expected: np.ndarray, sigma: np.ndarray, n_fits: int
):
    """Assert that the rows match within the error bound for ``n_fits`` exact fits of ``sigma``."""
    error_bounds = n_fits * estimate_factor_errors(sigma)[: len(expected)]
    np.testing.assert_array_less(
        np.linalg.norm(actual - expected, axis=1), error_bounds
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str):
    """Assert that the columns and rows match DuckDB's result for the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected), tolerance=1e-9)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [value for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
