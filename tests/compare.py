"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from yearling.sources.tables import SCHEMAS

TOLERANCE = 1e-7


def table_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return table_rows(df.toArrow())


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, sf_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(sf_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value) -> tuple:
    """Return a sort key that keeps values differing only by rounding error adjacent."""
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, float(f"{value * math.pi:.6g}") if isinstance(value, float) else value


def _row_sort_key(row: Sequence) -> tuple:
    exact_keys = [
        _sort_key(None if isinstance(value, (float, list)) else value) for value in row
    ]
    return exact_keys, _sort_key(row)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, sf_dir: str | Path) -> None:
    actual = df.toArrow()
    expected = run_sql(statement, sf_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(table_rows(actual), table_rows(expected))
