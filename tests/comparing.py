"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql, tables_dir):
    """Run a DuckDB query over the Parquet tables in ``tables_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def to_normalized_arrow(result):
    """Convert a DataFrame or Arrow table to an Arrow table with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_rows(result):
    """Collect the rows as tuples, preserving their order."""
    return list(
        zip(*(column.to_pylist() for column in to_normalized_arrow(result).columns))
    )


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-14)
    return left == right


def assert_rows(result, expected, ordered=False):
    """Assert that the result contains exactly the expected tuples, within floating-point tolerance."""
    actual = collect_rows(result)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same(result, expected, ordered=False):
    """Assert that two results have the same schema and rows."""
    actual = to_normalized_arrow(result)
    expected = to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nexpected\n{expected.schema}"
    assert_rows(actual, collect_rows(expected), ordered)
