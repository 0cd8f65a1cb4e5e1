"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sorted_tables = [
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        differences = {
            name: (left, right)
            for name, left, right in zip(actual.column_names, actual_row, expected_row)
            if not _values_equal(left, right)
        }
        assert not differences, f"{differences} in {actual_row}"
