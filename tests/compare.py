"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from appvitals.sources.schemas import RAW_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def to_sorted_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as a sorted list of dicts, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in table.to_pylist()
    ]
    return sorted(records, key=_sort_key)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows from `to_sorted_records` as tuples."""
    return [tuple(record.values()) for record in to_sorted_records(result)]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = to_sorted_records(actual)
    expected_rows = to_sorted_records(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the result matches the query's columns, types and rows; return the row count."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, expected)
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(directory: str) -> set[str]:
    """Return the relative Parquet paths under a directory. A rewritten file gets a new name."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("*.parquet")
    }


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(record: dict) -> list:
    values = (round(v, 6) if isinstance(v, float) else v for v in record.values())
    return [(value is None, value) for value in values]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-11)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
