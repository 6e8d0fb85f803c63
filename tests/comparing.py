"""Helpers for comparing job results with expected tables, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelshift.sources.schemas import SCHEMAS
from parcelshift.sources.tables import table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the source tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value, tolerance)
        }
        assert not mismatches, f"{mismatches} in row {expected_row}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )

    def sort_key(row: dict) -> list[tuple]:
        values = (row[name] for name in sort_columns)
        return [
            (
                value is None,
                round(value + 1.234e-7, 5) if isinstance(value, float) else value,
            )
            for value in values
        ]

    return sorted(table.to_pylist(), key=sort_key)


def index_rows_by(key: str | tuple[str, ...], df: DataFrame) -> dict:
    """Collect a small DataFrame into a dict of rows keyed by one or more columns."""
    return {
        row[key] if isinstance(key, str) else tuple(row[name] for name in key): row
        for row in df.collect()
    }
