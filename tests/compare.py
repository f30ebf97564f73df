"""Helpers for comparing a DataFrame with a DuckDB query over the same input folder."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from quadlake.model import Table
from quadlake.sinks.store import TableStore

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(folder: Path | str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort a DataFrame's rows, optionally selecting only ``columns``."""
    return sort_rows(df.select(*columns or "*").collect())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def collect_tables(
    store: TableStore, tables: Sequence[Table]
) -> dict[str, list[tuple]]:
    """Return the sorted, committed rows of each table, keyed by table name."""
    return {table.name: collect_sorted_rows(store.read(table)) for table in tables}


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, with a small tolerance for floats."""
    expected_schema, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_schema
    actual_rows = collect_sorted_rows(df)
    for actual, expected in zip(actual_rows, sort_rows(expected_rows)):
        assert actual == tuple(
            pytest.approx(v, 1e-12) if isinstance(v, float) else v for v in expected
        )
    assert len(actual_rows) == len(expected_rows)
