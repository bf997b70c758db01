"""Helpers for comparing Spark results with reference results from DuckDB or plain Python."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from orderlake.plans import source

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*source.TABLES, source.CHANGES):
        path = Path(data_dir, f"{table.name}.parquet")
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected_schema = fetch_sql_rows(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(collect_sorted_rows(df), fetch_sql_rows(data_dir, sql))


def area_under_curve(labeled_scores: list[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, score) tuples by comparing every positive-negative pair."""
    positive, negative = (
        np.array([score for label, score in labeled_scores if label == class_label])
        for class_label in (1, 0)
    )
    return float(np.mean(np.sign(positive[:, None] - negative) + 1) / 2)


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
