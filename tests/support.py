"""Test helpers for comparing results and querying the sample tables in DuckDB."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "meter_log",
    "inbox_files",
    "inbox_lines",
    "register_2018",
    "register_2019",
    "event_codes",
    "cause_lists",
    "model_trees",
)


def sample_folder(scale: str) -> str:
    """Return the path to the sample tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection


def rows_of(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to naive UTC."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    values = [
        _normalize_timestamps(column).to_pylist()
        for column in arrow.select(columns or arrow.schema.names)
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schemas = [
        [(name, _normalize_timestamps(t[name]).type) for name in t.schema.names]
        for t in tables
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows, expected_rows = map(rows_of, tables)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_close, row, expected_row)), f"{row} instead of {expected_row}"


def pairwise_roc_auc(predictions: DataFrame | pa.Table) -> float:
    """Return the fraction of (positive, negative) pairs that ``p_outage`` ranks correctly, counting ties as half."""
    rows = rows_of(predictions, "target", "p_outage")
    positives = [p for target, p in rows if target == "Outage Expected"]
    negatives = [p for target, p in rows if target != "Outage Expected"]
    concordant = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant / (len(positives) * len(negatives))


def snapshot_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under the folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
