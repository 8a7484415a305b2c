"""Helpers for comparing Spark output with expected results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchtrail.plans.definitions import render_sql

FEED_NAMES = ("web_events", "ad_impressions", "conversions", "ad_campaigns")


def run_reference_sql(
    name: str, feeds_dir: str | Path, **parameters: object
) -> pa.Table:
    """Run the named SQL definition in DuckDB against the feeds in `feeds_dir`."""
    with duckdb.connect() as conn:
        for feed in FEED_NAMES:
            conn.read_parquet(f"{feeds_dir}/{feed}.parquet").create_view(feed)
        return conn.sql(render_sql(name, **parameters)).to_arrow_table()


def collect_records(df: DataFrame | pa.Table) -> list[dict]:
    return _as_arrow(df).to_pylist()


def index_by_key(df: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by a key, asserting that it is unique. Single-column keys are scalars; composite keys are tuples."""
    rows = collect_records(df)
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_records(actual), _sorted_records(expected)):
        diffs = {
            name: (row[name], value)
            for name, value in expected_row.items()
            if not _is_close(row[name], value)
        }
        assert not diffs, f"(actual, expected) {diffs} in {expected_row}"


def _as_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (c.name, [c.type.value_type] if pa.types.is_list(c.type) else c.type)
        for c in table.schema
    ]


def _sorted_records(table: pa.Table) -> list[dict]:
    non_float_cols = [c.name for c in table.schema if not pa.types.is_floating(c.type)]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in non_float_cols]
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
