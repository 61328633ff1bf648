"""Compare results ignoring row order, with a tolerance for floats and exact equality otherwise."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from payrisk.sources.tables import TABLE_SCHEMAS


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_rows(df):
    """Collect rows as dicts, with UTC timestamps regardless of the session or system time zone."""
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return repr(value)


def _row_key(row):
    sort_columns = sorted(row, key=lambda name: (isinstance(row[name], float), name))
    return [_sort_key(row[name]) for name in sort_columns]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows, in any order."""
    for left, right in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        rows_match = left.keys() == right.keys() and all(
            _values_equal(left[n], right[n]) for n in left
        )
        assert (
            rows_match
        ), f"of {len(actual)} and {len(expected)} rows:\n{left}\n{right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
