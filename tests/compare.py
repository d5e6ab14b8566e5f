"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections import namedtuple
from pathlib import Path

import duckdb

from churnsift.jobs import sql


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def fetch_sql_result(data_dir, name):
    """Run the named SQL statement on ``data_dir`` in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(sql.statement(name))
        return result.columns, result.fetchall()


def fetch_sql_records(data_dir, name):
    """Run the named SQL statement and return its rows as named tuples."""
    columns, rows = fetch_sql_result(data_dir, name)
    return list(map(namedtuple(name, columns)._make, rows))


def assert_matches_sql(df, data_dir, name, ordered=False):
    """Assert that the DataFrame's columns and rows match the result of the named SQL statement."""
    columns, expected = fetch_sql_result(data_dir, name)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected, ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal, within a floating-point tolerance far below one cent."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted and type(got) is type(wanted)


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        round(v, 6) if v == v else math.inf for v in row if isinstance(v, float)
    ]
    return non_float_keys, float_keys
