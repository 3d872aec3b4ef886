"""Helpers for comparing job results with reference SQL queries and with each other."""

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from lastfive.sources.schemas import TABLES

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sort_rows(_collect_tuples(df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = Counter(actual), Counter(expected)
    extra, missing = (
        sort_rows(rows.elements()) for rows in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for got, wanted in zip(extra, missing):
        assert all(map(_values_match, got, wanted)), f"{got} is not {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(_collect_tuples(df), expected.fetchall())


def _collect_tuples(df: DataFrame) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in df.toArrow().columns))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
