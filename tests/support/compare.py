"""Helpers for comparing results regardless of row order and running the SQL definitions in DuckDB."""

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.definitions import load_definitions
from kerbside.gtfs import RAW_TABLES

DEFINITIONS = load_definitions()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in RAW_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


@cache
def defined(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition against the raw tables in the folder."""
    return pa.table(connect_duckdb(folder).sql(DEFINITIONS[name]))


def to_sorted_tuples(rows, *columns: str) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of tuples to deterministically sorted tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(rows[name].to_pylist() for name in columns or rows.column_names))
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
