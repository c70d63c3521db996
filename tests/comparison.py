"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).to_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the query (doubles to nine digits)."""
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    if ordered or _get_sorted_columns(actual) != _get_sorted_columns(expected):
        assert_rows_equal(_to_tuples(actual), _to_tuples(expected), ordered)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts (doubles to nine digits)."""
    actual = (
        [tuple(row) for row in actual.collect()]
        if isinstance(actual, DataFrame)
        else actual
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        is_equal = got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
        assert is_equal, f"{got} instead of {wanted}"


def _get_sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    return table.sort_by([(name, "ascending") for name in table.column_names]).columns


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
