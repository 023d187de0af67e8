"""Helpers for order-insensitive result comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rankflow.sources.schemas import SOURCE_COLUMNS

Rows = DataFrame | pa.Table | Iterable[tuple]


def to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple[str, str]:
    rounded_floats = [
        round(value, 6) + 0.0 for value in row if isinstance(value, float)
    ]
    return repr([value for value in row if not isinstance(value, float)]), repr(
        rounded_floats
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
