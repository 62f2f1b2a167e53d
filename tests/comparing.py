"""Helpers for running SQL on the input tables in DuckDB and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from strikesieve.sql_statements import SqlStatements

STATEMENTS = SqlStatements("strikesieve")


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples, converting timestamp columns to timezone-naive UTC."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match, ignoring row order."""
    table = actual.toArrow()
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (table, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(table, expected)
