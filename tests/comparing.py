"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import contextlib
import glob
import io
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _normalize_schema(actual), _normalize_schema(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value
            ), f"{name} differs:\n{actual.slice(index, 1).to_pylist()}\n{expected.slice(index, 1).to_pylist()}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Remove time zones and nullability from the schema, since the two engines represent them differently."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, dtypes))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with untruncated scan details."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
