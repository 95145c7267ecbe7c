"""Helpers for comparing Spark results with DuckDB results or with each other."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(query: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_counts = Counter(_get_rows(actual, exact_columns))
    expected_counts = Counter(_get_rows(expected, exact_columns))
    assert (
        actual_counts == expected_counts
    ), f"extra {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    for name in float_columns:
        expected_by_row = dict(
            zip(
                _get_rows(expected, exact_columns),
                expected[name].to_pylist(),
                strict=True,
            )
        )
        for row, value in zip(
            _get_rows(actual, exact_columns), actual[name].to_pylist(), strict=True
        ):
            assert value == expected_by_row[row] or math.isclose(
                value, expected_by_row[row]
            ), (name, row, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given column expressions first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _get_rows(table: pa.Table, column_names: list[str]) -> list[tuple]:
    def get_values(column: pa.ChunkedArray) -> list:
        # Block timestamps can exceed the range of Python's datetime.
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        return [
            tuple(item) if isinstance(item, list) else item
            for item in column.to_pylist()
        ]

    return list(zip(*(get_values(table[name]) for name in column_names), strict=True))
