"""Helpers to run the reference SQL in DuckDB and compare tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from roadpulse import schemas
from roadpulse.plans.definitions import load_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return _normalize_column_types(pa.table(connection.sql(sql)))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_definition(name), data_dir)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return (
        pa.string()
        if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
        else data_type
    )


def _normalize_column_types(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding differences do not change the order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=1e-9
        )
    return a == b


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas and rows match, ignoring row order and small floating-point differences."""
    actual = _normalize_column_types(actual)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    tolerances = [
        2e-7 if field.type == pa.float32() else 1e-9 for field in actual.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row}\n--- expected ---\n{expected_row}"
