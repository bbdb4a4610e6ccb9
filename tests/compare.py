"""Helpers for comparing query results against DuckDB reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only doubles get a tolerance."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, dtype in zip(actual.column_names, actual.schema.types):
        actual_col = actual[name]
        expected_col = expected[name].cast(dtype)
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_floating(dtype):
            tolerance = (
                {"rtol": 1e-9, "atol": 1e-14}
                if pa.types.is_float64(dtype)
                else {"rtol": 0}
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                err_msg=name,
                **tolerance,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type):
            return "instant" if arrow_type.tz else "wall time"
        return str(arrow_type).removeprefix("large_").removesuffix("_view")

    return [(field.name, normalize_type(field.type)) for field in table.schema]
