"""Compare result tables against reference results computed by DuckDB from the same input."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from panelcast.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``, each a Parquet file or a directory of part files."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_column, expected_column))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )
