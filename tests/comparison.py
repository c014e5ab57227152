"""Helpers for comparing a job's result against a DuckDB reference query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import strip_timezones

TABLES = ("sensor_messages", "sensor_readings", "device_types", "device_type_loads")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual = _normalise_table(result.toArrow())
    expected = _normalise_table(run_sql(statement, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif actual[name] != expected[name]:
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, wanted {expected_row}"
            )


def _normalise_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return strip_timezones(table).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
