"""Helpers for comparing job output with a reference SQL query."""

import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lagline.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in an in-process DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            files = (
                [table_path]
                if table_path.is_file()
                else sorted(table_path.rglob("*.parquet"))
            )
            if files:
                connection.read_parquet(list(map(str, files))).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring order and comparing floating-point columns with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_index = next(
                i
                for i in range(actual.num_rows)
                if actual[name][i] != expected[name][i]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, generated_key: str | None = None
) -> None:
    """Assert that the result is non-empty and matches the output of `sql`.

    The `generated_key` column is excluded from the comparison, but must hold unique positive integers or UUIDs.
    """
    actual = result.toArrow()
    assert actual.num_rows > 0
    if generated_key:
        keys = actual[generated_key].to_pylist()
        assert len(set(keys)) == len(keys)
        assert all(
            key > 0 if isinstance(key, int) else str(uuid.UUID(key)) == key
            for key in keys
        )
        actual = actual.drop_columns(generated_key)
    assert_same_rows(actual, run_sql(sql, data_dir))
