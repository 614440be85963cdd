"""Helpers for comparing a DataFrame with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table registered as a view."""
    conn = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that schemas and rows match, including duplicates. Only doubles use a tolerance."""
    conn = connect_duckdb(tables_dir)
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual = conn.from_arrow(df.toArrow())
    expected = conn.table("expected")
    types = dict(zip(expected.columns, map(str, expected.types), strict=True))
    assert list(zip(actual.columns, map(str, actual.types), strict=True)) == list(
        types.items()
    )

    double_columns = [f'"{name}"' for name in types if types[name] == "DOUBLE"]
    exact_columns = ", ".join(f'"{name}"' for name in types if types[name] != "DOUBLE")
    actual.create("actual")
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
        unmatched_rows = conn.sql(diff_sql).limit(3).fetchall()
        assert not unmatched_rows, f"only in {left}: {unmatched_rows}"
    for name in double_columns:
        actual_values, expected_values = (
            conn.sql(f"SELECT {name} FROM {table} ORDER BY {exact_columns}, {name}")
            .df()
            .to_numpy()
            for table in ("actual", "expected")
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-7, atol=1e-9, err_msg=name
        )
