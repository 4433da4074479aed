"""Helpers for comparing Spark results with each other and with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.queries.sql import statement


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    return create_duckdb_connection(data_dir).sql(sql).to_arrow_table()


def run_named_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(statement(name), data_dir).to_pandas()


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot daily returns into a date-by-symbol matrix, keeping symbols with at least 60 non-zero returns."""
    matrix = (
        run_named_sql("daily_returns", data_dir)
        .pivot(index="date", columns="symbol", values="ret")
        .fillna(0)
    )
    return matrix.loc[:, (matrix != 0).sum() >= 60]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()} instead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )
