"""Scalar and window expression builders.

Each helper takes and returns Spark SQL expression strings, so helpers can be nested and the full
expression reaches the JVM in one call. Use them with ``derive_columns``, ``selectExpr``, ``where`` or
``F.expr``. Values from data or user input are compared as columns, never interpolated into the SQL.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns, each given as ``name="SQL expression"``."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(
    df: DataFrame, group_cols: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``group_cols`` and compute aggregates, each given as ``name="SQL expression"``."""
    return df.groupBy(*group_cols).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    )
