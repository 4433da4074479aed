"""Helpers for building small test DataFrames and collecting their results."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import create_parameter_df
from tickerloom.sources.tables import DAILY_BARS, Table

MONDAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def market_timestamp(offset: int, minutes: float = 0) -> datetime:
    """Return the timestamp ``minutes`` after market open (09:00 market time) on ``day(offset)``."""
    return datetime(2024, 1, 1, 2, tzinfo=UTC) + timedelta(days=offset, minutes=minutes)


def make_df(schema: Table | str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with a table's schema or a DDL string, padding short rows with nulls."""
    ddl = schema.ddl if isinstance(schema, Table) else schema
    n_columns = len(ddl.split(", "))
    return create_parameter_df(
        SparkSession.active(),
        [(*row, *[None] * (n_columns - len(row))) for row in rows],
        ddl,
    )


def make_daily_bars(**closes_by_symbol: list) -> DataFrame:
    """Create daily bars on consecutive days, with all four OHLC prices set to the given close."""
    bars = [
        (symbol, day(n), *[price] * 4, 100)
        for symbol, prices in closes_by_symbol.items()
        for n, price in enumerate(prices)
    ]
    return make_df(DAILY_BARS, *bars)


def values(df: DataFrame, *exprs: str) -> list:
    """Collect SQL expression results, sorted with nulls last: scalars for one expression, otherwise tuples."""
    table = df.selectExpr(
        *[f"{expr} AS c{n}" for n, expr in enumerate(exprs)]
    ).toArrow()
    columns = [
        column.to_pylist()
        for column in table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )
    ]
    return columns[0] if len(exprs) == 1 else list(zip(*columns))
