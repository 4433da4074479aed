"""The symbol dimension: sector lookups, listing changes and version history."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.technical import SeriesWindow
from tickerloom.market import UNKNOWN_SECTOR
from tickerloom.sources.responses import INGESTION_ORDER


def last_non_null_expr(column: str) -> str:
    """Return a SQL aggregate for the last non-null value in ingestion order."""
    return f"max_by({column}, {INGESTION_ORDER}) FILTER (WHERE {column} IS NOT NULL)"


def first_non_null_expr(column: str) -> str:
    """Return a SQL aggregate for the first non-null value in ingestion order."""
    return f"min_by({column}, {INGESTION_ORDER}) FILTER (WHERE {column} IS NOT NULL)"


def with_sector(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add the symbol's sector as stored, defaulting to 'UNKNOWN'.

    The symbol table grows with the market, so Spark decides from its size whether to broadcast it.
    """
    joined = df.join(symbols.selectExpr("symbol", "sector"), "symbol", "left")
    return derive_columns(joined, sector=f"coalesce(sector, '{UNKNOWN_SECTOR}')")


def build_symbol_versions(listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each symbol's name and sector from accepted listing entries.

    Neither a null value nor absence from a listing closes the current version.
    """
    window = SeriesWindow("symbol", "fetch_date")
    daily_values = aggregate_by(
        listings,
        ["symbol", "fetch_date"],
        name=last_non_null_expr("name"),
        sector=last_non_null_expr("sector"),
    )
    filled = derive_columns(
        daily_values,
        name=window.so_far("last(name, true)"),
        sector=window.so_far("last(sector, true)"),
    )
    flagged = derive_columns(
        filled,
        is_new=f"NOT struct(name, sector) <=> {window.lag('struct(name, sector)')}",
    )
    return flagged.filter("is_new").selectExpr(
        "symbol",
        "fetch_date AS valid_from",
        f"{window.lead('fetch_date')} AS valid_to",
        f"CAST({window.over('row_number()')} AS bigint) AS version_no",
        "name",
        "sector",
    )
