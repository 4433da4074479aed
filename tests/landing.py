"""Helpers for building synthetic vendor responses and writing them to landing tables."""

import json

from tests.rows import market_timestamp, day, make_df
from tickerloom.sources.files import table_path
from tickerloom.sources.tables import Table


def session(
    response_id: int, day_offset: int, close: float, fetch_day: int, symbol: str = "A"
) -> tuple:
    """Build an intraday response for one trading session, fetched on the morning of ``fetch_day``."""
    body = json.dumps(
        [
            {
                "open": close,
                "high": close + 1,
                "low": close - 1,
                "close": close,
                "volume": 1,
            }
        ]
    )
    return (
        response_id,
        "intraday",
        symbol,
        day(day_offset),
        market_timestamp(fetch_day),
        body,
    )


def document(
    response_id: int, symbol: str, fetch_day: int, sector: str | None = None
) -> tuple:
    return (
        response_id,
        symbol,
        day(fetch_day),
        market_timestamp(fetch_day),
        json.dumps({"General": {"Sector": sector}, "n": response_id}),
    )


def make_listing_response(
    response_id: int, fetch_day: int, **names_by_symbol: str
) -> tuple:
    page = [
        {"Code": f"{symbol}.JK", "Name": name, "Type": "Common Stock"}
        for symbol, name in names_by_symbol.items()
    ]
    return response_id, day(fetch_day), market_timestamp(fetch_day), json.dumps(page)


def write_landing_file(landing_dir, table: Table, *responses: tuple) -> None:
    """Append the responses to a landing table as a single Parquet file."""
    make_df(table, *responses).coalesce(1).write.parquet(
        table_path(landing_dir, table), mode="append"
    )
