"""Parsers that extract OHLCV bars from raw price responses."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.documents import json_date, json_elements, json_number
from tickerloom.market import OHLCV_COLUMNS
from tickerloom.operators.ordering import first_per_key
from tickerloom.sources.responses import (
    INGESTION_ORDER_DESC,
    get_accepted_rows,
    explode_array_elements,
    reject_where,
    classify_responses,
)

_LINEAGE_COLUMNS = ("kind", "fetch_date", "fetched_at", "response_id")

# Range of epoch seconds covering years 1 to 9999.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"


def _numbers(*names: str) -> dict[str, str]:
    return {name: json_number("element", name) for name in names}


def parse_five_minute_bars(responses: DataFrame) -> DataFrame:
    """Parse each 'intraday' array element into a row. Invalid values become null without affecting other fields."""
    elements = explode_array_elements(responses.filter("kind = 'intraday'"))
    bars = derive_columns(elements, **_numbers("ts", *OHLCV_COLUMNS)).drop("element")
    return derive_columns(
        bars, ts=f"CASE WHEN ts {_VALID_EPOCH_RANGE_SQL} THEN timestamp_seconds(ts) END"
    )


def parse_session_bars(responses: DataFrame) -> DataFrame:
    """Aggregate each 'intraday' response into one daily bar, dated by the requested session.

    A response contains its entire session in order, so it is aggregated within its row and the
    five-minute bars are never shuffled.
    """
    classified = derive_columns(
        classify_responses(responses.filter("kind = 'intraday'"), "array"),
        bars=json_elements("doc"),
    )

    def extract_values(name: str) -> str:
        return f"transform(bars, bar -> {json_number('bar', name)})"

    return classified.selectExpr(
        "symbol",
        "fetch_date AS date",
        f"{json_number('try_element_at(bars, 1)', 'open')} AS open",
        f"array_max({extract_values('high')}) AS high",
        f"array_min({extract_values('low')}) AS low",
        f"{json_number('try_element_at(bars, -1)', 'close')} AS close",
        f"aggregate({extract_values('volume')}, 0D, (total, shares) -> total + coalesce(shares, 0D)) AS volume",
        *_LINEAGE_COLUMNS,
        "0L AS seq",
        "nullif(outcome, 'ok') AS reason",
        "CASE WHEN outcome != 'ok' THEN body END AS content",
    )


def parse_history_bars(responses: DataFrame) -> DataFrame:
    """Parse each element of the 'daily' responses into a daily bar, rejecting those without a valid date."""
    elements = explode_array_elements(responses.filter("kind = 'daily'"))
    bars = derive_columns(
        elements, date=json_date("element", "date", "Date"), **_numbers(*OHLCV_COLUMNS)
    )
    validated = reject_where(
        bars, "date IS NULL", "undated", content="to_json(element)"
    )
    return validated.selectExpr(
        "symbol", "date", *OHLCV_COLUMNS, *_LINEAGE_COLUMNS, "seq", "reason", "content"
    )


def parse_daily_bars(responses: DataFrame) -> DataFrame:
    """Parse daily bars from both 'intraday' and 'daily' responses."""
    return parse_session_bars(responses).unionByName(parse_history_bars(responses))


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently ingested accepted bar for each symbol and date."""
    return first_per_key(
        get_accepted_rows(bars), ["symbol", "date"], INGESTION_ORDER_DESC
    )
