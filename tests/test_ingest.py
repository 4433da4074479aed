"""Tests for ingest jobs on small raw datasets. All responses, including the malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from tests.rows import market_timestamp, make_daily_bars, day, make_df, values
from tickerloom.jobs import prices
from tickerloom.market import INDEX_SYMBOL, OHLCV_COLUMNS
from tickerloom.operators.fetches import compute_ingest_ranges, build_request_manifest
from tickerloom.sources.responses import quarantine_table
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    RAW_FUNDAMENTALS,
    RAW_LISTINGS,
    RAW_PRICES,
    SYMBOLS,
)


def session(*bars: tuple) -> str:
    return json.dumps([dict(zip(OHLCV_COLUMNS, bar)) for bar in bars])


def make_history_payload(*bars: tuple) -> str:
    return json.dumps(
        [{"date": str(bar_date), "close": close} for bar_date, close in bars]
    )


def make_listing_payload(*entries: tuple) -> str:
    return json.dumps(
        [
            {"Type": "Common Stock", **dict(zip(("Code", "Name", "Sector"), entry))}
            for entry in entries
        ]
    )


def landed(table, *rows: tuple):
    """Build raw responses from (other columns..., body) tuples, timestamped a minute apart and each duplicated."""
    return make_df(
        table,
        *[
            (n, *row[:-1], day(0), market_timestamp(0, n), row[-1])
            for n, row in enumerate(rows, 1)
        ]
        * 2
    )


def read_quarantined_rows(warehouse, job: str) -> list:
    return values(warehouse.read(quarantine_table(job)), "response_id", "seq", "reason")


@pytest.fixture
def stocked(warehouse):
    warehouse.replace(SYMBOLS, make_df(SYMBOLS, ("A", "Old name", "Mining"), ("B",)))
    warehouse.replace(DAILY_BARS, make_daily_bars(A=[1, 2]))
    return warehouse


def test_intraday_ingest_aggregates_latest_valid_response_into_daily_bar(stocked):
    responses = landed(
        RAW_PRICES,
        ("intraday", "A", session((1, 1, 1, 1, 1))),
        (
            "intraday",
            "A",
            session(
                (10, 12, 9, 11, 100), (11, "15", None, 14, None), (14, 14, 8, 9, 50)
            ),
        ),
        ("intraday", "A", '{"error": "quota"}'),
        ("intraday", "B", session(("NA", 5, 4, 5, 7), (5, 5, 4))),
        ("intraday", "B", "[]"),
        ("intraday", "a", session((1, 1, 1, 1, 1))),
    )
    for _ in range(2):
        prices.ingest_intraday(stocked, responses)
    assert values(stocked.read(DAILY_BARS), "symbol", "date", *OHLCV_COLUMNS) == [
        ("A", day(0), 10, 15, 8, 9, 150),
        ("A", day(1), 2, 2, 2, 2, 100),
        ("B", day(0), None, 5, 4, None, 7),
    ]
    assert read_quarantined_rows(stocked, "ingest_intraday") == [
        (3, 0, "error"),
        (5, 0, "empty"),
        (6, 0, "unknown_symbol"),
    ]


def test_index_ingest_registers_index_symbol_and_quarantines_undated_bars(stocked):
    body = make_history_payload((day(0), 7), ("2024-02-30", 8), (day(0), 9))
    prices.ingest_index(
        stocked, landed(RAW_PRICES, ("daily", INDEX_SYMBOL, body), ("daily", "A", body))
    )
    assert values(stocked.read(DAILY_BARS), "symbol", "close") == [
        ("A", 1),
        ("A", 2),
        (INDEX_SYMBOL, 9),
    ]
    assert values(stocked.read(SYMBOLS), "symbol") == ["A", "B", INDEX_SYMBOL]
    assert read_quarantined_rows(stocked, "ingest_index") == [(1, 2, "undated")]


def test_backfill_inserts_only_bars_after_high_water_mark_and_is_idempotent(stocked):
    body = make_history_payload((day(-1), 5), (day(1), 6), (day(2), 7))
    responses = landed(
        RAW_PRICES,
        ("daily", "A", body),
        ("daily", "B", make_history_payload((day(-1), 8))),
    )
    inserted = prices.backfill_daily_bars(stocked, responses)
    assert values(inserted, "symbol", "close", "high_water") == [
        ("A", 7, day(1)),
        ("B", 8, date(2000, 1, 1)),
    ]
    assert prices.backfill_daily_bars(stocked, responses).isEmpty()
    assert values(stocked.read(DAILY_BARS), "close") == [1, 2, 7, 8]


def test_rebuild_overwrites_stored_bars_using_latest_response_of_either_kind(stocked):
    responses = landed(
        RAW_PRICES,
        ("intraday", "A", session((3, 3, 3, 3, 3))),
        ("daily", "A", make_history_payload((day(0), 4))),
    )
    rebuilt = prices.rebuild_daily_bars(stocked, responses)
    assert values(rebuilt, "kind", "n_candidates") == [("daily", 2)]
    assert values(stocked.read(DAILY_BARS), "date", "open", "close") == [
        (day(0), None, 4)
    ]


def test_archive_stores_each_array_element_exactly_once(warehouse):
    responses = landed(
        RAW_PRICES,
        ("intraday", "A", '[{"ts": 1704074400, "close": 5}, 7, {"ts": 1e30}]'),
    )
    for _ in range(2):
        prices.archive_intraday_bars(warehouse, responses)
    archive = values(warehouse.read(prices.INTRADAY_ARCHIVE), "seq", "ts", "close")
    assert archive == [(1, market_timestamp(0), 5), (2, None, None), (3, None, None)]
    assert list(warehouse.folders(prices.INTRADAY_ARCHIVE)) == [day(0)]


def test_ingest_ranges_start_after_high_water_mark():
    ranges = compute_ingest_ranges(
        make_daily_bars(A=[1], B=[1] * 9),
        make_df(SYMBOLS, ("A",), ("B",), (INDEX_SYMBOL,)),
        day(4),
    )
    assert values(ranges, "symbol", "from_date", "n_days") == [
        ("A", day(1), 4),
        ("B", day(5), 0),
        (INDEX_SYMBOL, date(2000, 1, 2), (day(4) - date(2000, 1, 1)).days),
    ]


def test_requests_are_batched_per_kind():
    tickers = make_df("symbol string, exchange string", ("A", "US"), ("A", "US"))
    manifest = build_request_manifest(
        make_df(SYMBOLS, ("a",), ("B",), ("C",)), tickers, day(0), batch_size=2
    )
    assert values(manifest, "kind", "request_no", "ticker", "batch_no") == [
        ("fundamentals", 1, "A.US", 1),
        ("intraday", 1, "B.JK", 1),
        ("intraday", 2, "C.JK", 1),
        ("intraday", 3, "a.JK", 2),
    ]
