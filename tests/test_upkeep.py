"""Tests for maintenance tasks: trade log cleaning and table reconciliation."""

import pyarrow as pa
import pytest
from tests.rows import market_timestamp, day, make_df, values
from tickerloom.jobs import planning, trade_log
from tickerloom.quality.hash_tree import find_differing_rows
from tickerloom.quality.trade_log import validate_trades
from tickerloom.queries.sql import statement
from tickerloom.sources import document_files
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    INDICATORS,
    NORM_BOUNDS,
    RAW_FUNDAMENTALS,
    RISK_WEIGHTS,
    SYMBOLS,
    TRADES,
)


def test_clean_trade_log_normalizes_symbols_and_is_idempotent(warehouse):
    warehouse.replace(SYMBOLS, make_df(SYMBOLS, ("AB",), ("cd",), ("I",)))
    raw_symbols = [" ab.jk ", "AB", "cd", "CD", "AB.JK.JK", "\tAB", "ı", None]
    trades = [
        *enumerate(raw_symbols),
        (10, "AB", market_timestamp(1), market_timestamp(0), 0),
    ]
    trades += [
        (11, "AB", market_timestamp(0), None, 5, -1),
        (12, "ab", market_timestamp(0), None, 5),
    ]
    warehouse.replace(TRADES, make_df(TRADES, *trades))
    assert values(
        trade_log.clean_trade_log(warehouse), "id", "symbol", "verdict", "duplicate_of"
    ) == [
        (0, "AB", "kept", None),
        (1, "AB", "duplicate", 0),
        (2, "cd", "kept", None),
        *[(n, None, "unknown_symbol", None) for n in range(3, 8)],
        (10, "AB", "closed_before_open", None),
        (11, "AB", "bad_price", None),
        (12, "AB", "kept", None),
    ]
    revalidated_df = validate_trades(
        warehouse.read(trade_log.CLEANED_TRADES), warehouse.read(SYMBOLS)
    )
    assert (
        values(revalidated_df, "verdict", "symbol = given_symbol")
        == [("kept", True)] * 3
    )
    assert warehouse.version(TRADES) == 1
    assert values(
        planning.retune_weights(warehouse, day(7), log=trade_log.CLEANED_TRADES), "note"
    ) == ["no data"]


@pytest.mark.parametrize("digit_bits", [2, 12])
def test_find_differing_rows_prunes_matching_hash_buckets(spark, digit_bits):
    a = spark.range(5000).selectExpr(
        "id", "if(id = 9, NULL, 'x') AS first", "if(id = 9, 'x', NULL) AS second"
    )
    b = spark.range(1, 5001).selectExpr(
        "id", "if(id = 7, 'y', 'x') AS first", "string(NULL) AS second"
    )
    left, right = (
        set(values(df, "id"))
        for df in find_differing_rows(a, b, ["id"], digit_bits, leaf_rows=64)
    )
    assert (
        {0, 7, 9} <= left
        and {7, 9, 5000} <= right
        and left ^ right == {0, 5000}
        and len(left) < 150
    )
    assert all(
        df.isEmpty()
        for df in find_differing_rows(a, a.repartition(2), ["id"], digit_bits)
    )
