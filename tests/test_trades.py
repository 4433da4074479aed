from tests.rows import market_timestamp, make_daily_bars, day, make_df, values
from tickerloom.operators import trades
from tickerloom.sources.tables import DAILY_BARS, INTRADAY_BARS, TRADES


def test_drawdown_is_measured_from_zero_before_first_peak():
    trade_pnls = [("A", -5), ("B", 20), ("A", 8), ("A", -2), ("B", -30), ("A", 1)]
    trades_df = make_df(
        TRADES,
        *[
            (n, symbol, market_timestamp(0), market_timestamp(1), 100, 100 + pnl, 1)
            for n, (symbol, pnl) in enumerate(trade_pnls)
        ],
        (9, "A")
    )
    actual = values(
        trades.compute_profit_drawdown(trades_df),
        "id",
        "symbol_profit",
        "symbol_drawdown",
        "book_profit",
        "book_drawdown",
    )
    assert [row[1:] for row in actual] == [
        (-5, 5, -5, 5),
        (20, 0, 15, 0),
        (3, 0, 23, 0),
        (1, 2, 21, 2),
        (-10, 30, -9, 32),
        (2, 1, -8, 31),
    ]


def test_exposure_uses_last_valid_close_and_has_no_rounding_error_from_closed_trades():
    trades_df = make_df(
        TRADES,
        (1, "A", market_timestamp(-400), None, 0.1, None, 3),
        (2, "A", market_timestamp(1), market_timestamp(2), 1e9, None, 10**6),
        (3, "A", market_timestamp(2), market_timestamp(1), 5, None, 1),
        (4, "UNPRICED", market_timestamp(2), market_timestamp(90), 5, None, 1),
    )
    exposure_df = trades.open_exposure(
        trades_df, make_daily_bars(A=[7, 0], B=[1, 1, 1])
    )
    assert values(exposure_df, "symbol", "date", "n_open", "cost", "mark") == [
        ("A", day(0), 1, 0.3, 7),
        ("A", day(1), 2, 1e15 + 0.3, 7),
        ("A", day(2), 1, 0.3, 7),
        ("UNPRICED", day(2), 1, 5, None),
    ]
    assert trades.open_exposure(trades_df, make_df(DAILY_BARS)).isEmpty()


def test_slippage_uses_latest_bar_received_as_of_trade_time():
    messages_df = make_df(
        INTRADAY_BARS,
        (
            1,
            "A",
            market_timestamp(0, 5),
            market_timestamp(0, 10),
            None,
            None,
            None,
            200,
        ),
        (
            2,
            "A",
            market_timestamp(0, 0),
            market_timestamp(0, 11),
            None,
            None,
            None,
            300,
        ),
        (
            3,
            "A",
            market_timestamp(0, 5),
            market_timestamp(0, 13),
            None,
            None,
            None,
            400,
        ),
    )
    trade_times = [
        market_timestamp(0, 9),
        market_timestamp(0, 10),
        market_timestamp(0, 12),
        market_timestamp(0, 13),
        market_timestamp(1),
    ]
    trades_df = make_df(
        TRADES,
        *[(n, "A", opened_at, None, 202) for n, opened_at in enumerate(trade_times)]
    )
    actual = values(
        trades.compute_trade_slippage(trades_df, messages_df),
        "id",
        "msg_id",
        "slippage_bps",
    )
    assert actual == [(1, 1, 100), (2, 1, 100), (3, 3, -4950)]


def test_fill_checks_use_five_minute_window_for_unaligned_bars():
    bars = make_df(
        "symbol string, ts timestamp, low double, high double",
        ("A", market_timestamp(0, 0), 9, 11),
        ("A", market_timestamp(0, 3), 11, 12),
    )
    trades_df = make_df(
        TRADES,
        *[
            (minute, "A", market_timestamp(0, minute), None, 10)
            for minute in (0, 4, 5, 8)
        ]
    )
    assert values(trades.fill_checks(trades_df, bars), "id", "verdict") == [
        (0, "INSIDE"),
        (4, "BELOW"),
        (4, "INSIDE"),
        (5, "BELOW"),
    ]
