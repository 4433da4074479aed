import pytest

from tests.rows import make_daily_bars, day, make_df, values
from tickerloom.quality import history
from tickerloom.sources.tables import DAILY_BARS, RISK_WEIGHTS, SYMBOLS, TRADES


def test_gap_spans_weekends_and_holidays_without_counting_them():
    day_offsets = {"MARKET": [0, 3, 4, 5, 7, 9, 10], "A": [3, 5, 9]}
    bars = make_df(
        DAILY_BARS,
        *[(symbol, day(n)) for symbol, offsets in day_offsets.items() for n in offsets]
    )
    assert values(
        history.find_missing_sessions(bars),
        "symbol",
        "gap_start",
        "gap_end",
        "n_sessions",
    ) == [("A", day(4), day(7), 2)]


def test_symbol_without_bar_since_monday_is_stale():
    stale = history.find_stale_symbols(
        make_df(SYMBOLS, *zip("ABC")),
        make_daily_bars(A=[1] * 7, B=[None] * 8, Z=[1]),
        day(9),
    )
    assert values(stale, "symbol", "reason", "days_behind") == [
        ("A", "stale", 3),
        ("C", "no_bars", None),
    ]


def test_reports_multiple_issues_per_bar():
    bars = make_df(
        DAILY_BARS,
        ("A", day(0), 5, 6, 4, 5, 1),
        ("A", day(1), None, 6, 4, 10, -1),
        ("A", day(5), 0, 1, 2, 9, 1),
    )
    assert values(history.find_bar_issues(bars), "day(date)", "issue") == [
        *[
            (2, issue)
            for issue in ("jump", "missing_value", "negative_volume", "outside_range")
        ],
        *[(6, issue) for issue in ("high_below_low", "non_positive_price", "weekend")],
    ]
