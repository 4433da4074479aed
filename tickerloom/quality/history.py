"""Completeness and validity checks for the daily price history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import date_literal, is_weekday, get_week_start
from tickerloom.functions.technical import DAILY
from tickerloom.market import OHLCV_COLUMNS, PRICE_COLUMNS
from tickerloom.operators.calendar import get_trading_days
from tickerloom.operators.fetches import with_high_water_mark
from tickerloom.session import materialize

BAR_ISSUE_CONDITIONS = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS),
    "non_positive_price": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high < low",
    "outside_range": "high >= low AND (greatest(open, close) > high OR least(open, close) < low)",
    "weekend": f"NOT {is_weekday('date')}",
    "jump": "close > 0 AND prev_close > 0 AND (close >= 2 * prev_close OR prev_close >= 2 * close)",
}


def compute_symbol_coverage(bars: DataFrame) -> DataFrame:
    """Compute each symbol's date range and its counts of bars, distinct dates and non-null closes."""
    return aggregate_by(
        bars,
        ["symbol"],
        first_date="min(date)",
        last_date="max(date)",
        n_rows="count(*)",
        n_days="count(DISTINCT date)",
        n_closes="count(close)",
    )


def find_stale_symbols(
    symbols: DataFrame, bars: DataFrame, as_of: date, cutoff: date | None = None
) -> DataFrame:
    """Return listed symbols with no bars on or after ``cutoff``, which defaults to the Monday of the ``as_of`` week."""
    is_stale = f"last_date IS NULL OR last_date < {date_literal(cutoff or get_week_start(as_of))}"
    return (
        with_high_water_mark(symbols, bars)
        .filter(is_stale)
        .selectExpr(
            "symbol",
            "CASE WHEN last_date IS NULL THEN 'no_bars' ELSE 'stale' END AS reason",
            "last_date",
            f"CAST(datediff({date_literal(as_of)}, last_date) AS bigint) AS days_behind",
        )
    )


def find_bar_issues(bars: DataFrame) -> DataFrame:
    """Return one row per daily bar and failed check. These issues would otherwise silently distort indicators."""
    stack_args = ", ".join(
        f"'{issue}', {condition}" for issue, condition in BAR_ISSUE_CONDITIONS.items()
    )
    check_results = derive_columns(bars, prev_close=DAILY.lag("close")).selectExpr(
        "symbol",
        "date",
        f"stack({len(BAR_ISSUE_CONDITIONS)}, {stack_args}) AS (issue, found)",
        "close",
    )
    return check_results.filter("found").drop("found")


def find_missing_sessions(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading sessions missing between each symbol's consecutive bars.

    Gaps are detected from jumps in the session number, which avoids a cross join of symbols and dates.
    """
    weekday_bars = bars.filter(is_weekday("date")).select("symbol", "date")
    sessions = broadcast(materialize(get_trading_days(weekday_bars)))
    candidate_gaps = weekday_bars.join(sessions, "date").selectExpr(
        "symbol", f"{DAILY.lag('day_no')} + 1 AS first_no", "day_no - 1 AS last_no"
    )
    return (
        candidate_gaps.filter("first_no <= last_no")
        .join(
            sessions.selectExpr("day_no AS first_no", "date AS gap_start"), "first_no"
        )
        .join(sessions.selectExpr("day_no AS last_no", "date AS gap_end"), "last_no")
        .selectExpr(
            "symbol", "gap_start", "gap_end", "last_no - first_no + 1L AS n_sessions"
        )
    )
