"""Bar selection and resampling to longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import is_weekday, month_start, week_start
from tickerloom.functions.numbers import price_return
from tickerloom.functions.technical import DAILY
from tickerloom.operators.ordering import top_k_per_key


def aggregate_bars(
    bars: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate each group into one OHLCV bar, using the first open and last close even if they are null."""
    return aggregate_by(
        bars,
        group_cols,
        open=f"min_by(open, {order_col})",
        high="max(high)",
        low="min(low)",
        close=f"max_by(close, {order_col})",
        volume="coalesce(sum(volume), 0D)",
        n_bars="count(*)",
    )


def resample(bars: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly bars in a single pass."""
    period_bars = bars.selectExpr(
        "*",
        f"stack(2, 'week', {week_start('date')}, 'month', {month_start('date')}) AS (grain, period_start)",
    )
    return aggregate_bars(period_bars, ["symbol", "grain", "period_start"], "date")


def trading_weeks(bars: DataFrame) -> DataFrame:
    """Return the bar count, low, high and last close per symbol and week, from Monday to Friday."""
    weekday_bars = derive_columns(
        bars.filter(is_weekday("date")), week_start=week_start("date")
    )
    return aggregate_by(
        weekday_bars,
        ["symbol", "week_start"],
        n_bars="count(*)",
        min_low="min(low)",
        max_high="max(high)",
        last_close="max_by(close, date)",
    )


def get_recent_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Return the latest ``n_bars`` bars for each symbol, regardless of their age."""
    return top_k_per_key(bars, ["symbol"], "date DESC", n_bars, "_age").drop("_age")


def without_symbols(df: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Filter out the given symbols, such as the market index."""
    return df.filter(~col("symbol").isin(list(symbols))) if symbols else df


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the return ``ret`` relative to the symbol's previous bar; null unless both closes are positive."""
    closes = bars.selectExpr(
        "symbol", "date", "close", f"{DAILY.lag('close')} AS prev_close"
    )
    return closes.selectExpr(
        "symbol", "date", f"{price_return('close', 'prev_close')} AS ret"
    )
