"""Technical indicators as SQL window expressions over a series of bars.

Windows are measured in bars, not days, and there is no warm-up period: a partial window averages the
available rows. All averages are simple (unweighted) means.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesWindow:
    """Window partitioning and ordering for a time series. Expressions over it share a single sort."""

    partition: str
    order: str

    def over(self, function: str, frame: str = "") -> str:
        return f"{function} OVER (PARTITION BY {self.partition} ORDER BY {self.order} {frame})"

    def lag(self, value: str, offset: int = 1) -> str:
        return self.over(f"lag({value}, {offset})")

    def lead(self, value: str, offset: int = 1) -> str:
        return self.over(f"lead({value}, {offset})")

    def trailing(self, aggregate: str, window_size: int) -> str:
        """Return a rolling aggregate over the last ``window_size`` rows, including the current row."""
        return self.over(aggregate, f"ROWS {window_size - 1} PRECEDING")

    def so_far(self, aggregate: str) -> str:
        """Return a cumulative aggregate over all rows up to and including the current row."""
        return self.over(aggregate, "ROWS UNBOUNDED PRECEDING")


# A symbol has at most one row per date or week, so window partition size is bounded by the length of
# the history, regardless of the number of symbols.
DAILY = SeriesWindow("symbol", "date")
WEEKLY = SeriesWindow("symbol", "week_start")


def true_range(prev_close: str) -> str:
    """Return the bar's range including any gap from the previous close, falling back to the open if it is null."""
    reference_price = f"coalesce({prev_close}, open)"
    return f"greatest(high - low, abs(high - {reference_price}), abs(low - {reference_price}))"


def gain(prev_close: str) -> str:
    """Return the increase since the previous close, or 0 if the price fell or either close is null."""
    return f"greatest(close - {prev_close}, 0D)"


def loss(prev_close: str) -> str:
    """Return the decrease since the previous close, or 0 if the price rose or either close is null."""
    return f"greatest({prev_close} - close, 0D)"


def sma(value: str, window_size: int, window: SeriesWindow = DAILY) -> str:
    return window.trailing(f"avg({value})", window_size)


def rolling_stddev(value: str, window_size: int, window: SeriesWindow = DAILY) -> str:
    """Return the rolling sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return window.trailing(f"stddev_samp({value})", window_size)


def rsi(mean_gain: str, mean_loss: str) -> str:
    """Return the relative strength index. It is 100 without losses, including for a first bar or flat series."""
    return f"CASE WHEN {mean_loss} = 0 THEN 100D ELSE 100 - 100 / (1 + {mean_gain} / {mean_loss}) END"


def pct_day(open_price: str = "open", close_price: str = "close") -> str:
    """Return the open-to-close percent change, to two decimals. The inner round removes float error at ties."""
    return f"round(round(try_divide(100 * ({close_price} - {open_price}), {open_price}), 10), 2)"
