"""RSI, ATR, moving averages and Bollinger bands, computed with a single shuffle and sort of the bars."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, technical
from tickerloom.functions.dates import week_start
from tickerloom.functions.technical import DAILY, SeriesWindow
from tickerloom.operators.bars import get_recent_bars

INDICATOR_COLUMNS = ("rsi_14", "atr_14", "sma_20", "sma_50", "bb_mid", "bb_up", "bb_dn")

# Longest lookback window of any indicator, including the current bar.
MAX_WINDOW_BARS = 50


def with_indicators(bars: DataFrame, window: SeriesWindow = DAILY) -> DataFrame:
    """Add the indicators and the intermediate columns used to compute them and the scores.

    Spark prunes any columns the caller does not use.
    """
    lagged = derive_columns(
        bars,
        prev_close=window.lag("close"),
        prev_volume=window.lag("volume"),
        close_5ago=window.lag("close", 5),
        close_20ago=window.lag("close", 20),
    )
    price_changes = derive_columns(
        lagged,
        true_range=technical.true_range("prev_close"),
        gain=technical.gain("prev_close"),
        loss=technical.loss("prev_close"),
    )
    rolling_stats = derive_columns(
        price_changes,
        atr_14=technical.sma("true_range", 14, window),
        mean_gain=technical.sma("gain", 14, window),
        mean_loss=technical.sma("loss", 14, window),
        sma_20=technical.sma("close", 20, window),
        stddev_20=technical.rolling_stddev("close", 20, window),
        volume_20=technical.sma("prev_volume", 20, window),
        sma_50=technical.sma("close", MAX_WINDOW_BARS, window),
    )
    return derive_columns(
        rolling_stats,
        rsi_14=technical.rsi("mean_gain", "mean_loss"),
        bb_mid="sma_20",
        bb_up="sma_20 + 2 * stddev_20",
        bb_dn="sma_20 - 2 * stddev_20",
    )


def compute_indicators(bars: DataFrame) -> DataFrame:
    """Compute the seven stored indicators for each daily bar."""
    return with_indicators(bars).selectExpr("symbol", "date", *INDICATOR_COLUMNS)


def with_week_end_flag(bars: DataFrame) -> DataFrame:
    """Add the indicators, ``week_start`` and an ``ends_week`` flag on each symbol's last bar of the week."""
    with_next_date = derive_columns(
        bars, week_start=week_start("date"), _next_date=DAILY.lead("date")
    )
    flagged = derive_columns(
        with_indicators(with_next_date),
        ends_week="_next_date IS NULL OR _next_date > week_start + 6",
    )
    return flagged.drop("_next_date")


def weekly_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's last bar of every week, with its indicators and ``week_start``."""
    return with_week_end_flag(bars).filter("ends_week").drop("ends_week")


def latest_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its indicators and ``week_start``, using only the lookback window."""
    recent_bars = derive_columns(
        get_recent_bars(bars, MAX_WINDOW_BARS),
        week_start=week_start("date"),
        _next_date=DAILY.lead("date"),
    )
    return with_indicators(recent_bars).filter("_next_date IS NULL").drop("_next_date")


def with_stored_indicators(bars: DataFrame, stored_indicators: DataFrame) -> DataFrame:
    """Join bars to the indicator table, dropping unmatched bars."""
    return bars.join(stored_indicators, ["symbol", "date"])


def recompute_affected_indicators(
    bars: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Recompute indicators for each changed bar and for later bars whose lookback windows include it.

    ``changed_keys`` must be distinct. Indicators are evaluated only over the affected bars and their lookback.
    """
    change_flags = changed_keys.selectExpr("symbol", "date", "true AS is_changed")
    flagged = bars.join(change_flags, "symbol", "left_semi").join(
        change_flags, ["symbol", "date"], "left"
    )
    running_counts = derive_columns(flagged, changes=DAILY.so_far("count(is_changed)"))
    boundary_counts = derive_columns(
        running_counts,
        changes_long_ago=f"coalesce({DAILY.lag('changes', MAX_WINDOW_BARS)}, 0)",
        changes_soon=f"coalesce({DAILY.lead('changes', MAX_WINDOW_BARS)}, max(changes) OVER (PARTITION BY symbol))",
    )
    recomputed = with_indicators(
        boundary_counts.filter("changes_soon > changes_long_ago")
    )
    return recomputed.filter("changes > changes_long_ago").selectExpr(
        "symbol", "date", *INDICATOR_COLUMNS
    )
