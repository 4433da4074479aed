"""Operators for the live five-minute feed, which may contain duplicate bars and be skewed by symbol."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import market_date
from tickerloom.functions.technical import SeriesWindow
from tickerloom.market import OHLCV_COLUMNS
from tickerloom.operators.bars import aggregate_bars
from tickerloom.operators.breadth import advance_decline
from tickerloom.operators.indicators import MAX_WINDOW_BARS, with_indicators
from tickerloom.operators.ordering import first_per_key, with_row_number
from tickerloom.operators.symbols import with_sector
from tickerloom.session import materialize

LATEST_MESSAGE_ORDER = "received_at DESC, msg_id DESC"
HAS_BAR_KEY = "(symbol IS NOT NULL AND ts IS NOT NULL)"


def get_dated_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null symbol and timestamp, and add their market ``date``."""
    return derive_columns(messages.filter(HAS_BAR_KEY), date=market_date("ts"))


def deduplicate_bars(messages: DataFrame) -> DataFrame:
    """Keep the most recently received message for each symbol and timestamp."""
    return first_per_key(
        get_dated_messages(messages), ["symbol", "ts"], LATEST_MESSAGE_ORDER
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate deduplicated intraday bars into daily bars."""
    return aggregate_bars(bars, ["symbol", "date"], "ts")


def compute_slot_breadth(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count the deduplicated bars that closed above, below and at their open, per five-minute slot and sector."""
    count_exprs = advance_decline("open")
    return aggregate_by(
        with_sector(bars, symbols),
        ["ts", "sector"],
        **count_exprs,
        volume="coalesce(sum(volume), 0D)",
    )


def merge_runs(
    runs: DataFrame, group_cols: list[str], max_gap_minutes: int
) -> DataFrame:
    """Merge non-overlapping runs within each group that are at most ``max_gap_minutes`` apart."""
    window = SeriesWindow(", ".join(group_cols), "run_start")
    gap_condition = (
        f"run_start > {window.lag('run_end')} + INTERVAL {max_gap_minutes} MINUTES"
    )
    numbered = derive_columns(
        derive_columns(runs, after_silence=gap_condition),
        run_no=window.so_far("count_if(after_silence)"),
    )
    return aggregate_by(
        numbered,
        [*group_cols, "run_no"],
        run_start="min(run_start)",
        run_end="max(run_end)",
        n_bars="sum(n_bars)",
        n_messages="sum(n_messages)",
    ).drop("run_no")


def find_daily_runs(messages: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Find contiguous runs of bars per symbol and market date, given distinct messages with a ``date``.

    Messages are pre-aggregated per bar, so even a hot symbol's window partition holds at most one day of bars.
    """
    bars = aggregate_by(messages, ["symbol", "date", "ts"], n_messages="count(*)")
    return merge_runs(
        derive_columns(bars, run_start="ts", run_end="ts", n_bars="1L"),
        ["symbol", "date"],
        max_gap_minutes,
    )


def compute_intraday_indicators(
    messages: DataFrame, block_size: int = 4096
) -> DataFrame:
    """Compute the daily indicator set and each session's running VWAP on deduplicated five-minute bars.

    To avoid skew, bars are numbered globally and split into fixed-size blocks regardless of symbol.
    Each block also receives the previous block's trailing bars as lookback, and the totals of any
    session that started in an earlier block, so window partitions stay bounded for every symbol.
    """
    if block_size < MAX_WINDOW_BARS:
        raise ValueError(f"A block must hold at least {MAX_WINDOW_BARS} bars.")
    bars = materialize(
        deduplicate_bars(messages).selectExpr("symbol", "ts", "date", *OHLCV_COLUMNS)
    )
    bars = derive_columns(
        with_row_number(bars, "bar_no", ["symbol", "ts"]),
        home=f"(bar_no - 1) DIV {block_size}",
        traded="CASE WHEN close > 0 AND volume > 0 THEN volume ELSE 0D END",
        turnover="CASE WHEN close > 0 AND volume > 0 THEN close * volume ELSE 0D END",
    )

    blocks = derive_columns(
        bars,
        block=f"explode(sequence(home, (bar_no + {MAX_WINDOW_BARS - 2}) DIV {block_size}))",
    )
    session_window = SeriesWindow("block, symbol, date", "ts")
    indicators = derive_columns(
        with_indicators(blocks, SeriesWindow("block, symbol", "date, ts")),
        traded=session_window.so_far("sum(CASE WHEN block = home THEN traded END)"),
        turnover=session_window.so_far("sum(CASE WHEN block = home THEN turnover END)"),
    ).filter("block = home")

    block_totals = aggregate_by(
        bars, ["symbol", "date", "home"], traded="sum(traded)", turnover="sum(turnover)"
    )
    block_window = SeriesWindow("symbol, date", "home")
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_totals = block_totals.selectExpr(
        "symbol",
        "date",
        "home",
        f"{block_window.over('sum(traded)', preceding_frame)} AS traded_before",
        f"{block_window.over('sum(turnover)', preceding_frame)} AS turnover_before",
    ).filter("traded_before > 0")

    vwap_expr = "try_divide(coalesce(turnover_before, 0D) + turnover, coalesce(traded_before, 0D) + traded)"
    return indicators.join(prior_totals, ["symbol", "date", "home"], "left").selectExpr(
        "symbol",
        "ts",
        "rsi_14",
        "atr_14",
        "sma_20",
        "sma_50",
        "bb_up",
        "bb_dn",
        f"{vwap_expr} AS vwap",
    )
