"""Profit, exposure and execution quality metrics from the trade log, which may be heavily skewed by symbol."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, least, lit

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import market_date, week_start
from tickerloom.functions.technical import DAILY, SeriesWindow
from tickerloom.market import BAR_MINUTES
from tickerloom.operators.calendar import get_trading_days
from tickerloom.operators.feed import get_dated_messages
from tickerloom.operators.joins import skew_safe_join
from tickerloom.operators.ordering import (
    with_range_slice,
    preceding_slices_expr,
    with_running_aggregates,
    with_slice_summary,
)
from tickerloom.operators.symbols import with_sector
from tickerloom.session import materialize, compute_task_count
from tickerloom.sources.key_filter import KeyFilter

_BAR_MICROS = BAR_MINUTES * 60_000_000


def get_closed_trades(trades: DataFrame) -> DataFrame:
    """Return closed trades with a non-null symbol, prices and quantity, adding a ``profit`` column."""
    closed_trades = trades.dropna(
        subset=["symbol", "ts_close", "entry_price", "exit_price", "qty"]
    )
    return derive_columns(closed_trades, profit="(exit_price - entry_price) * qty")


def compute_profit_rollup(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate realised profit by sector and closing week, including both subtotals and the grand total."""
    closed_trades = derive_columns(
        with_sector(get_closed_trades(trades), symbols),
        week_start=week_start(market_date("ts_close")),
    )
    totals = closed_trades.cube("sector", "week_start").agg(
        expr("array('sector_week', 'sector', 'week', 'total')[grouping_id()] AS grain"),
        expr("count(*) AS n_trades"),
        expr("count_if(profit > 0) AS n_wins"),
        expr("sum(profit) AS profit"),
        expr("sum(greatest(profit, 0D)) AS gross_gain"),
        expr("sum(least(profit, 0D)) AS gross_loss"),
    )
    return totals.select(
        "grain",
        "sector",
        "week_start",
        "n_trades",
        "n_wins",
        "profit",
        "gross_gain",
        "gross_loss",
    )


def compute_profit_drawdown(trades: DataFrame) -> DataFrame:
    """Compute cumulative profit and drawdown after each closed trade, per symbol and for the whole book.

    Trades are range-partitioned into time slices. Each slice needs only two values from the preceding
    slices: their cumulative profit and their highest peak.
    """
    scopes = {"symbol": ["symbol"], "book": []}
    sliced = with_range_slice(
        get_closed_trades(trades).select("id", "symbol", "ts_close", "profit"),
        ["ts_close", "id"],
    )
    for scope, partition_cols in reversed(scopes.items()):
        window = SeriesWindow(", ".join(["_slice", *partition_cols]), "ts_close, id")
        sliced = derive_columns(
            sliced, **{f"{scope}_sum": window.so_far("sum(profit)")}
        )
        sliced = derive_columns(
            sliced, **{f"{scope}_peak": window.so_far(f"max({scope}_sum)")}
        )
    sliced = materialize(sliced)

    enriched, metric_exprs = sliced, []
    for scope, partition_cols in scopes.items():
        slice_summary = aggregate_by(
            sliced,
            [*partition_cols, "_slice"],
            total="sum(profit)",
            peak=f"max({scope}_sum)",
        )
        slice_summary = derive_columns(
            slice_summary,
            opening=f"coalesce({preceding_slices_expr('sum(total)', partition_cols)}, 0D)",
        ).selectExpr(
            *partition_cols,
            "_slice",
            f"opening AS {scope}_opening",
            f"{preceding_slices_expr('max(opening + peak)', partition_cols)} AS {scope}_earlier_peak",
        )
        enriched = with_slice_summary(
            enriched,
            slice_summary if partition_cols else broadcast(slice_summary),
            partition_cols,
        )
        profit_expr = f"({scope}_opening + {scope}_sum)"
        peak_expr = (
            f"greatest(0D, {scope}_earlier_peak, {scope}_opening + {scope}_peak)"
        )
        metric_exprs += [
            f"{profit_expr} AS {scope}_profit",
            f"{peak_expr} - {profit_expr} AS {scope}_drawdown",
        ]
    return enriched.selectExpr("id", "symbol", "ts_close", "profit", *metric_exprs)


def _get_position_changes(trades: DataFrame) -> DataFrame:
    """Return a position delta on each overnight trade's opening date and an offsetting delta on its closing date.

    Costs are decimals, so a closed trade nets to exactly zero and leaves no floating-point error in later sums.
    """
    overnight_trades = derive_columns(
        trades.dropna(subset=["symbol", "ts_open", "entry_price", "qty"]),
        opened=market_date("ts_open"),
        closed=market_date("ts_close"),
        cost="CAST(entry_price * qty AS decimal(38, 10))",
    ).filter("closed IS NULL OR closed > opened")
    changes_expr = "stack(2, opened, 1L, qty, cost, closed, -1L, -qty, -cost) AS (date, n_open, net_qty, cost)"
    return overnight_trades.selectExpr("symbol", changes_expr).filter(
        "date IS NOT NULL"
    )


def open_exposure(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute end-of-day open positions per symbol and trading date, marked to market at the last price.

    Trades are netted per symbol and date before sorting or exploding into days, so the work per
    symbol is bounded by the number of dates rather than the number of trades.
    """
    position_cols = ("n_open", "net_qty", "cost")
    mark_prices = bars.filter("close > 0").selectExpr("symbol", "date", "close AS mark")
    events = _get_position_changes(trades).unionByName(
        mark_prices, allowMissingColumns=True
    )
    daily_changes = aggregate_by(
        events,
        ["symbol", "date"],
        mark="max(mark)",
        **{name: f"sum({name})" for name in position_cols},
    )
    positions = derive_columns(
        daily_changes,
        mark=DAILY.so_far("last(mark, true)"),
        until=f"date_sub({DAILY.lead('date')}, 1)",
        **{name: DAILY.so_far(f"sum({name})") for name in position_cols},
    ).filter("n_open > 0")

    trading_days = materialize(get_trading_days(bars).select("date"))
    first_day, last_day = trading_days.selectExpr("min(date)", "max(date)").first()
    intervals = positions.withColumns(
        {
            "date": greatest("date", lit(first_day)),
            "until": least("until", lit(last_day)),
        }
    )
    daily_positions = derive_columns(
        intervals.filter("date <= until"),
        date="explode(sequence(date, until))",
        cost="CAST(cost AS double)",
    )
    return daily_positions.join(
        broadcast(trading_days), "date", "left_semi"
    ).selectExpr(
        "symbol", "date", *position_cols, "mark", "net_qty * mark - cost AS unrealised"
    )


def compute_trade_slippage(trades: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each trade's entry slippage against the latest same-day feed bar received by its entry time.

    This is an as-of join: messages and trades are unioned into one timeline and the latest quote is carried forward.
    Duplicate messages and messages from days without trades cannot affect the result, so an approximate prefilter is enough.
    """
    quotes = get_dated_messages(messages.filter("close > 0")).selectExpr(
        "symbol",
        "date",
        "received_at AS moment",
        "false AS is_trade",
        "msg_id AS id",
        "ts",
        "close AS price",
    )
    entries = trades.filter(
        "symbol IS NOT NULL AND ts_open IS NOT NULL AND entry_price > 0"
    ).selectExpr(
        "symbol",
        f"{market_date('ts_open')} AS date",
        "ts_open AS moment",
        "true AS is_trade",
        "id",
        "entry_price AS price",
    )
    timeline = (
        KeyFilter.of(entries, "symbol, date")
        .near(quotes)
        .unionByName(entries, allowMissingColumns=True)
    )
    with_latest_quote = with_running_aggregates(
        timeline,
        within=["symbol", "date"],
        order=["moment", "is_trade", "id"],
        n_slices=compute_task_count(timeline),
        quote=("max", "CASE WHEN NOT is_trade THEN struct(ts, moment, id, price) END"),
    )
    return with_latest_quote.filter("is_trade AND quote IS NOT NULL").selectExpr(
        "id",
        "symbol",
        "quote.id AS msg_id",
        "quote.ts AS quote_ts",
        "quote.price AS quote_price",
        "10000 * (price - quote.price) / quote.price AS slippage_bps",
    )


def fill_checks(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Check each trade's entry price against the low-high range of every final bar that covers its entry time.

    Each bar is exploded into the one or two five-minute slots it overlaps, which turns the range
    join into an equi-join.
    """

    def slot_expr(micros_expr: str) -> str:
        return f"floor(({micros_expr}) / {_BAR_MICROS})"

    bar_end_micros = f"unix_micros(ts) + {_BAR_MICROS - 1}"
    bar_ranges = bars.selectExpr(
        "symbol",
        "ts",
        "low",
        "high",
        f"explode(sequence({slot_expr('unix_micros(ts)')}, {slot_expr(bar_end_micros)})) AS slot",
    )
    matched = (
        derive_columns(trades, slot=slot_expr("unix_micros(ts_open)"))
        .join(bar_ranges, ["symbol", "slot"])
        .filter(f"unix_micros(ts_open) BETWEEN unix_micros(ts) AND {bar_end_micros}")
    )
    verdict_expr = """
        CASE WHEN entry_price IS NULL OR low IS NULL OR high IS NULL THEN 'UNPRICED'
             WHEN entry_price < low THEN 'BELOW'
             WHEN entry_price > high THEN 'ABOVE'
             ELSE 'INSIDE' END"""
    return matched.selectExpr(
        "id",
        "ts",
        "symbol",
        "ts_open",
        "entry_price",
        "low",
        "high",
        f"{verdict_expr} AS verdict",
    )
