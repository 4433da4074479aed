"""Join plans to their trades and compute outcomes. R is profit or loss as a multiple of the planned risk per share."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import is_weekday, market_date, week_start
from tickerloom.functions.numbers import round_score
from tickerloom.operators.bars import trading_weeks
from tickerloom.operators.joins import skew_safe_join
from tickerloom.operators.ordering import with_running_aggregates
from tickerloom.plans.sizing import PLAN_KEY
from tickerloom.session import materialize

_FILL_EXPRS = {
    "fill_price": "coalesce(entry_price, (entry_min + entry_max) / 2)",
    "risk_per_share": "entry_min - stop_loss",
}
_REALISED_R_EXPR = "try_divide(exit_price - fill_price, risk_per_share)"


def get_weekday_trades(trades: DataFrame) -> DataFrame:
    """Return trades that can match a plan (non-null symbol, opened Monday to Friday), adding ``week_start``."""
    open_date = market_date("ts_open")
    return derive_columns(
        trades.filter(f"symbol IS NOT NULL AND {is_weekday(open_date)}"),
        week_start=week_start(open_date),
    )


def compute_trade_outcomes(
    plans: DataFrame, trades: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return one row per plan and trade, or per untraded plan, with its ``r_multiple`` and ``basis``.

    Without an exit price, the week's high and low determine the outcome and a nominal profit or loss is used.
    """
    entries = get_weekday_trades(trades).selectExpr(
        *PLAN_KEY, "id AS trade_id", "entry_price", "exit_price"
    )
    # Add a placeholder row for each untraded plan so that an inner join can be used. Spark can split a
    # skewed plan key in an inner join, but not on the nullable side of an outer join.
    untraded_plans = plans.select(*PLAN_KEY).join(
        entries.select(*PLAN_KEY).distinct(), PLAN_KEY, "left_anti"
    )
    entries = entries.unionByName(untraded_plans, allowMissingColumns=True)
    matched = skew_safe_join(
        entries, plans.join(trading_weeks(bars), PLAN_KEY, "left"), PLAN_KEY
    )
    classified = derive_columns(
        derive_columns(matched, **_FILL_EXPRS),
        basis="""
            CASE WHEN exit_price IS NOT NULL THEN 'EXIT'
                 WHEN fill_price IS NULL THEN 'NO_FILL'
                 WHEN max_high >= target_2 THEN 'TP2'
                 WHEN max_high >= target_1 THEN 'TP1'
                 WHEN min_low <= stop_loss THEN 'SL'
                 ELSE 'NONE' END""",
    )
    r_multiple_expr = f"""
        CASE basis WHEN 'EXIT' THEN {_REALISED_R_EXPR}
                   WHEN 'TP2' THEN try_divide(3D, risk_per_share)
                   WHEN 'TP1' THEN try_divide(1.5D, risk_per_share)
                   WHEN 'SL' THEN try_divide(-1D, risk_per_share)
                   ELSE 0D END"""
    return classified.selectExpr(
        *PLAN_KEY,
        "trade_id",
        *_FILL_EXPRS,
        "min_low",
        "max_high",
        "basis",
        f"{r_multiple_expr} AS r_multiple",
    )


def with_legacy_duplicate_count(outcomes: DataFrame) -> DataFrame:
    """Add ``n_copies``, the number of times the legacy tuner counted each outcome (once per trade of its plan)."""
    return skew_safe_join(
        outcomes, aggregate_by(outcomes, PLAN_KEY, n_copies="count(*)"), PLAN_KEY
    )


def compute_realised_r(trades: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each planned trade's realised ``r``, which is null while it is open. Supports streaming ``trades``."""
    planned_trades = derive_columns(
        get_weekday_trades(trades).join(plans, PLAN_KEY), **_FILL_EXPRS
    )
    return planned_trades.selectExpr(*PLAN_KEY, "id", f"{_REALISED_R_EXPR} AS r")


def plan_results(planned_trades: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_realised_r`` into trade counts, wins and mean R per plan."""
    return aggregate_by(
        planned_trades,
        PLAN_KEY,
        n_trades="count(*)",
        n_realised="count(r)",
        n_wins="count_if(r > 0)",
        mean_r=round_score("avg(r)"),
    )


def check_plan_adherence(trades: DataFrame, plans: DataFrame) -> DataFrame:
    """Check whether each trade was planned, filled inside the entry band and within the cumulative position size."""
    open_date = market_date("ts_open")
    trades_with_week = derive_columns(
        trades,
        week_start=f"CASE WHEN {is_weekday(open_date)} THEN {week_start(open_date)} END",
    )
    classified = trades_with_week.join(
        derive_columns(plans, is_planned="true"), PLAN_KEY, "left"
    ).selectExpr(
        "id",
        *PLAN_KEY,
        "ts_open",
        "qty",
        "position_sz",
        """CASE WHEN is_planned IS NULL THEN 'UNPLANNED'
                WHEN entry_price IS NULL OR entry_min IS NULL OR entry_max IS NULL THEN 'UNPRICED'
                WHEN entry_price < entry_min THEN 'BELOW'
                WHEN entry_price > entry_max THEN 'ABOVE'
                ELSE 'IN_BAND' END AS verdict""",
    )
    classified = materialize(classified)
    planned = classified.filter("verdict != 'UNPLANNED'")
    size_checked = with_running_aggregates(
        planned, PLAN_KEY, ["ts_open", "id"], qty_so_far=("sum", "coalesce(qty, 0)")
    ).selectExpr(
        "id",
        *PLAN_KEY,
        "verdict",
        "qty_so_far",
        "qty_so_far > position_sz AS oversized",
    )
    unplanned = classified.filter("verdict = 'UNPLANNED'").select(
        "id", "symbol", "verdict"
    )
    return size_checked.unionByName(unplanned, allowMissingColumns=True)
