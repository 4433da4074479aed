"""Bar-by-bar backtests of trading plans over the following week.

Each symbol's week is collected into one row holding an array of at most five bars. All rules are
evaluated on that array, which avoids joining individual bars to plans or to the parameter grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import is_weekday, week_start
from tickerloom.functions.numbers import round_score
from tickerloom.market import INDEX_SYMBOL
from tickerloom.operators.indicators import weekly_closes
from tickerloom.plans.sizing import PRICE_LEVEL_EXPRS, PLAN_KEY, Account
from tickerloom.research.factors import with_forward_return
from tickerloom.session import broadcast_if_small

DISTANCES_IN_PERCENT_OF_ATR = (50, 100, 150, 200, 250, 300)


def _build_next_week_paths(bars: DataFrame) -> DataFrame:
    """Collect each week's weekday bars with positive prices into a ``path``, keyed by the previous ``week_start``."""
    valid_bars = bars.filter(
        f"{is_weekday('date')} AND high > 0 AND low > 0 AND close > 0"
    )
    keyed_bars = derive_columns(valid_bars, week_start=f"{week_start('date')} - 7")
    return aggregate_by(
        keyed_bars,
        PLAN_KEY,
        path="sort_array(collect_list(struct(date, high, low, close)))",
    )


def _first_bar_expr(condition: str) -> str:
    return f"get(filter(path, bar -> {condition}), 0)"


def backtest_strategy(
    plans: DataFrame, bars: DataFrame, account: Account = Account()
) -> DataFrame:
    """Backtest sized plans and report the return, compounded equity, drawdown and index return per week.

    A position is entered at the plan's ``ref_close`` once a bar overlaps the entry band. It exits at the
    first level reached on or after that bar, or else at the week's last close. Within a bar, the precedence
    is ``target_2``, ``target_1``, then ``stop_loss``. Transaction costs and cash limits are not modelled.
    """
    plans = broadcast_if_small(
        derive_columns(
            plans, **{level: f"round({level}, 6)" for level in PRICE_LEVEL_EXPRS}
        )
    )
    paths = _build_next_week_paths(bars).join(plans, PLAN_KEY, "left_semi")
    with_entry = derive_columns(
        plans.join(paths, PLAN_KEY, "left"),
        bought=_first_bar_expr("bar.low <= entry_max AND bar.high >= entry_min"),
    )
    exit_condition = (
        "bar.high >= target_2 OR bar.high >= target_1 OR bar.low <= stop_loss"
    )
    with_exit = derive_columns(
        with_entry,
        sold=_first_bar_expr(f"bar.date >= bought.date AND ({exit_condition})"),
    )
    exit_price = """
        CASE WHEN sold.high >= target_2 THEN target_2 WHEN sold.high >= target_1 THEN target_1
             WHEN sold IS NOT NULL THEN stop_loss WHEN bought IS NOT NULL THEN element_at(path, -1).close END"""
    initial_equity = f"{float(account.equity)}D"
    weekly_returns = aggregate_by(
        with_exit,
        ["week_start"],
        n_picks="count(*)",
        n_filled="count(bought)",
        week_return=f"coalesce(sum(position_sz * ({exit_price} - ref_close) / {initial_equity}), 0D)",
    )

    cumulative_window = "OVER (ORDER BY week_start)"
    equity_expr = f"aggregate(returns, {initial_equity}, (equity, week_return) -> equity * (1 + week_return))"
    equity_curve = derive_columns(
        derive_columns(
            weekly_returns, returns=f"collect_list(week_return) {cumulative_window}"
        ),
        equity=equity_expr,
    )
    index_returns = with_forward_return(
        weekly_closes(bars.filter(f"symbol = '{INDEX_SYMBOL}'"))
    )
    return equity_curve.join(
        index_returns.select("week_start", "forward_return"), "week_start", "left"
    ).selectExpr(
        "week_start + 7 AS trade_week",
        "n_picks",
        "n_filled",
        "round(week_return, 12) AS week_return",
        "equity",
        f"round(1 - equity / greatest({initial_equity}, max(equity) {cumulative_window}), 12) AS drawdown",
        "forward_return AS index_return",
    )


def grid_search_stop_target(
    scores: DataFrame,
    bars: DataFrame,
    distances: Sequence[int] = DISTANCES_IN_PERCENT_OF_ATR,
) -> DataFrame:
    """Grid search stop and target distances, returning exit counts and the mean R-multiple per risk bucket.

    A position is entered at every weekly close. It exits at the first level reached in the following week,
    or else at that week's last close. The target takes precedence if one bar reaches both levels.
    """
    samples = scores.filter("close > 0 AND atr_14 > 0").select(
        *PLAN_KEY, "bucket", "close", "atr_14"
    )
    distance_expr = (
        f"explode(array({', '.join(f'{distance}L' for distance in distances)}))"
    )
    grid = derive_columns(
        derive_columns(
            samples.join(_build_next_week_paths(bars), PLAN_KEY), stop_pct=distance_expr
        ),
        target_pct=distance_expr,
    )
    with_levels = derive_columns(
        grid,
        stop="round(close - atr_14 * stop_pct / 100, 6)",
        target="round(close + atr_14 * target_pct / 100, 6)",
    )
    with_exit = derive_columns(
        with_levels,
        at_target=f"{_first_bar_expr('bar.high >= target OR bar.low <= stop')}.high >= target",
    )
    exit_price = "CASE WHEN at_target THEN target WHEN NOT at_target THEN stop ELSE element_at(path, -1).close END"
    return aggregate_by(
        with_exit,
        ["bucket", "stop_pct", "target_pct"],
        n_samples="count(*)",
        n_target="count_if(at_target)",
        n_stop="count_if(NOT at_target)",
        mean_r=round_score(f"avg(({exit_price} - close) / (atr_14 * stop_pct / 100))"),
    )
