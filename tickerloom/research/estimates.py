"""Approximate quantiles and distinct counts using mergeable sketches, which stay small regardless of group size."""

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions import aggregate_by
from tickerloom.functions.dates import market_date, month_start, week_start
from tickerloom.market import BAR_MINUTES
from tickerloom.operators.beta import rolling_beta
from tickerloom.operators.breadth import SECTOR_WEEK, sector_days
from tickerloom.operators.config import RISK_FEATURES, get_active_config
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.risk import ATR_PERCENT_EXPR
from tickerloom.operators.symbols import with_sector
from tickerloom.session import repartition_by_row_count, create_parameter_df
from tickerloom.sources.fundamentals import extract_debt_ratios

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def _approx_quantiles_expr(
    column: str, probabilities: tuple[float, ...], rank_error: float
) -> str:
    """Build an aggregate expression for approximate quantiles with a relative rank error well within ``rank_error``."""
    return f"percentile_approx({column}, array{probabilities}, {round(4 / rank_error)})"


def estimate_sector_momentum_spread(
    bars: DataFrame, symbols: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of one-week momentum per week and sector."""
    momentum = sector_days(with_indicators(bars), symbols).filter(
        "momentum_1w IS NOT NULL"
    )
    quantiles_expr = _approx_quantiles_expr("momentum_1w", (0.1, 0.5, 0.9), rank_error)
    spread = aggregate_by(momentum, SECTOR_WEEK, n_values="count(*)", q=quantiles_expr)
    return spread.selectExpr(
        *SECTOR_WEEK, "n_values", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def estimate_feed_delay(messages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate latency percentiles per market date, in seconds from bar end to receipt (negative for open bars)."""
    delays = messages.filter("ts IS NOT NULL").selectExpr(
        "msg_id",
        f"{market_date('ts')} AS date",
        f"(unix_micros(received_at) - unix_micros(ts) - {BAR_MINUTES * 60_000_000}) / 1e6 AS delay",
    )
    daily_stats = aggregate_by(
        delays.distinct(),
        ["date"],
        n_messages="count(*)",
        n_over_hour="count_if(delay > 3600)",
        q=_approx_quantiles_expr("delay", (0.5, 0.95, 0.99), rank_error),
        max_delay="max(delay)",
    )
    return daily_stats.selectExpr(
        "date",
        "n_messages",
        "n_over_hour",
        "q[0] AS p50",
        "q[1] AS p95",
        "q[2] AS p99",
        "max_delay",
    )


def propose_bounds(
    bars: DataFrame,
    fundamentals: DataFrame,
    bounds: DataFrame,
    as_of: date,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each risk feature's approximate 5th and 95th percentiles over all history, with its active bounds."""
    features = create_parameter_df(
        bars.sparkSession, [(name,) for name in RISK_FEATURES], "feature string"
    )
    feature_values = (
        with_indicators(repartition_by_row_count(bars, "symbol"))
        .selectExpr(
            f"stack(2, 'rsi', rsi_14, 'atrp', {ATR_PERCENT_EXPR}) AS (feature, value)"
        )
        .unionByName(
            rolling_beta(bars).selectExpr("'beta' AS feature", "beta_1y AS value")
        )
        .unionByName(
            extract_debt_ratios(fundamentals).selectExpr(
                "'der' AS feature", "der AS value"
            )
        )
        .unionByName(features, allowMissingColumns=True)
    )
    proposed_bounds = aggregate_by(
        feature_values,
        ["feature"],
        n_values="count(value)",
        q=_approx_quantiles_expr("value", (0.05, 0.95), rank_error),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_low, {name}_high" for name in RISK_FEATURES
    )
    active_bounds = get_active_config(bounds, as_of).selectExpr(
        f"stack({len(RISK_FEATURES)}, {stack_args}) AS (feature, active_low, active_high)"
    )
    return proposed_bounds.join(active_bounds, "feature", "left").selectExpr(
        "feature",
        "n_values",
        "q[0] AS new_low",
        "q[1] AS new_high",
        "active_low",
        "active_high",
    )


def summarize_daily_activity(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count bars with positive volume and build a HyperLogLog sketch of their symbols, per sector and date."""
    traded_bars = with_sector(bars.filter("volume > 0"), symbols)
    sketch_expr = f"hll_sketch_agg(xxhash64(symbol), {_HLL_BITS})"
    return aggregate_by(
        traded_bars, ["sector", "date"], n_bars="count(*)", symbols=sketch_expr
    )


def estimate_active_symbols(activity: DataFrame) -> DataFrame:
    """Estimate distinct traded symbols per sector by week, by month and overall by merging the daily sketches."""
    periods = activity.selectExpr(
        "*",
        f"stack(3, 'week', {week_start('date')}, 'month', {month_start('date')}, 'all', NULL) AS (grain, period)",
    )
    return aggregate_by(
        periods,
        ["sector", "grain", "period"],
        period_start="coalesce(period, min(date))",
        n_bars="sum(n_bars)",
        n_symbols="hll_sketch_estimate(hll_union_agg(symbols))",
    ).drop("period")
