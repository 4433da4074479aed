"""Queries for trade outcomes, risk weight retuning, and portfolio profit and exposure."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import planning, trade_log
from tickerloom.jobs.common import resolve_as_of
from tickerloom.jobs.scores import backfill_last_weeks_risk, score_history
from tickerloom.operators import trades
from tickerloom.operators.config import WEIGHT_COLUMNS
from tickerloom.plans import outcomes, tuning
from tickerloom.queries.inputs import create_scratch_warehouse
from tickerloom.research.feedback import replay_feedback_loop
from tickerloom.research.optimal_weights import compute_optimal_risk_weights
from tickerloom.research.value_at_risk import compute_value_at_risk
from tickerloom.sources.tables import DAILY_BARS, INTRADAY_BARS, PLANS, SYMBOLS, TRADES
from tickerloom.sources.warehouse import read_table


def trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored plan with its trades, its weekly high and low, and the R-multiple of each outcome."""
    return outcomes.compute_trade_outcomes(
        *(read_table(spark, data_dir, table) for table in (PLANS, TRADES, DAILY_BARS))
    )


def as_written_trade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade outcomes with the number of times the legacy tuner counted each, for migration validation."""
    return outcomes.with_legacy_duplicate_count(trade_outcomes(spark, data_dir))


def tuning_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes used for retuning, joined to the normalized risk features by symbol and week."""
    return tuning.get_tuning_samples(
        trade_outcomes(spark, data_dir),
        score_history(create_scratch_warehouse(spark, data_dir)),
    )


def retune_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune next week's risk weights on last week's outcomes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    as_of = resolve_as_of(warehouse)
    backfill_last_weeks_risk(warehouse, as_of)
    weights = planning.retune_weights(warehouse, as_of)
    return weights.selectExpr(
        "effective_from",
        "week_start",
        "n_matched",
        "n_samples",
        *WEIGHT_COLUMNS,
        "note"
    )


def retune_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor correlations and the weights that retuning would have set for each planned week."""
    return tuning.retune(
        trade_outcomes(spark, data_dir),
        score_history(create_scratch_warehouse(spark, data_dir)),
    )


def retune_feedback_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each week's weights and picks with every retuning applied to subsequent scores."""
    return replay_feedback_loop(create_scratch_warehouse(spark, data_dir))


def optimise_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feasible risk weights whose score correlates best with outcomes in each quarter."""
    return compute_optimal_risk_weights(tuning_samples(spark, data_dir))


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each trade was planned, inside its entry band and within the planned size."""
    return outcomes.check_plan_adherence(
        read_table(spark, data_dir, TRADES), read_table(spark, data_dir, PLANS)
    )


def trade_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up realised profit by sector and week, with subtotals and a grand total."""
    return trades.compute_profit_rollup(
        read_table(spark, data_dir, TRADES), read_table(spark, data_dir, SYMBOLS)
    )


def profit_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative profit and drawdown after each closed trade, per symbol and for the portfolio."""
    return trades.compute_profit_drawdown(read_table(spark, data_dir, TRADES))


def open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open positions and their unrealised profit per symbol at each daily close."""
    return trades.open_exposure(
        read_table(spark, data_dir, TRADES), read_table(spark, data_dir, DAILY_BARS)
    )


def book_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day historical VaR of each day's open positions, per sector and overall, with a one-year lookback."""
    bars, symbols = (
        read_table(spark, data_dir, table) for table in (DAILY_BARS, SYMBOLS)
    )
    return compute_value_at_risk(open_exposure(spark, data_dir), bars, symbols)


def trade_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's entry price with the latest feed price received at the time."""
    return trades.compute_trade_slippage(
        read_table(spark, data_dir, TRADES), read_table(spark, data_dir, INTRADAY_BARS)
    )


def clean_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged trade with its corrected symbol and whether it is used for retuning or why it is excluded."""
    return trade_log.clean_trade_log(create_scratch_warehouse(spark, data_dir))
