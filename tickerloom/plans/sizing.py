"""Build plans from ranked picks, each with an entry band, a stop loss, two targets and a position size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions import derive_columns
from tickerloom.operators.browsing import browse
from tickerloom.operators.indicators import latest_closes
from tickerloom.operators.risk import risk_bucket_expr

PLAN_KEY = ["symbol", "week_start"]

# Price levels are offsets from the pick's last close, in multiples of its average true range (ATR).
PRICE_LEVEL_EXPRS = {
    "entry_min": "greatest(0.98 * close, close - 0.5 * atr_14)",
    "entry_max": "least(1.02 * close, close + 0.5 * atr_14)",
    "stop_loss": "close - 1.5 * atr_14",
    "target_1": "close + 1.5 * atr_14",
    "target_2": "close + 3 * atr_14",
}

# Default text stored with every auto-generated plan.
DEFAULT_THESIS = "Top-5 R/R pick; validasi MA20/50 + volume"
DEFAULT_NOTES = "Top-5 R/R auto"


@dataclass(frozen=True)
class Account:
    """Portfolio equity and the fraction of it that one stopped-out position may lose."""

    equity: float = 100_000_000
    risk_share: float = 0.005


def with_last_prices(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each pick's latest close and ATR. Expects one week's picks, as their symbols are collected for filter pushdown."""
    symbols = [symbol for (symbol,) in picks.select("symbol").collect()]
    closes = latest_closes(bars.filter(col("symbol").isin(symbols)))
    return picks.join(closes.selectExpr("symbol", "close", "atr_14"), "symbol")


def with_price_levels(picks: DataFrame) -> DataFrame:
    """Add the five price levels. Picks with a null or zero close or ATR are dropped and not replaced."""
    return derive_columns(
        picks.filter("close != 0 AND atr_14 != 0"), **PRICE_LEVEL_EXPRS
    )


def with_position_size(plans: DataFrame, account: Account) -> DataFrame:
    """Size positions so that a stop-out loses the account's risk budget, scaled down for riskier symbols."""
    exposure_expr = f"CASE {risk_bucket_expr('risk_score')} WHEN 'LOW' THEN 1D WHEN 'MED' THEN 0.5D ELSE 0.3D END"
    risk_budget = float(account.risk_share * account.equity)
    shares_expr = (
        f"{risk_budget}D / greatest(0.01D, entry_min - stop_loss) * {exposure_expr}"
    )
    return derive_columns(plans, position_sz=f"floor(round({shares_expr}, 4) + 0.5)")


def build_sized_plans(picks: DataFrame, account: Account = Account()) -> DataFrame:
    """Build sized plans from picks that already have score, rank, close and ATR columns."""
    return with_position_size(with_price_levels(picks), account).selectExpr(
        *PLAN_KEY,
        "rr_rank",
        "risk_score",
        "reward_score",
        "rr_ratio",
        "close AS ref_close",
        *PRICE_LEVEL_EXPRS,
        "position_sz",
    )


def join_plans_with_scores(plans: DataFrame, ranking: DataFrame) -> DataFrame:
    """Join stored plans to their week's scores and rank, numbering rows from the latest week."""
    scored_plans = plans.join(ranking, PLAN_KEY, "left").drop("notes", "rr_ratio")
    return browse(scored_plans).selectExpr(
        *PLAN_KEY,
        "row_no",
        *PRICE_LEVEL_EXPRS,
        "position_sz",
        "thesis",
        "risk_score",
        "reward_score",
        "rr_rank",
    )
