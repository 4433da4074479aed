"""Reward scoring based on momentum, trend, Bollinger band position, sector strength and volume."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.numbers import round_score, clamp_to_unit

# Weight of each factor in the reward score.
REWARD_WEIGHTS = {
    "mom_norm": 0.25,
    "trend_norm": 0.25,
    "bb_norm": 0.20,
    "sector_norm": 0.15,
    "vol_norm": 0.15,
}
NEUTRAL_SECTOR_NORM = "0.5D"

# Price and volume factors, before clamping to [0, 1].
_PRICE_FACTOR_EXPRS = {
    "mom_norm": "(try_divide(close - close_5ago, atr_14) + 5) / 10",
    "trend_norm": "(try_divide(sma_20 - sma_50, sma_50) + 0.1) / 0.3",
    "bb_norm": "try_divide(close - bb_dn, bb_up - bb_dn)",
    "vol_norm": "(try_divide(volume, volume_20) - 1) / 1.5",
}
PRICE_NORM_COLUMNS = tuple(_PRICE_FACTOR_EXPRS)
REWARD_NORM_COLUMNS = (*PRICE_NORM_COLUMNS, "sector_norm")


def with_reward(closes: DataFrame, as_written: bool = False) -> DataFrame:
    """Add the five normalized factors and ``reward_score`` to bars with indicators.

    The sector factor defaults to neutral if ``sector_strength`` is missing or null. ``as_written`` reproduces
    the legacy score, which had no access to earlier bars and therefore scored momentum and volume as 0.
    """
    norm_exprs = {
        name: clamp_to_unit(expr) for name, expr in _PRICE_FACTOR_EXPRS.items()
    }
    strength_expr = "sector_strength" if "sector_strength" in closes.columns else "NULL"
    norm_exprs["sector_norm"] = f"coalesce({strength_expr}, {NEUTRAL_SECTOR_NORM})"
    if as_written:
        norm_exprs |= {"mom_norm": "0D", "vol_norm": "0D"}
    score_expr = " + ".join(
        f"{weight} * {norm_exprs[name]}" for name, weight in REWARD_WEIGHTS.items()
    )
    rounded_exprs = {name: round_score(expr) for name, expr in norm_exprs.items()}
    return derive_columns(closes, **rounded_exprs, reward_score=round_score(score_expr))


def to_reward_rows(scored_bars: DataFrame) -> DataFrame:
    """Project scored bars to the reward table's columns, including the scored bar's ``date``."""
    return scored_bars.selectExpr(
        "symbol", "week_start", "date", *REWARD_NORM_COLUMNS, "reward_score"
    )
