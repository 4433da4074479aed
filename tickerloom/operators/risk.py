"""Risk scoring: a weighted sum of RSI, volatility, beta and debt ratio, each normalized to [0, 1]."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.numbers import round_score, clamp_to_unit
from tickerloom.operators.config import (
    BOUND_COLUMNS,
    RISK_FEATURES,
    WEIGHT_COLUMNS,
    with_effective_config,
)
from tickerloom.sources.fundamentals import extract_debt_ratios

RISK_NORM_COLUMNS = tuple(f"{feature}_norm" for feature in RISK_FEATURES)

# Exclusive upper bounds of the 'LOW' and 'MED' buckets; all other scores are 'HIGH'.
LOW_RISK_THRESHOLD = 0.30
MED_RISK_THRESHOLD = 0.60

ATR_PERCENT_EXPR = "try_divide(100 * atr_14, close)"


def risk_bucket_expr(score_col: str) -> str:
    return f"""
        CASE WHEN {score_col} < {LOW_RISK_THRESHOLD} THEN 'LOW' WHEN {score_col} < {MED_RISK_THRESHOLD} THEN 'MED' ELSE 'HIGH' END"""


def scaled_feature_expr(feature: str) -> str:
    """Return SQL that min-max scales a feature without rounding; 0 if any input is null or the bounds are equal."""
    return clamp_to_unit(
        f"try_divide({feature} - {feature}_low, {feature}_high - {feature}_low)"
    )


def with_risk_features(closes: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Add ``rsi``, ``atrp``, ``beta`` and ``der`` to bars with indicators.

    Beta is read from the ``beta_1y`` column if present. A missing beta or debt ratio defaults to 1.
    """
    return derive_columns(
        closes.join(extract_debt_ratios(fundamentals), "symbol", "left"),
        rsi="rsi_14",
        atrp=ATR_PERCENT_EXPR,
        beta="coalesce(beta_1y, 1D)" if "beta_1y" in closes.columns else "1D",
        der="coalesce(der, 1D)",
    )


def with_risk_norms(features: DataFrame) -> DataFrame:
    """Add the four normalized, rounded features to rows that contain the raw features and their bounds."""
    return derive_columns(
        features,
        **{
            f"{name}_norm": round_score(scaled_feature_expr(name))
            for name in RISK_FEATURES
        },
    )


def rescore_risk(features: DataFrame) -> DataFrame:
    """Compute the normalized features, ``risk_score`` and ``bucket`` from each row's features, bounds and weights."""
    weighted_terms = (
        f"{weight} * {scaled_feature_expr(feature)}"
        for weight, feature in zip(WEIGHT_COLUMNS, RISK_FEATURES)
    )
    scored = derive_columns(
        with_risk_norms(features), risk_score=round_score(" + ".join(weighted_terms))
    )
    return derive_columns(scored, bucket=risk_bucket_expr("risk_score"))


def with_risk(
    closes: DataFrame, fundamentals: DataFrame, weights: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Score bars with indicators using the config in effect on each date. Bars with no such config are dropped."""
    features = with_risk_features(closes, fundamentals)
    return rescore_risk(
        with_effective_config(
            with_effective_config(features, bounds, BOUND_COLUMNS),
            weights,
            WEIGHT_COLUMNS,
        )
    )


def to_risk_rows(scored_bars: DataFrame) -> DataFrame:
    """Project scored bars to the risk table's columns, including the scored bar's ``date``."""
    return scored_bars.selectExpr(
        "symbol",
        "week_start",
        "date",
        *RISK_NORM_COLUMNS,
        "risk_score AS score",
        "bucket",
    )
