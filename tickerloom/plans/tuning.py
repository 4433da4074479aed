"""Retune the risk weights from each risk factor's correlation with weekly outcomes."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.numbers import correlation, round_score
from tickerloom.operators.config import DEFAULT_WEIGHTS, WEIGHT_COLUMNS
from tickerloom.operators.risk import RISK_NORM_COLUMNS
from tickerloom.plans.sizing import PLAN_KEY

MIN_SAMPLES = 5
MIN_WEIGHT, MAX_WEIGHT = 0.1, 0.5

# Each week is evaluated during the following week, and its weights take effect on the Monday after that.
DAYS_UNTIL_EFFECTIVE = 14

TUNED = "auto-tuned via tradelog"
NO_DATA = "no data"
FEW_SAMPLES = "few samples"

CORRELATION_COLUMNS = ("corr_rsi", "corr_atr", "corr_beta", "corr_der")


def with_weekly_risk_norms(outcomes: DataFrame, risk: DataFrame) -> DataFrame:
    """Left-join the normalised risk factors by symbol and week, setting ``is_matched`` on outcomes that were scored."""
    return outcomes.join(
        risk.selectExpr(*PLAN_KEY, *RISK_NORM_COLUMNS, "true AS is_matched"),
        PLAN_KEY,
        "left",
    )


def get_tuning_samples(outcomes: DataFrame, risk: DataFrame) -> DataFrame:
    """Return outcomes whose R-multiple and normalised risk factors are all non-null."""
    complete_samples = with_weekly_risk_norms(outcomes, risk).dropna(
        subset=["r_multiple", *RISK_NORM_COLUMNS]
    )
    return complete_samples.selectExpr(
        *PLAN_KEY, "trade_id", *RISK_NORM_COLUMNS, "r_multiple"
    )


def compute_factor_correlations(outcomes_with_norms: DataFrame) -> DataFrame:
    """Compute weekly sample counts and each factor's correlation with R from ``with_weekly_risk_norms`` output."""
    sample_cols = ("r_multiple", *RISK_NORM_COLUMNS)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in sample_cols)
    samples = derive_columns(
        outcomes_with_norms,
        **{name: f"CASE WHEN {is_complete} THEN {name} END" for name in sample_cols},
    )
    correlation_exprs = {
        name: round_score(correlation(norm_col, "r_multiple", MIN_SAMPLES))
        for name, norm_col in zip(CORRELATION_COLUMNS, RISK_NORM_COLUMNS)
    }
    count_exprs = {"n_matched": "count(is_matched)", "n_samples": "count(r_multiple)"}
    return aggregate_by(samples, ["week_start"], **count_exprs, **correlation_exprs)


def compute_tuned_weights(correlations: DataFrame) -> DataFrame:
    """Compute weights proportional to the positive correlations, clamped and then normalised to sum to 1.

    A week with too few samples falls back to the default weights, not to the previous ones.
    """
    positive_corrs = [f"greatest({name}, 0D)" for name in CORRELATION_COLUMNS]
    raw_weights = (
        f"coalesce(try_divide({corr}, {' + '.join(positive_corrs)}), 0D)"
        for corr in positive_corrs
    )
    clamped = derive_columns(
        correlations,
        **{
            name: f"least(greatest({weight}, {MIN_WEIGHT}D), {MAX_WEIGHT}D)"
            for name, weight in zip(WEIGHT_COLUMNS, raw_weights)
        },
    )
    return clamped.selectExpr(
        "week_start",
        f"week_start + {DAYS_UNTIL_EFFECTIVE} AS effective_from",
        "n_matched",
        "n_samples",
        *CORRELATION_COLUMNS,
        *[
            f"CASE WHEN n_samples < {MIN_SAMPLES} THEN {default}D ELSE {name} / ({' + '.join(WEIGHT_COLUMNS)}) END AS {name}"
            for name, default in DEFAULT_WEIGHTS.items()
        ],
        f"""CASE WHEN n_matched = 0 THEN '{NO_DATA}' WHEN n_samples < {MIN_SAMPLES} THEN '{FEW_SAMPLES}'
                 ELSE '{TUNED}' END AS note""",
    )


def retune(outcomes: DataFrame, risk: DataFrame) -> DataFrame:
    """Compute factor correlations and tuned weights for each week with outcomes."""
    return compute_tuned_weights(
        compute_factor_correlations(with_weekly_risk_norms(outcomes, risk))
    )
