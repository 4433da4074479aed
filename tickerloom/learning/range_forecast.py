"""Forecast next week's median daily range as a multiple of the ATR used for stops and position sizing.

The ATR is a mean, so a single gap or split inflates it for three weeks. The model corrects for this using
median ranges over the last week, month and half year.
"""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import date_literal, week_start
from tickerloom.functions.technical import WEEKLY
from tickerloom.learning.registry import (
    clip_feature,
    record_model_metrics,
    save_model,
    with_features,
)
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.risk import ATR_PERCENT_EXPR
from tickerloom.research.factors import next_week_expr
from tickerloom.session import materialize
from tickerloom.sources.tables import DAILY_BARS
from tickerloom.sources.warehouse import Warehouse

MODEL_NAME = "range_forecast"

# Lookback in weeks for each feature. Features are median ranges as a percentage of the close.
_LOOKBACKS = {"range_1w": 1, "range_4w": 4, "range_26w": 26}


def _normalize_by_atr(range_pct_expr: str) -> str:
    return clip_feature(f"{range_pct_expr} / baseline", 0, 3, default=1)


def build_range_samples(bars: DataFrame) -> DataFrame:
    """Build one sample per symbol and week with trailing ranges, the ATR ``baseline`` and next week's ``actual`` range."""
    weekly_df = aggregate_by(
        derive_columns(with_indicators(bars), week_start=week_start("date")),
        ["symbol", "week_start"],
        close="max_by(close, date)",
        atr_14="max_by(atr_14, date)",
        median_range="median(true_range)",
    )
    range_pct_expr = "CASE WHEN close > 0 THEN 100 * median_range / close END"
    history = derive_columns(
        weekly_df,
        next_range=next_week_expr("median_range"),
        **{
            name: WEEKLY.trailing(f"collect_list({range_pct_expr})", n_weeks)
            for name, n_weeks in _LOOKBACKS.items()
        },
    )
    return history.filter(
        "close > 0 AND atr_14 > 0 AND next_range IS NOT NULL"
    ).selectExpr(
        "symbol",
        "week_start",
        "100 * next_range / close AS actual",
        f"{ATR_PERCENT_EXPR} AS baseline",
        *[
            f"get(sort_array({name}), CAST(size({name}) DIV 2 AS int)) AS {name}"
            for name in _LOOKBACKS
        ],
    )


def learn_range_forecast(warehouse: Warehouse, holdout_start: date) -> DataFrame:
    """Train and save the model, and return its forecasts for the weeks from ``holdout_start`` on.

    The preceding week is excluded from training to avoid leakage, since its label falls in the holdout period.
    """
    samples = materialize(build_range_samples(warehouse.read(DAILY_BARS)))
    samples = with_features(
        derive_columns(samples, label=_normalize_by_atr("actual")),
        [_normalize_by_atr(name) for name in _LOOKBACKS],
    )
    train_df = samples.filter(
        f"week_start < {date_literal(holdout_start - timedelta(days=7))}"
    )
    holdout_df = samples.filter(f"week_start >= {date_literal(holdout_start)}")

    model_path = None
    if train_df.isEmpty():
        forecasts = derive_columns(holdout_df, forecast="baseline")
    else:
        model_path = save_model(
            warehouse,
            MODEL_NAME,
            LinearRegression(solver="normal", regParam=1e-3).fit(train_df),
        )
        predictions = LinearRegressionModel.load(model_path).transform(holdout_df)
        forecasts = derive_columns(
            predictions, forecast="baseline * greatest(prediction, 0D)"
        )

    metrics = forecasts.selectExpr(
        "count(*) AS n_held_out",
        "avg(abs(forecast - actual)) AS absolute_error",
        "avg(abs(baseline - actual)) AS baseline_absolute_error",
    )
    record_model_metrics(warehouse, MODEL_NAME, metrics.first().asDict(), model_path)
    return forecasts.select("symbol", "week_start", "actual", "baseline", "forecast")
