"""Model of the probability that a plan hits its first target within its week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.dates import date_literal
from tickerloom.learning.registry import (
    clip_feature,
    record_model_metrics,
    save_model,
    with_features,
)
from tickerloom.operators.bars import trading_weeks
from tickerloom.operators.indicators import weekly_closes
from tickerloom.plans.sizing import PLAN_KEY
from tickerloom.session import materialize
from tickerloom.sources.tables import DAILY_BARS, PLANS
from tickerloom.sources.warehouse import Warehouse

MODEL_NAME = "target_hit"

# Distance to the target, in average true ranges and in tenths of the price.
_FEATURES = [
    clip_feature("(target_1 - close) / atr_14", -2, 6, default=0),
    clip_feature("10 * (target_1 / close - 1)", -1, 3, default=0),
]


def build_plan_samples(plans: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each plan to the prior week's close and ATR, and label it by whether it ``hit`` its first target."""
    closes = weekly_closes(bars).filter("close > 0 AND atr_14 > 0")
    with_prior_close = plans.join(
        closes.selectExpr("symbol", "week_start + 7 AS week_start", "close", "atr_14"),
        PLAN_KEY,
    )
    samples = with_prior_close.join(trading_weeks(bars), PLAN_KEY).selectExpr(
        *PLAN_KEY, "target_1", "close", "atr_14", "max_high >= target_1 AS hit"
    )
    return derive_columns(
        samples.filter("hit IS NOT NULL"), label="CAST(hit AS double)"
    )


def learn_target_hit(warehouse: Warehouse, holdout_from: date) -> DataFrame:
    """Fit a logistic regression on plans before ``holdout_from``, save it and score the holdout plans."""
    samples = with_features(
        materialize(
            build_plan_samples(warehouse.read(PLANS), warehouse.read(DAILY_BARS))
        ),
        _FEATURES,
    )
    training = samples.filter(f"week_start < {date_literal(holdout_from)}")
    holdout = samples.filter(f"week_start >= {date_literal(holdout_from)}")

    hit_rate = training.selectExpr("avg(label)").first()[0]
    model_path = None
    if hit_rate is None:
        hit_rate = 0.5
        scored = derive_columns(holdout, probability="0.5D")
    else:
        estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
        model_path = save_model(warehouse, MODEL_NAME, estimator.fit(training))
        scored = LogisticRegressionModel.load(model_path).transform(holdout)
        scored = scored.withColumn("probability", vector_to_array("probability")[1])

    metrics = scored.selectExpr(
        "count(*) AS n_held_out",
        "avg(pow(probability - label, 2)) AS squared_error",
        f"avg(pow({hit_rate}D - label, 2)) AS baseline_squared_error",
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
        if metrics.n_held_out
        else None
    )
    record_model_metrics(
        warehouse, MODEL_NAME, metrics.asDict() | {"auc": auc}, model_path
    )
    return scored.select(*PLAN_KEY, "hit", "probability")
