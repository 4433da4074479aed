"""Model tests covering agreement with reference fits, holdout accuracy and absence of target leakage."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, build_return_matrix, run_sql, run_named_sql
from tests.rows import day, make_df, values
from tickerloom.functions import derive_columns
from tickerloom.learning import (
    range_forecast,
    reward_weights,
    sectors,
    segments,
    target_hit,
)
from tickerloom.learning.registry import MODEL_QUALITY, get_latest_model_path
from tickerloom.operators.reward import PRICE_NORM_COLUMNS
from tickerloom.queries.sql import prepend_dependencies
from tickerloom.sources.tables import DAILY_BARS, PLANS, SYMBOLS, double_columns_ddl
from tickerloom.sources.warehouse import Warehouse

HOLDOUT_FROM = day(0)
BEFORE_ALL_DATA = day(-1000)


@pytest.fixture
def history(spark, small_data, tmp_path):
    return Warehouse(spark, tmp_path, start_from=small_data)


def read_model_metrics(warehouse) -> dict:
    return dict(values(warehouse.read(MODEL_QUALITY), "metric", "value"))


def test_reward_coefficients_match_ridge_regression_on_prior_weeks(history, small_data):
    weeks = run_named_sql("reward_history", small_data).merge(
        run_named_sql("weekly_closes", small_data)
    )
    samples = weeks.dropna(subset="forward_return")
    fitted = {
        row.week_start: row
        for row in reward_weights.learn_reward_weights(history).collect()
    }
    assert set(fitted) == {
        week
        for week in set(weeks.week_start)
        if (samples.week_start < week).sum() >= 30
    }
    for week, row in fitted.items():
        train = samples[samples.week_start < week]
        design_matrix = np.vstack(
            [np.c_[np.ones(len(train)), train[list(PRICE_NORM_COLUMNS)]], np.eye(5)[1:]]
        )
        expected = np.linalg.lstsq(
            design_matrix, np.r_[train.forward_return, np.zeros(4)]
        )[0]
        assert row[1:] == pytest.approx((len(train), *expected), abs=1e-11)


def test_hit_probabilities_beat_base_rate_on_holdout_plans(history, small_data):
    eligible_sql = prepend_dependencies(
        f"""-- uses: weekly_closes, trading_weeks
        SELECT p.symbol, p.week_start, max_high >= target_1 AS hit
        FROM fact_weekly_plan p JOIN trading_weeks USING (symbol, week_start)
        JOIN weekly_closes c ON c.symbol = p.symbol AND c.week_start = p.week_start - 7
        WHERE close > 0 AND atr_14 > 0 AND hit IS NOT NULL AND p.week_start >= '{HOLDOUT_FROM}'"""
    )
    scored = target_hit.learn_target_hit(history, HOLDOUT_FROM)
    assert_same_rows(scored.drop("probability"), run_sql(eligible_sql, small_data))

    plans = scored.toPandas()
    metrics = read_model_metrics(history)
    auc = (plans.probability.rank()[plans.hit].mean() - (plans.hit.sum() + 1) / 2) / (
        ~plans.hit
    ).sum()
    assert auc > 0.62 and metrics["auc"] == pytest.approx(auc, abs=0.005)
    assert ((plans.probability - plans.hit) ** 2).mean() == pytest.approx(
        metrics["squared_error"]
    )
    assert metrics["squared_error"] < metrics["baseline_squared_error"]
    assert (
        LogisticRegressionModel.load(
            get_latest_model_path(history, target_hit.MODEL_NAME)
        ).coefficients[0]
        < 0
    )


def test_range_forecasts_beat_atr_baseline_without_lookahead_bias(history, small_data):
    eligible_sql = prepend_dependencies(
        f"""-- uses: weekly_closes, measured_bars
        SELECT symbol, week_start, 100 * next_range / close AS actual, 100 * atr_14 / close AS baseline
        FROM weekly_closes
        JOIN (SELECT symbol, week_start - 7 AS week_start, median(true_range) AS next_range
              FROM measured_bars GROUP BY ALL) USING (symbol, week_start)
        WHERE close > 0 AND atr_14 > 0 AND next_range IS NOT NULL AND week_start >= '{HOLDOUT_FROM}'"""
    )
    scored = range_forecast.learn_range_forecast(history, HOLDOUT_FROM)
    assert_same_rows(scored.drop("forecast"), run_sql(eligible_sql, small_data))
    weeks = scored.toPandas()
    assert (weeks.forecast >= 0).all()
    assert (weeks.forecast - weeks.actual).abs().mean() < 0.98 * (
        weeks.baseline - weeks.actual
    ).abs().mean()

    history.replace(
        DAILY_BARS,
        derive_columns(
            history.read(DAILY_BARS), high=f"high * if(date >= '{day(7)}', 3, 1)"
        ),
    )
    rescored = range_forecast.learn_range_forecast(history, HOLDOUT_FROM)
    assert_same_rows(
        *(
            df.where(f"week_start = '{day(0)}'").drop("actual")
            for df in (scored, rescored)
        )
    )


def test_models_fall_back_to_baseline_without_training_data(history):
    assert set(
        values(target_hit.learn_target_hit(history, BEFORE_ALL_DATA), "probability")
    ) == {0.5}
    assert set(
        values(
            range_forecast.learn_range_forecast(history, BEFORE_ALL_DATA),
            "forecast = baseline",
        )
    ) == {True}


def test_segments_are_compact_and_symbols_are_assigned_to_nearest_centroid(
    history, small_data
):
    weeks = (
        run_named_sql("risk_history", small_data)
        .merge(run_named_sql("reward_history", small_data))
        .groupby("symbol")
    )
    profiles = weeks[list(segments.PROFILE_FEATURES)].mean()[weeks.size() >= 8]
    assignments = (
        segments.learn_symbol_segments(history)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index) and np.allclose(
        assignments[profiles.columns], profiles
    )

    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4] and np.allclose(
        assignments.distance, distances.min(axis=1)
    )
    assert (assignments.distance**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert np.allclose(
        values(
            history.read(segments.SEGMENT_CENTRES),
            "segment",
            *segments.PROFILE_FEATURES,
        ),
        centroids.reset_index(),
    )


@pytest.mark.parametrize("distinct", [0, 1, 2, 5])
def test_each_distinct_profile_gets_own_segment_when_at_most_k_exist(distinct):
    rows = [
        (f"S{n}-{copy}", *[0.1**n] * 7) for n in range(distinct) for copy in range(20)
    ]
    profiles = make_df(
        f"symbol string, {double_columns_ddl(*segments.PROFILE_FEATURES)}", *rows
    )
    assignments = segments.with_segment(profiles, segments=5, seed=7)
    assert values(assignments.groupBy("segment").count(), "segment", "count") == [
        (n, 20) for n in range(distinct)
    ]


@pytest.mark.parametrize("target", [1, 1000])
def test_models_handle_constant_training_data(warehouse, target):
    warehouse.replace(
        DAILY_BARS,
        make_df(DAILY_BARS, *[("A", day(n), 10, 11, 9, 10, 1) for n in range(-21, 14)]),
    )
    warehouse.replace(
        PLANS,
        make_df(PLANS, *[("A", day(n), None, 9, 11, 8, target) for n in (-14, -7, 0)]),
    )
    assert values(
        target_hit.learn_target_hit(warehouse, HOLDOUT_FROM), "probability"
    ) == [target == 1]
    assert values(
        range_forecast.learn_range_forecast(warehouse, HOLDOUT_FROM), "forecast"
    ) == pytest.approx([20])


def test_sector_predictions_exceed_accuracy_threshold(history, small_data):
    predictions = sectors.learn_missing_sectors(history).toPandas()
    assert set(predictions.symbol) == set(build_return_matrix(small_data)) & set(
        values(history.read(SYMBOLS), "symbol")
    )
    labelled = predictions.dropna(subset="stored_sector")
    assert (
        (labelled.predicted_sector == labelled.stored_sector).mean()
        == read_model_metrics(history)["accuracy"]
        > 0.7
    )
    for row in predictions.itertuples():
        assert row.predicted_sector in set(
            labelled.stored_sector[labelled.symbol != row.symbol]
        )


def test_sector_prediction_is_independent_of_own_label_and_block_size(history):
    bars = history.read(DAILY_BARS)
    symbols = history.read(SYMBOLS)
    baseline = dict(
        values(sectors.predict_sectors(bars, symbols), "symbol", "predicted_sector")
    )
    assert (
        dict(
            values(
                sectors.predict_sectors(bars, symbols, block_size=5),
                "symbol",
                "predicted_sector",
            )
        )
        == baseline
    )

    target_symbol = min(baseline)
    is_target = col("symbol") == target_symbol
    relabelled = symbols.withColumn(
        "sector", when(is_target, "Its own").otherwise(col("sector"))
    )
    assert values(
        sectors.predict_sectors(bars, relabelled).where(is_target), "predicted_sector"
    ) == [baseline[target_symbol]]

    single_label_df = symbols.withColumn("sector", when(is_target, "Its own"))
    predictions = dict(
        values(
            sectors.predict_sectors(bars, single_label_df), "symbol", "predicted_sector"
        )
    )
    assert predictions == dict.fromkeys(baseline, "Its own") | {target_symbol: None}
