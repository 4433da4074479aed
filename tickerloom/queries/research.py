"""Queries for score analysis and for models trained on historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.common import resolve_as_of
from tickerloom.jobs.scores import score_history
from tickerloom.learning import (
    range_forecast,
    reward_weights,
    sectors,
    segments,
    target_hit,
)
from tickerloom.operators.indicators import weekly_closes
from tickerloom.operators.reward import with_reward
from tickerloom.queries.inputs import HOLDOUT_START_DATE, create_scratch_warehouse
from tickerloom.research import comovement, factors
from tickerloom.research.estimates import propose_bounds
from tickerloom.sources.tables import DAILY_BARS, FUNDAMENTALS, NORM_BOUNDS, SYMBOLS
from tickerloom.sources.warehouse import read_table


def _load_closes_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.with_forward_return(
        weekly_closes(read_table(spark, data_dir, DAILY_BARS))
    )


def _load_scores_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_history(
        create_scratch_warehouse(spark, data_dir),
        _load_closes_with_returns(spark, data_dir),
    )


def reward_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-week forward returns by decile of each week's ranking."""
    return factors.compute_decile_returns(_load_scores_with_returns(spark, data_dir))


def factor_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly rank correlation of each risk and reward factor with one-week forward returns."""
    return factors.compute_rank_correlations(_load_scores_with_returns(spark, data_dir))


def reward_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the reward weights, reporting the one-week forward returns of the top five picks."""
    return factors.grid_search_weights(
        with_reward(_load_closes_with_returns(spark, data_dir))
    )


def calibrate_norm_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose normalization bounds for each risk feature from its approximate 5th and 95th percentiles."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return propose_bounds(
        *map(warehouse.read, (DAILY_BARS, FUNDAMENTALS, NORM_BOUNDS)),
        resolve_as_of(warehouse)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of correlated symbols within each sector that represent the same exposure."""
    return comovement.find_comovement_groups(
        read_table(spark, data_dir, DAILY_BARS), read_table(spark, data_dir, SYMBOLS)
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated stock pairs across the whole market using an approximate search."""
    return comovement.find_correlated_pairs(read_table(spark, data_dir, DAILY_BARS))


def learn_reward_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each reward factor's weight for predicting the next week's return, training on earlier weeks only."""
    return reward_weights.learn_reward_weights(
        create_scratch_warehouse(spark, data_dir)
    )


def learn_target_hit(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return holdout plans with their predicted probability of reaching the first target."""
    return target_hit.learn_target_hit(
        create_scratch_warehouse(spark, data_dir), holdout_from
    )


def learn_range_forecast(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return holdout weeks with the forecast of next week's daily range, the ATR and the actual range."""
    return range_forecast.learn_range_forecast(
        create_scratch_warehouse(spark, data_dir), holdout_from
    )


def learn_symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by their typical risk and reward factors."""
    return segments.learn_symbol_segments(create_scratch_warehouse(spark, data_dir))


def learn_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's sector from its price behaviour and return it with the stored sector."""
    return sectors.learn_missing_sectors(create_scratch_warehouse(spark, data_dir))
