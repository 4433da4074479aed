"""Compute and store weekly risk and reward scores, for a single date or the full history."""

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.dates import date_literal, get_week_start
from tickerloom.jobs.common import read_bars_as_of, resolve_as_of
from tickerloom.jobs.recent import bars_for_scoring
from tickerloom.operators.breadth import with_sector_strength
from tickerloom.operators.calendar import get_span_bounds
from tickerloom.operators.config import pin_config
from tickerloom.operators.indicators import latest_closes, weekly_closes
from tickerloom.operators.ordering import first_per_key
from tickerloom.operators.ranking import with_scores
from tickerloom.operators.reward import to_reward_rows, with_reward
from tickerloom.operators.risk import to_risk_rows, with_risk
from tickerloom.session import materialize, run_concurrently
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    INDICATORS,
    NORM_BOUNDS,
    REWARD_SCORES,
    RISK_SCORES,
    RISK_WEIGHTS,
    ROTATION,
    SYMBOLS,
)
from tickerloom.sources.warehouse import Warehouse


def score_history(warehouse: Warehouse, closes: DataFrame | None = None) -> DataFrame:
    """Compute risk and reward scores for weekly closes (all by default), using point-in-time configuration."""
    if closes is None:
        closes = weekly_closes(warehouse.read(DAILY_BARS))
    return with_scores(
        closes, *map(warehouse.read, (FUNDAMENTALS, RISK_WEIGHTS, NORM_BOUNDS))
    )


def with_stored_beta(warehouse: Warehouse, closes: DataFrame) -> DataFrame:
    """Left-join the stored ``beta_1y`` to each close, reading only matching partitions and shuffling only matching rows.

    ``closes`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    if not warehouse.exists(INDICATORS):
        return derive_columns(closes, beta_1y="CAST(NULL AS double)")
    betas = warehouse.read_matching(INDICATORS, closes).filter("beta_1y IS NOT NULL")
    return closes.join(
        betas.select(*INDICATORS.key, "beta_1y"), list(INDICATORS.key), "left"
    )


def _compute_current_risk(
    warehouse: Warehouse, closes: DataFrame, as_of: date
) -> DataFrame:
    weights, bounds = (
        pin_config(warehouse.read(table), as_of)
        for table in (RISK_WEIGHTS, NORM_BOUNDS)
    )
    return to_risk_rows(
        with_risk(
            with_stored_beta(warehouse, closes),
            warehouse.read(FUNDAMENTALS),
            weights,
            bounds,
        )
    )


def weekly_risk(
    warehouse: Warehouse, as_of: date | None = None, closes: DataFrame | None = None
) -> None:
    """Upsert the risk score of each symbol's latest bar under that bar's week, using the ``as_of`` configuration.

    Beta defaults to 1 if none is stored for the bar. Pass ``closes`` to reuse indicators already
    computed for the latest bars.
    """
    as_of = resolve_as_of(warehouse, as_of)
    if closes is None:
        closes = latest_closes(bars_for_scoring(warehouse, as_of))
        closes = materialize(closes) if warehouse.exists(INDICATORS) else closes
    warehouse.upsert(RISK_SCORES, _compute_current_risk(warehouse, closes, as_of))


def weekly_reward(
    warehouse: Warehouse,
    as_of: date | None = None,
    rate_sectors: bool = False,
    as_written: bool = False,
    closes: DataFrame | None = None,
) -> None:
    """Upsert the reward score of each symbol's latest bar, or of ``closes``, under that bar's week.

    Sectors are treated as neutral unless ``rate_sectors`` is set, which derives their strength from the rotation table.
    """
    if closes is None:
        closes = latest_closes(
            bars_for_scoring(warehouse, resolve_as_of(warehouse, as_of))
        )
    if rate_sectors:
        closes = with_sector_strength(
            closes, warehouse.read(ROTATION), warehouse.read(SYMBOLS)
        )
    warehouse.upsert(
        REWARD_SCORES, to_reward_rows(with_reward(closes, as_written=as_written))
    )


def weekly_scores(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Compute and store the ``weekly_risk`` and ``weekly_reward`` scores in a single pass over the bars."""
    as_of = resolve_as_of(warehouse, as_of)
    closes = materialize(latest_closes(bars_for_scoring(warehouse, as_of)))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            RISK_SCORES, _compute_current_risk(warehouse, closes, as_of)
        ),
        lambda: warehouse.upsert(REWARD_SCORES, to_reward_rows(with_reward(closes))),
    )


def backfill_risk(warehouse: Warehouse) -> DataFrame:
    """Upsert and return risk scores for all symbols and weeks."""
    history = materialize(to_risk_rows(score_history(warehouse)))
    warehouse.upsert(RISK_SCORES, history)
    return history


def backfill_reward(warehouse: Warehouse) -> DataFrame:
    """Upsert and return reward scores for all symbols and weeks."""
    history = materialize(
        to_reward_rows(with_reward(weekly_closes(warehouse.read(DAILY_BARS))))
    )
    warehouse.upsert(REWARD_SCORES, history)
    return history


def rescore_risk_from(warehouse: Warehouse, start_date: date) -> None:
    """Recompute and upsert risk scores for weekly closes from ``start_date`` on, e.g. after a configuration change."""
    closes = weekly_closes(warehouse.read(DAILY_BARS)).filter(
        f"date >= {date_literal(start_date)}"
    )
    warehouse.upsert(RISK_SCORES, to_risk_rows(score_history(warehouse, closes)))


def backfill_last_weeks_risk(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Backfill only the week of risk scores needed to retune the weights on ``as_of``."""
    monday, sunday = get_span_bounds("last_week", resolve_as_of(warehouse, as_of))
    closes = latest_closes(bars_for_scoring(warehouse, sunday)).filter(
        f"week_start = {date_literal(monday)}"
    )
    warehouse.upsert(RISK_SCORES, to_risk_rows(score_history(warehouse, closes)))


def bootstrap_scores(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Load a new warehouse with the full risk history and both scores for each symbol's latest bar, in one pass.

    Where historical and current risk scores overlap, the week of ``as_of`` uses that date's configuration,
    as in ``weekly_risk``, and earlier weeks use the configuration in effect at the time.
    """
    as_of = resolve_as_of(warehouse, as_of)
    closes = weekly_closes(read_bars_as_of(warehouse, as_of))
    closes = materialize(
        derive_columns(closes, is_latest="date = max(date) OVER (PARTITION BY symbol)")
    )
    latest_df = closes.filter("is_latest")
    historical_risk = derive_columns(
        to_risk_rows(score_history(warehouse, closes)), preference="1"
    )
    is_current_week = f"week_start = {date_literal(get_week_start(as_of))}"
    current_risk = derive_columns(
        _compute_current_risk(warehouse, latest_df, as_of),
        preference=f"if({is_current_week}, 0, 2)",
    )
    risk_scores = first_per_key(
        historical_risk.unionByName(current_risk), RISK_SCORES.key, "preference"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(RISK_SCORES, risk_scores),
        lambda: warehouse.upsert(REWARD_SCORES, to_reward_rows(with_reward(latest_df))),
    )
