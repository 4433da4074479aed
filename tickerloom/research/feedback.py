"""Replay the feedback loop in which tuned weights determine the picks used to tune later weights.

A week's picks are traded a week later and set the weights two weeks after that. Instead of running one
job per week, a fixed-point iteration replays all pending weeks with their estimated weights and updates
the estimates. All weeks before the first change are then final, as are the three weeks starting at it.
Risk only breaks ties in reward, so the full history usually converges in a few iterations.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import get_week_start
from tickerloom.operators.config import (
    BOUND_COLUMNS,
    DEFAULT_WEIGHTS,
    RISK_FEATURES,
    WEIGHT_COLUMNS,
    with_effective_config,
)
from tickerloom.operators.indicators import weekly_closes
from tickerloom.operators.ranking import select_top_picks
from tickerloom.operators.reward import with_reward
from tickerloom.operators.risk import rescore_risk, with_risk_features, with_risk_norms
from tickerloom.plans.outcomes import compute_trade_outcomes
from tickerloom.plans.sizing import (
    PRICE_LEVEL_EXPRS,
    PLAN_KEY,
    Account,
    with_price_levels,
    with_position_size,
)
from tickerloom.plans.tuning import (
    DAYS_UNTIL_EFFECTIVE,
    NO_DATA,
    compute_factor_correlations,
    compute_tuned_weights,
    with_weekly_risk_norms,
)
from tickerloom.research.factors import filter_pick_candidates
from tickerloom.session import materialize, create_parameter_df
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    NORM_BOUNDS,
    TRADES,
    Table,
    double_columns_ddl,
)
from tickerloom.sources.warehouse import Warehouse

REPLAYED_WEIGHTS = Table(
    "replayed_risk_weights",
    f"week_start date, {double_columns_ddl(*WEIGHT_COLUMNS)}, note string, n_samples bigint",
    ("week_start",),
)

# Maps week_start to the remaining columns of its REPLAYED_WEIGHTS row.
WeightSchedule = dict[date, tuple]

_DEFAULT_SCHEDULE_ENTRY = (*DEFAULT_WEIGHTS.values(), NO_DATA, 0)
_TRADE_WEEK_EXPR = "week_start + 7 AS week_start"
_FEEDBACK_DELAY = timedelta(days=7 + DAYS_UNTIL_EFFECTIVE)


def _list_week_starts(bars: DataFrame) -> list[date]:
    min_date, max_date = bars.selectExpr("min(date)", "max(date)").first()
    if min_date is None:
        return []
    return [
        get_week_start(min_date) + timedelta(days=offset)
        for offset in range(0, (max_date - get_week_start(min_date)).days + 1, 7)
    ]


def _build_candidates_and_outcomes(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Precompute the pick candidates and their trade outcomes, which do not depend on the weights."""
    bars = warehouse.read(DAILY_BARS)
    features = with_risk_features(
        with_reward(weekly_closes(bars)), warehouse.read(FUNDAMENTALS)
    )
    features = with_effective_config(
        features, warehouse.read(NORM_BOUNDS), BOUND_COLUMNS
    )
    features = materialize(
        features.selectExpr(
            *PLAN_KEY, "close", "atr_14", "reward_score", *RISK_FEATURES, *BOUND_COLUMNS
        )
    )
    candidates = materialize(
        filter_pick_candidates(features, "reward_score", "reward_score")
    )
    plans = with_price_levels(candidates).selectExpr(
        "symbol", _TRADE_WEEK_EXPR, *PRICE_LEVEL_EXPRS
    )
    outcomes = with_weekly_risk_norms(
        compute_trade_outcomes(plans, warehouse.read(TRADES), bars),
        with_risk_norms(features),
    )
    return candidates, materialize(outcomes)


def _schedule_to_df(df: DataFrame, schedule: WeightSchedule) -> DataFrame:
    return create_parameter_df(
        df.sparkSession,
        [(week, *row) for week, row in schedule.items()],
        REPLAYED_WEIGHTS.ddl,
    )


def _df_to_schedule(weights: DataFrame) -> WeightSchedule:
    return {week: tuple(row) for week, *row in weights.collect()}


def _build_plans(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    return with_price_levels(
        select_top_picks(
            rescore_risk(candidates.join(broadcast(weights), "week_start"))
        )
    )


def _retune_schedule(
    candidates: DataFrame, outcomes: DataFrame, schedule: WeightSchedule
) -> WeightSchedule:
    """Plan each week with its scheduled weights and return the tuned weights effective three weeks later."""
    picks = _build_plans(candidates, _schedule_to_df(candidates, schedule)).selectExpr(
        "symbol", _TRADE_WEEK_EXPR
    )
    tuned_weights = compute_tuned_weights(
        compute_factor_correlations(
            outcomes.join(broadcast(picks), PLAN_KEY, "left_semi")
        )
    )
    return _df_to_schedule(
        tuned_weights.selectExpr("effective_from", *WEIGHT_COLUMNS, "note", "n_samples")
    )


def replay_feedback_loop(
    warehouse: Warehouse, account: Account = Account()
) -> DataFrame:
    """Return each week's replayed weights and picks. Finalized weeks are persisted so a rerun resumes after them."""
    candidates, outcomes = _build_candidates_and_outcomes(warehouse)
    finalized = _df_to_schedule(warehouse.read(REPLAYED_WEIGHTS))
    pending = {
        week: _DEFAULT_SCHEDULE_ENTRY
        for week in _list_week_starts(warehouse.read(DAILY_BARS))
        if week not in finalized
    }

    while pending:
        input_schedule = {
            week: row
            for week, row in (finalized | pending).items()
            if week + _FEEDBACK_DELAY in pending
        }
        retuned = _retune_schedule(candidates, outcomes, input_schedule)
        updated = {week: retuned.get(week, _DEFAULT_SCHEDULE_ENTRY) for week in pending}
        changed_weeks = [week for week in pending if updated[week] != pending[week]]
        first_pending_week = (
            min(changed_weeks) + _FEEDBACK_DELAY if changed_weeks else date.max
        )
        finalized |= {
            week: row for week, row in updated.items() if week < first_pending_week
        }
        pending = {
            week: row for week, row in updated.items() if week >= first_pending_week
        }
        warehouse.replace(
            REPLAYED_WEIGHTS, _schedule_to_df(candidates, finalized).coalesce(1)
        )

    weights = warehouse.read(REPLAYED_WEIGHTS)
    picks = aggregate_by(
        with_position_size(_build_plans(candidates, weights), account),
        ["week_start"],
        picks="array_join(sort_array(collect_list(struct(rr_rank, symbol))).symbol, ',')",
        total_size="sum(position_sz)",
    )
    weekly_results = weights.join(picks, "week_start", "left")
    return derive_columns(
        weekly_results,
        picks="coalesce(picks, '')",
        total_size="coalesce(total_size, 0)",
    )
