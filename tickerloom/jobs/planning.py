"""Build the weekly plan and retune the risk weights from stored scores."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tickerloom.functions.dates import market_midnight, get_week_start
from tickerloom.jobs.common import resolve_as_of, upsert_stamped
from tickerloom.jobs.recent import bars_for_scoring
from tickerloom.jobs.reports import PLAN_DIGESTS, publish_plan_message
from tickerloom.operators.bars import without_symbols
from tickerloom.operators.calendar import get_span_bounds
from tickerloom.operators.ranking import join_risk_reward, select_top_picks
from tickerloom.plans.digests import plan_digests
from tickerloom.plans.outcomes import compute_trade_outcomes
from tickerloom.plans.sizing import (
    DEFAULT_NOTES,
    DEFAULT_THESIS,
    Account,
    build_sized_plans,
    with_last_prices,
)
from tickerloom.plans.tuning import retune
from tickerloom.session import materialize, create_parameter_df, run_concurrently
from tickerloom.sources.tables import (
    DAILY_BARS,
    PLANS,
    REWARD_SCORES,
    RISK_SCORES,
    RISK_WEIGHTS,
    TRADES,
    Table,
)
from tickerloom.sources.warehouse import Warehouse


def weekly_plan(
    warehouse: Warehouse,
    as_of: date | None = None,
    account: Account = Account(),
    exclude_symbols: Sequence[str] = (),
) -> DataFrame:
    """Build plans for the top five symbols in the week of ``as_of``, store them with their digest, and return them.

    Existing plans are never deleted, so rerunning a week with updated scores can leave more than five.
    """
    as_of = resolve_as_of(warehouse, as_of)
    week_bounds = get_span_bounds("this_week", as_of)
    scores = join_risk_reward(
        warehouse.read_between(RISK_SCORES, *week_bounds),
        warehouse.read_between(REWARD_SCORES, *week_bounds),
    )
    top_picks = broadcast(
        materialize(select_top_picks(without_symbols(scores, exclude_symbols)))
    )
    plans = build_sized_plans(
        with_last_prices(top_picks, bars_for_scoring(warehouse, as_of)), account
    )
    plans = materialize(
        plans.withColumns({"thesis": lit(DEFAULT_THESIS), "notes": lit(DEFAULT_NOTES)})
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(PLANS, plans),
        lambda: warehouse.refresh_period(
            PLAN_DIGESTS, plan_digests(plans), get_week_start(as_of)
        ),
    )
    return plans.coalesce(1).sortWithinPartitions("rr_rank")


def publish_weekly_plan(
    warehouse: Warehouse,
    replies: DataFrame,
    as_of: date | None = None,
    account: Account = Account(),
    exclude_symbols: Sequence[str] = (),
) -> DataFrame:
    """Build the weekly plan, write its commentary prompt, and publish the plan message from the received reply."""
    as_of = resolve_as_of(warehouse, as_of)
    return publish_plan_message(
        warehouse,
        weekly_plan(warehouse, as_of, account, exclude_symbols),
        replies,
        as_of,
    )


def retune_weights(
    warehouse: Warehouse,
    as_of: date | None = None,
    now: datetime | None = None,
    log: Table = TRADES,
) -> DataFrame:
    """Derive next week's risk weights from last week's outcomes, then upsert and return the single row.

    Pass the cleaned trades table as ``log`` to use it instead of the manually entered trade log.
    """
    as_of = resolve_as_of(warehouse, as_of)
    monday, sunday = get_span_bounds("last_week", as_of)
    plans, bars, risk_scores = (
        warehouse.read_between(table, monday, sunday)
        for table in (PLANS, DAILY_BARS, RISK_SCORES)
    )
    trades = warehouse.read(log).filter(
        col("ts_open").between(market_midnight(monday), market_midnight(sunday))
    )
    # Add a placeholder outcome so that a week without plans still gets a row of default weights.
    placeholder_df = create_parameter_df(
        warehouse.spark, [(monday,)], "week_start date"
    )
    outcomes = compute_trade_outcomes(plans, trades, bars).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    weights = materialize(retune(outcomes, risk_scores))
    upsert_stamped(warehouse, RISK_WEIGHTS, weights, now)
    return weights
