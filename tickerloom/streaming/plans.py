"""Streaming jobs that update plan statuses, alerts and results from bars, messages and trades.

Plans are reloaded for every micro-batch, so a running stream picks up each week's new plans.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import market_date, week_start
from tickerloom.plans.outcomes import plan_results, compute_realised_r
from tickerloom.plans.status import level_touches, plan_status
from tickerloom.sources.merge import keep_first
from tickerloom.sources.tables import PLANS, Table, partition_by_day, partition_by_month
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import start

PLAN_STATUS = Table(
    "live_plan_status",
    "symbol string, date date, week_start date, status string, pct_day double",
    key=("symbol", "date"),
    filing=partition_by_month("date"),
)
PLAN_ALERTS = Table(
    "live_plan_alerts",
    "symbol string, week_start date, alert string, msg_id bigint, ts timestamp, received_at timestamp",
    key=("symbol", "week_start", "alert"),
    filing=partition_by_day("week_start"),
)
PLAN_RESULTS = Table(
    "live_plan_results",
    "symbol string, week_start date, n_trades bigint, n_realised bigint, n_wins bigint, mean_r double",
    key=PLANS.key,
    filing=PLANS.filing,
)

_PLANNED_TRADES_STATE = Table(
    "state_plan_results_trades",
    "symbol string, week_start date, id bigint, r double",
    ("id",),
    PLANS.filing,
)


def _read_plans_for_batch(
    warehouse: Warehouse, batch_df: DataFrame, date_expr: str
) -> DataFrame:
    """Read plans only for the batch's periods, so that the cost does not grow with the history."""
    weeks_df = batch_df.selectExpr(f"{week_start(date_expr)} AS week_start").dropna()
    return warehouse.read(PLANS, warehouse.periods_of(PLANS, weeks_df))


def stream_plan_status(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the status of each incoming daily bar that has a plan, deduplicated by symbol and date."""

    def process_batch(batch_df: DataFrame) -> None:
        statuses_df = plan_status(
            batch_df, _read_plans_for_batch(warehouse, batch_df, "date")
        )
        warehouse.upsert(PLAN_STATUS, statuses_df.dropDuplicates(list(PLAN_STATUS.key)))

    return start(bars, warehouse, "plan_status", process_batch, every)


def stream_plan_alerts(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store one alert per plan and price level, from the first message to touch it. Alerts are never retracted."""

    def process_batch(batch_df: DataFrame) -> None:
        alerts_df = level_touches(
            batch_df, _read_plans_for_batch(warehouse, batch_df, market_date("ts"))
        )
        warehouse.upsert(PLAN_ALERTS, alerts_df, keep_first("received_at, msg_id"))

    return start(messages, warehouse, "plan_alerts", process_batch, every)


def stream_plan_results(
    warehouse: Warehouse, trades: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each plan's trade count and mean realised R. Redelivered trades are deduplicated by ID."""

    def process_batch(batch_df: DataFrame) -> None:
        planned_trades_df = compute_realised_r(
            batch_df.dropDuplicates(["id"]),
            _read_plans_for_batch(warehouse, batch_df, market_date("ts_open")),
        )
        periods = warehouse.upsert(_PLANNED_TRADES_STATE, planned_trades_df)
        warehouse.replace_periods(
            PLAN_RESULTS, plan_results(warehouse.read(_PLANNED_TRADES_STATE, periods))
        )

    return start(trades, warehouse, "plan_results", process_batch, every)
