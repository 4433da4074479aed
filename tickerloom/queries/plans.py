"""Queries for plan generation, tracking and reporting, and for the morning and market-close runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import planning, reports, runs, scores
from tickerloom.jobs.common import resolve_as_of
from tickerloom.operators.ranking import compute_ranking, select_top_picks
from tickerloom.plans import commentary, digests, sizing, status
from tickerloom.queries.inputs import RUN_TIME, create_scratch_warehouse
from tickerloom.research import backtests
from tickerloom.sources.tables import DAILY_BARS, PLANS, RAW_REPLIES
from tickerloom.sources.warehouse import read_table


def weekly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's top five symbols with their price levels and position sizes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    as_of = resolve_as_of(warehouse)
    scores.weekly_scores(warehouse, as_of)
    return planning.weekly_plan(warehouse, as_of).drop("ref_close")


def publish_weekly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's picks with their prompt and the plan message built from the week's landed model reply."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    as_of = resolve_as_of(warehouse)
    scores.weekly_scores(warehouse, as_of)
    return planning.publish_weekly_plan(
        warehouse, read_table(spark, data_dir, RAW_REPLIES), as_of
    )


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sized top-five plan for every historical week."""
    return sizing.build_sized_plans(
        select_top_picks(
            scores.score_history(create_scratch_warehouse(spark, data_dir))
        )
    )


def plan_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each week's top-five plan against the following week's prices."""
    return status.walk_forward(
        plan_history(spark, data_dir), read_table(spark, data_dir, DAILY_BARS)
    )


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly top-five plans, returning equity and drawdown with the index as a benchmark."""
    return backtests.backtest_strategy(
        plan_history(spark, data_dir), read_table(spark, data_dir, DAILY_BARS)
    )


def stop_target_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search stop and target distances over every symbol and week, grouped by risk bucket."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return backtests.grid_search_stop_target(
        scores.score_history(warehouse), warehouse.read(DAILY_BARS)
    )


def browse_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored plans joined to their week's scores, numbered from the latest week."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return sizing.join_plans_with_scores(
        warehouse.read(PLANS), compute_ranking(scores.score_history(warehouse))
    )


def plan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored plan's status on each trading day of its week."""
    return status.plan_status(
        read_table(spark, data_dir, DAILY_BARS), read_table(spark, data_dir, PLANS)
    )


def plan_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored plan's entry date and the first target or stop hit after entry."""
    return status.plan_lifecycle(
        read_table(spark, data_dir, PLANS), read_table(spark, data_dir, DAILY_BARS)
    )


def eod_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest end-of-day status report for the week's plans and return the stored result."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reports.eod_report(warehouse, read_table(spark, data_dir, RAW_REPLIES))
    return warehouse.read(reports.EOD_REPORT)


def eod_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text digest of plan statuses for each trading date."""
    return reports.publish_eod_digests(
        create_scratch_warehouse(spark), plan_status_history(spark, data_dir)
    )


def plan_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text digest of each week's top-five plan."""
    return reports.publish_plan_digests(
        create_scratch_warehouse(spark), plan_history(spark, data_dir)
    )


def commentary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LLM commentary prompt for each daily and weekly digest."""
    daily_digests = digests.eod_digests(plan_status_history(spark, data_dir))
    return commentary.commentary_prompts(
        daily_digests, digests.plan_digests(plan_history(spark, data_dir))
    )


def compose_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chat messages from the landed model replies and return the outbox."""
    warehouse = create_scratch_warehouse(spark)
    reports.publish_messages(warehouse, read_table(spark, data_dir, RAW_REPLIES))
    return warehouse.read(reports.OUTBOX)


def daily_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all market-close jobs and return each symbol's latest bar, scores, rank and plan status."""
    return runs.daily_close_run(
        create_scratch_warehouse(spark, data_dir), landing=data_dir
    )


def morning_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Bootstrap scores, run all pre-market jobs and return the week's plans."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    as_of = resolve_as_of(warehouse)
    scores.bootstrap_scores(warehouse, as_of)
    return runs.morning_run(warehouse, data_dir, as_of, now)


def catch_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run planning and close jobs for each day since the last stored bar; return daily bars, scores, statuses and picks."""
    return runs.catch_up_run(
        create_scratch_warehouse(spark, data_dir), landing=data_dir
    )
