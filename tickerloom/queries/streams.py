"""Queries that replay a full export through a streaming job in micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.landed import BAR_LINEAGE
from tickerloom.jobs.prices import BAR_KEY
from tickerloom.queries.inputs import create_scratch_warehouse
from tickerloom.sources.tables import (
    DAILY_BARS,
    INTRADAY_BARS,
    RAW_PRICES,
    TRADES,
    Table,
)
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming import feed, plans, prices
from tickerloom.streaming.runner import StreamingJob, replay

# Sort columns that reproduce the arrival order of each table's rows.
_ARRIVAL_ORDER = {
    INTRADAY_BARS: ["received_at", "msg_id"],
    DAILY_BARS: ["date", "symbol"],
    TRADES: ["id"],
    RAW_PRICES: ["fetched_at", "response_id"],
}


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: StreamingJob, *sources: Table
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    job(
        warehouse,
        *[replay(spark, data_dir, table, _ARRIVAL_ORDER[table]) for table in sources]
    ).awaitTermination()
    return warehouse


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into daily bars, handling duplicates, corrections and late messages."""
    return _run_stream_to_completion(
        spark, data_dir, feed.stream_daily_bars, INTRADAY_BARS
    ).read(feed.LIVE_DAILY_BARS)


def stream_intraday_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advances and declines per sector for each five-minute window of the live feed."""
    return _run_stream_to_completion(
        spark, data_dir, feed.stream_intraday_breadth, INTRADAY_BARS
    ).read(feed.SLOT_BREADTH)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's feed bars into contiguous runs, separated by periods with no data."""
    return _run_stream_to_completion(
        spark, data_dir, feed.stream_feed_runs, INTRADAY_BARS
    ).read(feed.FEED_RUNS)


def stream_fill_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each trade's entry price was within the range traded at that time."""
    return (
        _run_stream_to_completion(
            spark, data_dir, feed.stream_fill_checks, TRADES, INTRADAY_BARS
        )
        .read(feed.FILL_CHECKS)
        .drop("ts_open")
    )


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw price files and return the daily bars, with the source response ID of each upserted bar."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, prices.stream_upsert_bars, RAW_PRICES
    )
    lineage = warehouse.read(BAR_LINEAGE).select(*BAR_KEY, "response_id")
    return warehouse.read(DAILY_BARS).join(lineage, BAR_KEY, "left")


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest indicators and reward score, updated as daily bars arrive."""
    return _run_stream_to_completion(
        spark, data_dir, prices.stream_latest_scores, DAILY_BARS
    ).read(prices.LATEST_SCORES)


def stream_plan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each incoming daily bar relative to that week's plan."""
    return _run_stream_to_completion(
        spark, data_dir, plans.stream_plan_status, DAILY_BARS
    ).read(plans.PLAN_STATUS)


def stream_plan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per plan and price level reached in the live feed."""
    return _run_stream_to_completion(
        spark, data_dir, plans.stream_plan_alerts, INTRADAY_BARS
    ).read(plans.PLAN_ALERTS)


def stream_plan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's trade count and mean realised R-multiple, updated as trades are logged."""
    return _run_stream_to_completion(
        spark, data_dir, plans.stream_plan_results, TRADES
    ).read(plans.PLAN_RESULTS)
