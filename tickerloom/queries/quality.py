"""Data quality queries for the stored tables and vendor feeds."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import backups, integrity, prices, repair, setup
from tickerloom.jobs.common import resolve_as_of
from tickerloom.operators.feed import aggregate_daily_bars, deduplicate_bars
from tickerloom.quality import deliveries, history, tables
from tickerloom.queries.inputs import (
    RUN_TIME,
    generate_scratch_database_name,
    create_scratch_warehouse,
)
from tickerloom.research.estimates import estimate_feed_delay
from tickerloom.session import run_concurrently, generate_scratch_path
from tickerloom.sources.prices import get_latest_bars, parse_session_bars
from tickerloom.sources.responses import read_responses
from tickerloom.sources.tables import (
    DAILY_BARS,
    INTRADAY_BARS,
    RAW_FUNDAMENTALS,
    RAW_LISTINGS,
    RAW_PRICES,
    SYMBOLS,
)
from tickerloom.sources.warehouse import read_table


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct symbol count and latest date of each stored table."""
    return tables.table_stats(
        integrity.stored_tables(create_scratch_warehouse(spark, data_dir))
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key and not-null constraint violations in the stored tables and the incoming feed."""
    return integrity.check_constraints(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, INTRADAY_BARS),
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history coverage of each symbol."""
    return history.compute_symbol_coverage(read_table(spark, data_dir, DAILY_BARS))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed symbols whose prices are missing or end before the latest week."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return history.find_stale_symbols(
        warehouse.read(SYMBOLS), warehouse.read(DAILY_BARS), resolve_as_of(warehouse)
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars that would distort the indicators, with the issues found in each."""
    return history.find_bar_issues(read_table(spark, data_dir, DAILY_BARS))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each symbol's history as date ranges to backfill."""
    return history.find_missing_sessions(read_table(spark, data_dir, DAILY_BARS))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, empty, failed and malformed vendor responses per source and date."""
    raw_responses = (
        read_responses(spark, data_dir, table)
        for table in (RAW_PRICES, RAW_LISTINGS, RAW_FUNDAMENTALS)
    )
    return deliveries.response_health(*raw_responses)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bars from the live feed with those from polled responses."""
    feed_bars = aggregate_daily_bars(
        deduplicate_bars(read_table(spark, data_dir, INTRADAY_BARS))
    )
    polled_bars = get_latest_bars(
        parse_session_bars(read_responses(spark, data_dir, RAW_PRICES))
    )
    return deliveries.reconcile_feed(feed_bars, polled_bars)


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed message latency per day, to help choose a streaming watermark."""
    return estimate_feed_delay(read_table(spark, data_dir, INTRADAY_BARS))


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up a loaded warehouse in both formats, restore each to a new warehouse, and return column statistics."""
    source = create_scratch_warehouse(spark, sized_for=data_dir)
    setup.create_tables(source, load_from=data_dir)
    backup = backups.back_up(source, generate_scratch_path(spark, "backups"), RUN_TIME)

    def restore_and_profile(backup_format: str) -> DataFrame:
        target = create_scratch_warehouse(spark, sized_for=data_dir)
        backups.restore(target, backup, backup_format, generate_scratch_database_name())
        return tables.column_stats(integrity.stored_tables(target)).selectExpr(
            f"'{backup_format}' AS form", "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *[
                partial(restore_and_profile, backup_format)
                for backup_format in backups.FORMS
            ],
        ),
    )


def repair_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new sessions, then report missing or stale rows in the derived tables before and after repair."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    repair.upsert_derived_tables(
        warehouse, repair.compute_derived_history(warehouse), RUN_TIME
    )
    prices.ingest_intraday(warehouse, read_responses(spark, data_dir, RAW_PRICES))
    return repair.repair_derived_tables(warehouse, RUN_TIME)
