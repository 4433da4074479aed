"""Queries for warehouse setup and ingestion of landed responses."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import fetch_queue, loading, prices, setup, symbols
from tickerloom.market import INDEX_SYMBOL
from tickerloom.operators import fetches
from tickerloom.operators.browsing import browse
from tickerloom.queries.inputs import (
    RUN_DATE,
    RUN_TIME,
    generate_scratch_database_name,
    create_scratch_warehouse,
)
from tickerloom.session import generate_scratch_path
from tickerloom.sources.files import table_path
from tickerloom.sources.responses import read_responses
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    RAW_FUNDAMENTALS,
    RAW_LISTINGS,
    RAW_PRICES,
    STORED_TABLES,
    SYMBOLS,
)
from tickerloom.sources.warehouse import read_table


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and seed a warehouse, and return its tables and views with their row counts."""
    return setup.init_warehouse(
        create_scratch_warehouse(spark, sized_for=data_dir),
        data_dir,
        database=generate_scratch_database_name(),
    )


def load_with_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored tables into an empty warehouse and count loaded and rejected rows per table and symbol."""
    source_dfs = {table: read_table(spark, data_dir, table) for table in STORED_TABLES}
    return loading.load_tables(
        create_scratch_warehouse(spark, sized_for=data_dir), source_dfs
    )


def sync_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed listings into the symbol table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    symbols.sync_symbols(warehouse, read_responses(spark, data_dir, RAW_LISTINGS))
    return warehouse.read(SYMBOLS)


def sync_fundamentals(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the weekly sync and return every symbol with its fundamentals document."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    listings, fundamentals = (
        read_responses(spark, data_dir, table)
        for table in (RAW_LISTINGS, RAW_FUNDAMENTALS)
    )
    symbols.sync_fundamentals(warehouse, listings, fundamentals, now)
    return warehouse.read(SYMBOLS).join(warehouse.read(FUNDAMENTALS), "symbol", "left")


def browse_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored symbols, numbered in price fetch order."""
    return browse(read_table(spark, data_dir, SYMBOLS))


def symbol_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each symbol's name and sector."""
    warehouse = create_scratch_warehouse(spark)
    symbols.record_symbol_versions(
        warehouse, read_responses(spark, data_dir, RAW_LISTINGS)
    )
    return warehouse.read(symbols.SYMBOL_VERSIONS)


def quarterly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarterly financials from all fundamentals documents, identifying restated periods."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    symbols.record_quarterly_financials(
        warehouse, read_responses(spark, data_dir, RAW_FUNDAMENTALS)
    )
    return warehouse.read(symbols.QUARTERLY_FINANCIALS)


def publish_fetch_queue(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the index date range and intraday sessions still pending for the fetch client."""
    return fetch_queue.publish_fetch_queue(
        create_scratch_warehouse(spark, data_dir), data_dir, as_of
    )


def request_manifest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the pending intraday and fundamentals requests in numbered batches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    symbols.publish_requests(
        warehouse, read_responses(spark, data_dir, RAW_LISTINGS), as_of
    )
    return warehouse.read(symbols.REQUEST_MANIFEST)


def ingest_ranges(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the date range still to be fetched for each symbol."""
    return fetches.compute_ingest_ranges(
        read_table(spark, data_dir, DAILY_BARS),
        read_table(spark, data_dir, SYMBOLS),
        as_of,
    )


def ingest_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up and upsert landed intraday sessions, and return the daily bars with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    bars_before = warehouse.read(DAILY_BARS)
    upserted = prices.ingest_intraday(
        warehouse, read_responses(spark, data_dir, RAW_PRICES)
    )
    return prices.with_merge_action(warehouse.read(DAILY_BARS), bars_before, upserted)


def ingest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed index bars and return all index bars with their merge action and the next fetch start date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    is_index = f"symbol = '{INDEX_SYMBOL}'"
    bars_before = warehouse.read(DAILY_BARS).filter(is_index)
    upserted = prices.ingest_index(
        warehouse, read_responses(spark, data_dir, RAW_PRICES)
    )
    bars_after = warehouse.read(DAILY_BARS).filter(is_index)
    next_fetch_date = bars_after.selectExpr("max(date) + 1").scalar()
    return prices.with_merge_action(bars_after, bars_before, upserted).withColumn(
        "next_from", next_fetch_date
    )


def backfill_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the landed daily bars that extend each symbol's history."""
    return prices.backfill_daily_bars(
        create_scratch_warehouse(spark, data_dir),
        read_responses(spark, data_dir, RAW_PRICES),
    )


def rebuild_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and rebuild a copy of the price table from all landed responses, returning each bar with its lineage."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.replace(DAILY_BARS, warehouse.read(DAILY_BARS))
    return prices.rebuild_daily_bars(
        warehouse, read_responses(spark, data_dir, RAW_PRICES)
    )


def unpack_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the typed archive of five-minute bars from responses landed as JSON files."""
    landing_dir = generate_scratch_path(spark, "landing")
    json_prices_table = replace(RAW_PRICES, format="json")
    read_responses(spark, data_dir, RAW_PRICES).write.json(
        table_path(landing_dir, json_prices_table)
    )
    warehouse = create_scratch_warehouse(spark)
    prices.archive_intraday_bars(
        warehouse, read_table(spark, landing_dir, json_prices_table)
    )
    return warehouse.read(prices.INTRADAY_ARCHIVE)
