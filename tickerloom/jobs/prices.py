"""Ingest raw price responses into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions import aggregate_by
from tickerloom.jobs.common import write_with_quarantine
from tickerloom.market import INDEX_SYMBOL, OHLCV_COLUMNS
from tickerloom.operators.fetches import with_high_water_mark
from tickerloom.session import (
    broadcast_if_small,
    materialize,
    collect_metrics,
    create_parameter_df,
)
from tickerloom.sources.merge import insert_missing
from tickerloom.sources.prices import (
    parse_five_minute_bars,
    parse_history_bars,
    parse_daily_bars,
    get_latest_bars,
    parse_session_bars,
)
from tickerloom.sources.responses import (
    INGESTION_ORDER,
    get_accepted_rows,
    reject_unknown_symbols,
)
from tickerloom.sources.tables import (
    DAILY_BARS,
    OHLCV_DDL,
    SYMBOLS,
    Table,
    partition_by_day,
)
from tickerloom.sources.warehouse import Warehouse

INTRADAY_ARCHIVE = Table(
    "archive_intraday_bars",
    f"response_id bigint, seq bigint, symbol string, fetch_date date, ts timestamp, {OHLCV_DDL}",
    key=("response_id", "seq"),
    filing=partition_by_day("fetch_date"),
)

BAR_KEY = list(DAILY_BARS.key)


def ingest_intraday(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert and return one daily bar per listed symbol and session, built from the latest valid response."""
    parsed_df = materialize(
        reject_unknown_symbols(parse_session_bars(responses), warehouse.read(SYMBOLS))
    )
    bars = get_latest_bars(parsed_df)
    write_with_quarantine(
        warehouse,
        "ingest_intraday",
        parsed_df,
        lambda: warehouse.upsert(DAILY_BARS, bars),
    )
    return bars


def register_index_symbol(
    warehouse: Warehouse, index_symbol: str = INDEX_SYMBOL
) -> None:
    """Insert the index into the symbol table if it is missing."""
    if not collect_metrics(
        warehouse.read(SYMBOLS).filter(col("symbol") == index_symbol), n="count(*)"
    )["n"]:
        warehouse.upsert(
            SYMBOLS,
            create_parameter_df(warehouse.spark, [(index_symbol,)], "symbol string"),
            insert_missing,
        )


def ingest_index(
    warehouse: Warehouse, responses: DataFrame, index_symbol: str = INDEX_SYMBOL
) -> DataFrame:
    """Upsert and return the index's daily bars, registering its symbol if needed."""
    parsed_df = materialize(
        parse_history_bars(responses.filter(col("symbol") == index_symbol))
    )
    bars = get_latest_bars(parsed_df)
    write_with_quarantine(
        warehouse,
        "ingest_index",
        parsed_df,
        lambda: register_index_symbol(warehouse, index_symbol),
        lambda: warehouse.upsert(DAILY_BARS, bars),
    )
    return bars


def with_merge_action(
    after_df: DataFrame, before_df: DataFrame, upserted_df: DataFrame
) -> DataFrame:
    """Add an ``action`` column that labels each bar of a merged table as 'inserted', 'updated' or 'kept'."""
    upserted_keys = broadcast_if_small(
        upserted_df.selectExpr(*BAR_KEY, "'inserted' AS if_new")
    )
    updated_keys = before_df.join(upserted_keys, BAR_KEY, "left_semi").selectExpr(
        *BAR_KEY, "'updated' AS if_stored"
    )
    joined_df = after_df.join(upserted_keys, BAR_KEY, "left").join(
        broadcast_if_small(updated_keys), BAR_KEY, "left"
    )
    return joined_df.selectExpr(
        *after_df.columns, "coalesce(if_stored, if_new, 'kept') AS action"
    )


def backfill_daily_bars(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert and return the daily bars after each symbol's high-water mark. Earlier gaps are not filled."""
    parsed_df = materialize(
        reject_unknown_symbols(
            parse_history_bars(responses), warehouse.read(SYMBOLS), allow_index=True
        )
    )
    new_bars = with_high_water_mark(
        get_latest_bars(parsed_df), warehouse.read(DAILY_BARS)
    ).filter("date > high_water")
    inserted_bars = materialize(new_bars.selectExpr(*DAILY_BARS.columns, "high_water"))
    write_with_quarantine(
        warehouse,
        "backfill_daily_bars",
        parsed_df,
        lambda: warehouse.upsert(DAILY_BARS, inserted_bars),
    )
    return inserted_bars


def rebuild_daily_bars(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Truncate and reload the daily bars table from all responses, and return each bar with its source response.

    The table is truncated only after the new bars have been materialized.
    """
    parsed_df = materialize(
        reject_unknown_symbols(
            parse_daily_bars(responses), warehouse.read(SYMBOLS), allow_index=True
        )
    )
    latest_bar_expr = f"max_by(struct({', '.join(OHLCV_COLUMNS)}, response_id, kind), {INGESTION_ORDER})"
    rebuilt_bars = aggregate_by(
        get_accepted_rows(parsed_df).distinct(),
        BAR_KEY,
        winner=latest_bar_expr,
        n_candidates="count(*)",
    )
    rebuilt_bars = materialize(
        rebuilt_bars.selectExpr(*BAR_KEY, "winner.*", "n_candidates")
    )
    warehouse.truncate(DAILY_BARS)
    write_with_quarantine(
        warehouse,
        "rebuild_daily_bars",
        parsed_df,
        lambda: warehouse.upsert(DAILY_BARS, rebuilt_bars),
    )
    return rebuilt_bars


def archive_intraday_bars(warehouse: Warehouse, responses: DataFrame) -> None:
    """Archive all valid five-minute bars, including superseded ones, in a typed table partitioned by session date."""
    parsed_df = materialize(parse_five_minute_bars(responses))
    bars = get_accepted_rows(parsed_df).distinct()
    write_with_quarantine(
        warehouse,
        "archive_intraday_bars",
        parsed_df,
        lambda: warehouse.upsert(INTRADAY_ARCHIVE, bars),
    )
