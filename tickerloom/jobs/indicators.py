"""Populate the indicator table. Each job writes its own columns and leaves the others unchanged."""

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.jobs.common import read_bars_as_of
from tickerloom.jobs.prices import ingest_intraday
from tickerloom.market import OHLCV_COLUMNS
from tickerloom.operators.beta import rolling_beta
from tickerloom.operators.indicators import (
    recompute_affected_indicators,
    compute_indicators,
    with_indicators,
)
from tickerloom.operators.macd import ema_macd
from tickerloom.session import materialize
from tickerloom.sources.tables import DAILY_BARS, INDICATORS
from tickerloom.sources.warehouse import Warehouse


def populate_indicators(
    warehouse: Warehouse, as_of: date | None = None, with_macd: bool = False
) -> None:
    """Upsert RSI, ATR, moving averages and bands for every bar, plus the MACD columns if ``with_macd`` is set."""
    bars = read_bars_as_of(warehouse, as_of)
    indicators = (
        with_indicators(ema_macd(bars, keep=OHLCV_COLUMNS))
        if with_macd
        else compute_indicators(bars)
    )
    warehouse.upsert(INDICATORS, indicators, sized_like=bars)


def refresh_indicators(warehouse: Warehouse, changed_bars: DataFrame) -> DataFrame:
    """Recompute only the indicator rows affected by new or corrected bars, and return them as stored."""
    refreshed_df = materialize(
        recompute_affected_indicators(warehouse.read(DAILY_BARS), changed_bars)
    )
    periods = warehouse.upsert(INDICATORS, refreshed_df)
    return warehouse.read_near(INDICATORS, refreshed_df, periods).join(
        refreshed_df, list(INDICATORS.key), "left_semi"
    )


def incremental_indicators(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Ingest intraday responses and refresh the affected indicator rows."""
    return refresh_indicators(warehouse, ingest_intraday(warehouse, responses))


def populate_macd(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Upsert the exponential moving averages and MACD lines for every bar."""
    bars = read_bars_as_of(warehouse, as_of)
    warehouse.upsert(INDICATORS, ema_macd(bars), sized_like=bars)


def populate_beta(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Upsert one-year betas, and return them with the number of return pairs used for each."""
    bars = read_bars_as_of(warehouse, as_of)
    betas = materialize(rolling_beta(bars))
    warehouse.upsert(INDICATORS, betas, sized_like=bars)
    return betas
