"""Test incremental daily processing: latest-bar reads, low Spark job counts and day-by-day backfill."""

import json
from pathlib import Path
from tests.landing import session
from tests.rows import market_timestamp, day, make_df, values
from tickerloom.jobs import scores
from tickerloom.plans.sizing import build_sized_plans
from tickerloom.sources.tables import (
    DAILY_BARS,
    INDICATORS,
    NORM_BOUNDS,
    RAW_PRICES,
    RAW_REPLIES,
    RISK_WEIGHTS,
    SYMBOLS,
)


def test_beta_lookup_reads_only_partitions_of_latest_bars(warehouse):
    betas = [(symbol, day(n), n) for symbol in "AB" for n in range(100)]
    warehouse.upsert(
        INDICATORS, make_df("symbol string, date date, beta_1y double", *betas)
    )
    latest_bars = make_df(DAILY_BARS, ("A", day(99)), ("B", day(3)), ("C", day(99)))
    result_df = scores.with_stored_beta(warehouse, latest_bars)
    assert values(result_df, "symbol", "beta_1y") == [("A", 99), ("B", 3), ("C", None)]
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "period=2024-01-01",
        "period=2024-04-01",
    }
