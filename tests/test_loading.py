"""Tests for constraints and defaults applied to external rows, and for backups."""

import pytest

from tests.compare import assert_same_rows
from tests.landing import session
from tests.rows import market_timestamp, day, values
from tickerloom.jobs import scores
from tickerloom.operators.ranking import compute_ranking, compute_lazy_ranking
from tickerloom.sources.tables import (
    DAILY_BARS,
    NORM_BOUNDS,
    RAW_PRICES,
    RISK_WEIGHTS,
    SYMBOLS,
    TRADES,
)


def test_ranking_view_matches_ranking_job(spark):
    scored = spark.range(500).selectExpr(
        "string(id) AS symbol",
        "date_add(DATE '2024-01-01', int(id % 2 * 7)) AS week_start",
        "nullif(id % 5, 0) / 5 AS risk_score",
        "id % 37 / 36 AS reward_score",
        "1D AS rr_ratio",
    )
    assert_same_rows(compute_lazy_ranking(scored, bands=8), compute_ranking(scored))
