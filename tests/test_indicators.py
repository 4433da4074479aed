import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.rows import make_daily_bars, day, make_df, values
from tickerloom.jobs.indicators import populate_indicators, refresh_indicators
from tickerloom.operators.indicators import (
    INDICATOR_COLUMNS,
    compute_indicators,
    latest_closes,
    weekly_closes,
)
from tickerloom.queries.sql import statement
from tickerloom.sources.tables import DAILY_BARS, INTRADAY_BARS, INDICATORS
from tickerloom.sources.warehouse import read_table


def test_flat_series_has_max_rsi_and_zero_atr_and_band_width():
    last_day = compute_indicators(make_daily_bars(A=[0.1] * 30)).filter(
        f"date = '{day(29)}'"
    )
    assert values(last_day, "rsi_14", "atr_14", "bb_up - bb_dn") == [(100, 0, 0)]


def test_null_closes_are_skipped_and_treated_as_no_price_change():
    rows = values(
        compute_indicators(make_daily_bars(A=[None, 10, None, 20])),
        "date",
        "sma_20",
        "rsi_14",
        "bb_up IS NULL",
    )
    assert [row[1:] for row in rows] == [
        (None, 100, True),
        (10, 100, True),
        (10, 100, True),
        (15, 100, False),
    ]


@pytest.mark.parametrize("select_closes", [weekly_closes, latest_closes])
def test_indicators_for_selected_closes_match_full_computation(
    spark, rough_data, select_closes
):
    bars = read_table(spark, rough_data, DAILY_BARS)
    selected = select_closes(bars).select("symbol", "date", *INDICATOR_COLUMNS)
    assert_same_rows(
        selected,
        compute_indicators(bars).join(selected, ["symbol", "date"], "left_semi"),
        tolerance=0,
    )


def test_indicators_use_one_shuffle_and_no_python_udfs(spark, tiny_data, capsys):
    compute_indicators(read_table(spark, tiny_data, DAILY_BARS)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert "Python" not in plan and "volume" not in plan


def test_populate_preserves_columns_written_by_other_jobs(warehouse):
    warehouse.replace(DAILY_BARS, make_daily_bars(A=[10, 20]))
    warehouse.upsert(
        INDICATORS,
        make_df(
            "symbol string, date date, beta_1y double, sma_20 double",
            ("A", day(0), 1.2, 0),
        ),
    )
    populate_indicators(warehouse)
    assert values(warehouse.read(INDICATORS), "sma_20", "beta_1y") == [
        (10, 1.2),
        (15, None),
    ]


def test_incremental_refresh_matches_full_recompute_and_updates_only_affected_rows(
    warehouse,
):
    prices = np.random.default_rng(1).integers(50, 150, 260).tolist()
    warehouse.replace(DAILY_BARS, make_daily_bars(A=prices, B=prices))
    populate_indicators(warehouse, with_macd=True)
    ema_before = warehouse.read(INDICATORS).select("symbol", "date", "ema_12")

    changed_bars = make_df(
        DAILY_BARS, *[("A", day(n), 1, 9, 1, 5, 7) for n in (60, 70, 200, 400)]
    )
    warehouse.upsert(DAILY_BARS, changed_bars)
    refreshed = refresh_indicators(warehouse, changed_bars)

    assert values(refreshed, "date") == [
        day(n) for n in (*range(60, 120), *range(200, 250), 400)
    ]
    stored = warehouse.read(INDICATORS)
    assert_same_rows(
        stored.select("symbol", "date", *INDICATOR_COLUMNS),
        compute_indicators(warehouse.read(DAILY_BARS)),
        0,
    )
    assert_same_rows(stored.select("symbol", "date", "ema_12").dropna(), ema_before, 0)
