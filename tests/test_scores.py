"""Tests for indicators, scoring and ranking against hand-calculated examples."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import market_timestamp, make_daily_bars, day, make_df, values
from tickerloom.jobs import scores
from tickerloom.operators.calendar import filter_by_date_span
from tickerloom.operators.config import with_effective_config
from tickerloom.operators.indicators import (
    compute_indicators,
    latest_closes,
    weekly_closes,
)
from tickerloom.operators.ranking import (
    compute_ranking,
    join_risk_reward,
    select_top_picks,
    with_scores,
)
from tickerloom.operators.reward import REWARD_NORM_COLUMNS, with_reward
from tickerloom.operators.risk import RISK_NORM_COLUMNS, risk_bucket_expr
from tickerloom.plans.sizing import PRICE_LEVEL_EXPRS, build_sized_plans
from tickerloom.sources import tables
from tickerloom.sources.warehouse import Warehouse

WEIGHTS = (0.3, 0.3, 0.2, 0.2)
BOUNDS = (30, 70, 1.5, 10, 0.6, 1.4, 0.3, 1.5)


def near(*expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture
def bars():
    return make_df(
        tables.DAILY_BARS,
        ("A", day(0), 100, 104, 98, 102, 1000),
        ("A", day(1), 102, 108, 101, 106, 1000),
        ("A", day(2), 105, 106, 99, 100, 1000),
        ("A", day(3), 110, 112, 109, 110, 1000),
        ("A", day(4), 110, 111, 108, 110, 1000),
        ("A", day(7), 110, 116, 110, 114, 1750),
    )


def score_bars(bars, effective_from=day(0)):
    weights_df = make_df(tables.RISK_WEIGHTS, (effective_from, *WEIGHTS))
    return with_scores(
        latest_closes(bars),
        make_df(tables.FUNDAMENTALS),
        weights_df,
        make_df(tables.NORM_BOUNDS, (day(0), *BOUNDS)),
    )


def test_indicators_match_worked_example(bars):
    assert values(
        compute_indicators(bars),
        "day(date)",
        "atr_14",
        "rsi_14",
        "sma_50",
        "bb_up",
        "bb_dn",
    ) == [
        near(1, 6, 100, 102, None, None),
        near(2, 6.5, 100, 104, 109.656854, 98.343146),
        near(3, 6.666667, 40, 102.666667, 108.776768, 96.556566),
        near(4, 8, 70, 104.5, 113.369423, 95.630577),
        near(5, 7, 70, 105.6, 114.721403, 96.478597),
        near(8, 6.833333, 75, 107, 117.658330, 96.341670),
    ]


def test_scores_and_plan_match_worked_example(bars):
    assert values(score_bars(bars), *RISK_NORM_COLUMNS, "risk_score", "bucket") == [
        near(1, 0.528724, 0.5, 0.583333, 0.675284, "HIGH")
    ]
    assert values(score_bars(bars), *REWARD_NORM_COLUMNS, "reward_score") == [
        near(0.675610, 0.333333, 0.828382, 0.5, 0.5, 0.567912)
    ]
    plan_df = build_sized_plans(select_top_picks(score_bars(bars)))
    assert values(plan_df, "rr_ratio", *PRICE_LEVEL_EXPRS, "position_sz") == [
        near(0.840998, 111.72, 116.28, 103.75, 124.25, 134.5, 18821)
    ]


def test_legacy_reward_ignores_momentum_and_volume(bars):
    legacy_df = with_reward(latest_closes(bars), as_written=True)
    assert values(legacy_df, "mom_norm", "vol_norm", "reward_score") == [
        near(0, 0, 0.324010)
    ]


def test_no_scores_before_config_effective_date(bars):
    assert score_bars(bars, effective_from=day(8)).isEmpty()


def test_zero_and_null_prices_score_as_zero():
    scored_df = score_bars(make_daily_bars(A=[0, 0], B=[None, None]))
    assert (
        values(scored_df, "atrp_norm", "mom_norm", "trend_norm", "bb_norm")
        == [(0, 0, 0, 0)] * 2
    )


def test_risk_bucket_lower_bounds_are_inclusive():
    buckets = values(
        make_df("score double", (0.2999,), (0.3,), (0.6,)),
        "score",
        risk_bucket_expr("score"),
    )
    assert [bucket for _, bucket in buckets] == ["LOW", "MED", "HIGH"]


def test_config_applies_until_next_effective_date_across_large_gaps():
    config_df = make_df(
        "effective_from date, version int",
        (day(-20_000), 1),
        (day(3), 2),
        (day(40_000), 3),
    )
    dates_df = make_df(
        "date date", *[(day(n),) for n in (-20_001, -20_000, 2, 3, 39_999, 50_000)]
    )
    actual = values(
        with_effective_config(dates_df, config_df, ("version",), "left"),
        "date",
        "version",
    )
    assert [version for _, version in actual] == [None, 1, 1, 2, 2, 3]


@pytest.mark.parametrize(
    ("span", "offsets"),
    [
        ("today", [9]),
        ("so_far", range(10)),
        ("this_week", range(7, 14)),
        ("weekdays", range(7, 12)),
        ("last_week", range(7)),
    ],
)
def test_filter_by_date_span(span, offsets):
    assert values(
        filter_by_date_span(make_daily_bars(A=[1] * 21), span, day(9)), "date"
    ) == [day(n) for n in offsets]


def test_ranking_orders_by_reward_then_risk_then_symbol():
    risks = {"A": 0.5, "B": 0.4, "C": 0.0, "D": 0.5, "a": 0.4}
    risk = make_df(
        "symbol string, week_start date, score double",
        *[(name, day(0), score) for name, score in risks.items()],
    )
    reward = make_df(
        "symbol string, week_start date, reward_score double",
        *[(name, day(0), 0.2) for name in "ABCa"],
    )
    expected = [
        (1, "C", None),
        (2, "B", 0.5),
        (3, "a", 0.5),
        (4, "A", 0.4),
        (5, "D", 0),
    ]
    assert (
        values(
            compute_ranking(join_risk_reward(risk, reward)),
            "rr_rank",
            "symbol",
            "rr_ratio",
        )
        == expected
    )
    assert (
        values(
            select_top_picks(join_risk_reward(risk, reward), 3),
            "rr_rank",
            "symbol",
            "rr_ratio",
        )
        == expected[:3]
    )


def test_scores_are_independent_of_future_bars_and_row_order(
    spark, tiny_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, start_from=tiny_data)
    past_bars = filter_by_date_span(
        warehouse.read(tables.DAILY_BARS), "so_far", day(-1)
    ).repartition(5, "volume")
    cols = [
        "symbol",
        "date",
        *RISK_NORM_COLUMNS,
        *REWARD_NORM_COLUMNS,
        "risk_score",
        "reward_score",
    ]
    actual_df = scores.score_history(warehouse, weekly_closes(past_bars)).select(cols)
    assert_same_rows(
        actual_df,
        filter_by_date_span(scores.score_history(warehouse), "so_far", day(-1)).select(
            cols
        ),
        0,
    )
    assert actual_df.filter(
        f"least({', '.join(cols[2:])}) < 0 OR greatest({', '.join(cols[2:])}) > 1"
    ).isEmpty()


def test_weekly_risk_preserves_other_weeks_and_uses_stored_beta(warehouse, bars):
    warehouse.replace(tables.DAILY_BARS, bars)
    warehouse.replace(
        tables.RISK_WEIGHTS, make_df(tables.RISK_WEIGHTS, (day(0), *WEIGHTS))
    )
    warehouse.replace(
        tables.NORM_BOUNDS, make_df(tables.NORM_BOUNDS, (day(0), *BOUNDS))
    )
    warehouse.upsert(
        tables.INDICATORS,
        make_df("symbol string, date date, beta_1y double", ("A", day(7), 1.2)),
    )
    scores.weekly_risk(warehouse, as_of=day(2))
    scores.weekly_risk(warehouse)
    stored = values(
        warehouse.read(tables.RISK_SCORES), "week_start", "rsi_norm", "beta_norm"
    )
    assert stored == [(day(0), 0.25, 0.5), (day(7), 1, 0.75)]


def test_weekly_reward_rates_sectors_from_stored_rotation(warehouse):
    momentum = {"Banking": 0.02, "Mining": -0.01, "Health": None}
    warehouse.replace(tables.DAILY_BARS, make_daily_bars(A=[1], B=[1], C=[1], D=[1]))
    warehouse.replace(
        tables.SYMBOLS, make_df(tables.SYMBOLS, *zip("ABC", "abc", momentum))
    )
    warehouse.replace(
        tables.ROTATION,
        make_df(tables.ROTATION, *[(day(0), s, 0, 0, m) for s, m in momentum.items()]),
    )
    scores.weekly_reward(warehouse, rate_sectors=True)
    sector_norms = values(warehouse.read(tables.REWARD_SCORES), "symbol", "sector_norm")
    assert sector_norms == [("A", 1), ("B", 0), ("C", 0.5), ("D", 0.5)]
