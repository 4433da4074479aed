"""Compare the feedback loop with a sequential, week-by-week reference implementation."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_named_sql
from tests.rows import market_timestamp, day, make_df
from tickerloom.research import feedback
from tickerloom.sources import tables
from tickerloom.sources.files import table_path
from tickerloom.sources.warehouse import Warehouse

WEEK = timedelta(days=7)
COMPONENT_COLUMNS = ["rsi_part", "atrp_part", "beta_part", "der_part"]


def reference_retune(matched_rows: list) -> tuple:
    samples = np.array([row for row in matched_rows if np.isfinite(row[-1])])
    if len(samples) < 5:
        return (
            np.array([0.3, 0.3, 0.2, 0.2]),
            "few samples" if matched_rows else "no data",
            len(samples),
        )
    has_variance = np.ptp(samples, axis=0) > 0
    correlations = [
        (
            np.corrcoef(samples[:, n], samples[:, 4])[0, 1]
            if has_variance[n] and has_variance[4]
            else 0
        )
        for n in range(4)
    ]
    non_negative = np.maximum(np.round(correlations, 10), 0)
    clipped = np.clip(non_negative / (non_negative.sum() or 1), 0.1, 0.5)
    return clipped / clipped.sum(), "auto-tuned via tradelog", len(samples)


def compute_r_multiples(pick, trades: list, low: float, high: float) -> list[float]:
    close, atr = pick.close, pick.atr_14
    entry_mid = (pick.entry_min + min(1.02 * close, close + atr / 2)) / 2
    nominal_pnl = np.select(
        [high >= close + 3 * atr, high >= close + 1.5 * atr, low <= close - 1.5 * atr],
        [3, 1.5, -1],
    )
    pnls = [
        (
            nominal_pnl
            if np.isnan(exit_price)
            else exit_price - np.nan_to_num(entry_price, nan=entry_mid)
        )
        for entry_price, exit_price in trades
    ]
    return [pnl / pick.per_share for pnl in pnls or [nominal_pnl]]


def reference_replay(data_dir: str) -> pa.Table:
    closes = run_named_sql("weekly_closes", data_dir)[
        ["symbol", "week_start", "close", "atr_14"]
    ]
    scored = run_named_sql("risk_terms", data_dir).query("view == 'history'")
    scored = scored.merge(closes).merge(run_named_sql("reward_history", data_dir))
    scored["entry_min"] = np.maximum(
        0.98 * scored.close, scored.close - scored.atr_14 / 2
    )
    scored["per_share"] = scored.entry_min - (scored.close - 1.5 * scored.atr_14)
    components = scored.set_index(["symbol", "week_start"])[COMPONENT_COLUMNS].round(10)
    weekly_ranges = (
        run_named_sql("trading_weeks", data_dir)
        .set_index(["symbol", "week_start"])
        .reindex(components.index)
    )
    trade_log = pd.read_parquet(f"{data_dir}/trade_log.parquet").dropna(
        subset="ts_open"
    )
    trade_log["opened"] = trade_log.ts_open.dt.tz_convert("Asia/Jakarta").dt.date

    rows, samples_by_week = [], {}
    for week in pd.date_range(
        closes.week_start.min(), closes.week_start.max(), freq="7D"
    ).date:
        weights, note, n_samples = reference_retune(
            samples_by_week.get(week - 2 * WEEK, [])
        )
        candidates = scored[scored.week_start == week].assign(
            risk=lambda df: (df[COMPONENT_COLUMNS] @ weights).round(10)
        )
        picks = candidates.sort_values(
            ["reward_score", "risk", "symbol"], ascending=[False, True, True]
        ).head(5)
        picks = picks[(picks.close * picks.atr_14).fillna(0) != 0]
        shares = (
            500_000
            / picks.per_share.clip(0.01)
            * np.select([picks.risk < 0.3, picks.risk < 0.6], [1, 0.5], 0.3)
        )
        rows.append(
            (
                week,
                *weights,
                note,
                n_samples,
                ",".join(picks.symbol),
                int(np.floor(shares.round(4) + 0.5).sum()),
            )
        )
        for pick in picks.itertuples():
            if (key := (pick.symbol, week + WEEK)) in components.index:
                pick_trades = trade_log[
                    (trade_log.symbol == pick.symbol)
                    & trade_log.opened.between(week + WEEK, week + timedelta(days=11))
                ]
                trades = list(zip(pick_trades.entry_price, pick_trades.exit_price))
                r_multiples = compute_r_multiples(
                    pick,
                    trades,
                    weekly_ranges.min_low[key],
                    weekly_ranges.max_high[key],
                )
                samples_by_week.setdefault(week + WEEK, []).extend(
                    [*components.loc[key], r] for r in r_multiples
                )
    return pa.table(
        list(map(list, zip(*rows))),
        [*feedback.REPLAYED_WEIGHTS.columns, "picks", "total_size"],
    )


@pytest.fixture(scope="module")
def tied_market(tmp_path_factory) -> str:
    """Write synthetic market data with two groups of tied reward scores, so the risk weights determine the picks."""
    rng = np.random.default_rng(6)
    data_dir = tmp_path_factory.mktemp("tied")
    trading_days = [n for n in range(112) if n % 7 < 5 and n // 7 != 6]
    bars, fundamentals, trades = [], [], []
    for symbol_index in range(16):
        symbol = f"S{symbol_index:02}"
        friday_volume = 500 if symbol_index < 3 else 100
        bars += [
            (
                symbol,
                day(n),
                100,
                100 + rng.uniform(1, 9 + symbol_index),
                100,
                100,
                friday_volume if n % 7 == 4 else 100,
            )
            for n in trading_days
        ]
        fundamentals.append(
            (
                symbol,
                f'{{"Highlights": {{"DebtEquity": {1.5 - symbol_index / 14 + rng.uniform(0, 0.2)}}}}}',
            )
        )
        trades += [
            (
                1000 * symbol_index + n,
                symbol,
                market_timestamp(n),
                None,
                100,
                rng.choice([None, 90, 97, 104, 115]),
            )
            for n in trading_days[::2]
        ]
    rows_by_table = {
        tables.DAILY_BARS: bars,
        tables.FUNDAMENTALS: fundamentals,
        tables.TRADES: trades,
        tables.RISK_WEIGHTS: [(day(0), 1, 0, 0, 0)],
        tables.NORM_BOUNDS: [(day(7), 30, 70, 1.5, 14, 0.6, 1.4, 0.3, 1.5)],
    }
    for table, rows in rows_by_table.items():
        make_df(table, *rows).coalesce(1).write.parquet(table_path(data_dir, table))
    return str(data_dir)


def test_feedback_loop_resumes_after_interruption_and_matches_reference(
    spark, tied_market, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, start_from=tied_market)
    original_replace = warehouse.replace

    def replace_and_interrupt(table, df):
        original_replace(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace", replace_and_interrupt)
        feedback.replay_feedback_loop(warehouse)

    expected = reference_replay(tied_market)
    assert 0 < warehouse.read(feedback.REPLAYED_WEIGHTS).count() < len(expected)
    assert_same_rows(feedback.replay_feedback_loop(warehouse), expected)
    assert (
        len(set(expected["picks"].to_pylist())) > 4
        and "" in expected["picks"].to_pylist()
    )
