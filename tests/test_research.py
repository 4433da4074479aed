"""Compare search algorithms and sketch-based approximations with brute-force results."""

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tests.compare import build_return_matrix, run_sql, run_named_sql
from tests.rows import make_daily_bars, day, make_df, values
from tickerloom.operators.config import WEIGHT_COLUMNS
from tickerloom.operators.risk import RISK_NORM_COLUMNS
from tickerloom.queries import breadth, quality
from tickerloom.research import comovement
from tickerloom.research.components import connected_components
from tickerloom.research.optimal_weights import compute_optimal_risk_weights
from tickerloom.sources.tables import DAILY_BARS, SYMBOLS, double_columns_ddl
from tickerloom.sources.warehouse import read_table


def assert_quantile(
    estimate: float, population, quantile: float, rank_error: float
) -> None:
    sorted_values = np.sort(np.asarray(population, float))
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 2e-8
        <= estimate
        <= sorted_values[max_rank - 1] + 2e-8
    )


def test_momentum_quantiles_are_within_rank_error(spark, rough_data):
    exact = (
        run_named_sql("sector_days", rough_data)
        .dropna(subset="change_1w")
        .groupby(["week_start", "sector"])
        .change_1w
    )
    rows = breadth.approx_sector_momentum(spark, rough_data).collect()
    assert {
        (row.week_start, row.sector): row.n_values for row in rows
    } == exact.size().to_dict()
    for row, (name, quantile) in product(
        rows, {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items()
    ):
        assert_quantile(
            row[name], exact.get_group((row.week_start, row.sector)), quantile, 0.01
        )


def test_delay_quantiles_are_within_rank_error(spark, rough_data):
    delays_sql = """
        SELECT DISTINCT msg_id, timezone('Asia/Jakarta', ts)::DATE AS date,
               epoch(received_at) - epoch(ts) - 300 AS delay
        FROM intraday_bars WHERE ts IS NOT NULL"""
    exact = dict(
        list(run_sql(delays_sql, rough_data).to_pandas().groupby("date").delay)
    )
    rows = quality.approx_feed_delay(spark, rough_data).collect()
    assert {
        row.date: (row.n_messages, row.n_over_hour, row.max_delay) for row in rows
    } == {
        bar_date: (len(delay), (delay > 3600).sum(), delay.max())
        for bar_date, delay in exact.items()
    }
    for row, (name, quantile) in product(
        rows, {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items()
    ):
        assert_quantile(row[name], exact[row.date], quantile, 0.001)


def test_approx_distinct_counts_are_within_tolerance(spark, rough_data):
    counts_sql = """
        SELECT coalesce(sector, 'UNKNOWN') AS sector, grain,
               if(grain = 'all', min(date), period) AS period_start, count(*) AS bars, count(DISTINCT symbol) AS symbols
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
                     unnest([date_trunc('week', date), date_trunc('month', date), NULL])::DATE AS period
              FROM fact_daily_ohlcv LEFT JOIN dim_symbol USING (symbol) WHERE volume > 0)
        GROUP BY 1, 2, period"""
    estimated = breadth.approx_active_symbols(spark, rough_data).toPandas()
    joined = estimated.merge(run_sql(counts_sql, rough_data).to_pandas(), "outer")
    assert (joined.n_bars == joined.bars).all()
    assert ((joined.n_symbols - joined.symbols).abs() <= 0.05 * joined.symbols).all()


def test_optimal_weights_match_or_beat_grid_search():
    rng = np.random.default_rng(3)
    quarters = {}
    for quarter, coefficients in enumerate(
        [(1, 0.6, 0.4, 0.8), (3, -1, 0, 0.2), (-1, -1, -1, -1), (1, 0.5, 0, 0)]
    ):
        norms = rng.random((200, 4))
        if quarter == 3:
            norms[:, 2:] = 0.5833333333333334
        quarters[day(92 * quarter).replace(day=1)] = (
            norms,
            norms @ coefficients + rng.normal(size=200),
        )
    rows = [
        (start, *x, y)
        for start, (norms, outcomes) in quarters.items()
        for x, y in zip(norms.tolist(), outcomes.tolist())
    ]
    undersampled_rows = [(day(400), 0.1, 0.2, 0.3, 0.4, n) for n in range(4)]
    zero_variance_rows = [(day(500), n, 0, 0, 0, 0.1) for n in range(5)]
    samples = make_df(
        f"week_start date, {double_columns_ddl(*RISK_NORM_COLUMNS, 'r_multiple')}",
        *rows,
        *undersampled_rows,
        *zero_variance_rows,
    )

    *solutions, degenerate = sorted(compute_optimal_risk_weights(samples).collect())
    assert (degenerate.best_corr, degenerate.default_corr) == (0, 0)
    grid = (
        np.array(
            [
                (*w, 100 - sum(w))
                for w in product(range(10, 51, 2), repeat=3)
                if 50 <= sum(w) <= 90
            ]
        )
        / 100
    )
    for row, (norms, outcomes) in zip(solutions, quarters.values(), strict=True):
        weights = np.array([row[name] for name in WEIGHT_COLUMNS])
        assert (
            weights.sum() == pytest.approx(1, abs=1e-10)
            and 0.1 <= weights.min()
            and weights.max() <= 0.5
        )
        assert row.best_corr == pytest.approx(
            np.corrcoef(norms @ weights, outcomes)[0, 1]
        )
        assert row.default_corr == pytest.approx(
            np.corrcoef(norms @ [0.3, 0.3, 0.2, 0.2], outcomes)[0, 1]
        )
        assert (
            row.best_corr
            >= max(np.corrcoef(norms @ point, outcomes)[0, 1] for point in grid) - 1e-12
        )


def test_connected_components_handles_long_chains_and_star_graphs():
    chain = np.random.default_rng(4).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *[(199, leaf) for leaf in range(100, 199)]]
    roots = connected_components(
        make_df("node int, root int", *[(max(edge), min(edge)) for edge in edges])
    )
    assert values(roots, "node", "root") == [
        *[(n, 0) for n in range(1, 60)],
        *[(n, 100) for n in range(101, 200)],
    ]


@pytest.mark.parametrize(("threshold", "block_size"), [(0.7, 1024), (0.3, 4)])
def test_comovement_groups_match_all_pairs_comparison(
    spark, small_data, threshold, block_size
):
    sectors = (
        pd.read_parquet(f"{small_data}/dim_symbol.parquet")
        .set_index("symbol")
        .sector.dropna()
    )
    correlations = build_return_matrix(small_data).filter(sectors.index).corr().round(8)
    groups, n_links = {name: {name} for name in correlations}, dict.fromkeys(
        correlations, 0
    )
    for a, b in combinations(correlations, 2):
        if sectors[a] == sectors[b] and correlations[a][b] >= threshold:
            n_links[a], n_links[b], merged = (
                n_links[a] + 1,
                n_links[b] + 1,
                groups[a] | groups[b],
            )
            groups |= dict.fromkeys(merged, merged)

    bars, symbols = (
        read_table(spark, small_data, table) for table in (DAILY_BARS, SYMBOLS)
    )
    actual = comovement.find_comovement_groups(bars, symbols, threshold, block_size)
    expected = [
        (name, sectors[name], min(group), len(group), n_links[name])
        for name, group in sorted(groups.items())
    ]
    assert values(actual, *actual.columns) == expected
    assert max(map(len, groups.values())) > 2


@pytest.mark.parametrize(("threshold", "block_size"), [(0.8, 1024), (0.5, 8)])
def test_correlated_pairs_have_no_false_positives_and_high_recall(
    spark, small_data, threshold, block_size
):
    correlations = build_return_matrix(small_data).drop(columns="^JKSE").corr()
    expected = {
        (a, b): correlations[a][b]
        for a, b in combinations(sorted(correlations), 2)
        if correlations[a][b] >= threshold
    }
    bars = read_table(spark, small_data, DAILY_BARS)
    actual = comovement.find_correlated_pairs(
        bars, threshold, block_size=block_size
    ).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.9 * len(expected) > 0
    assert all(
        row.correlation == pytest.approx(expected[row[:2]], abs=1e-8) for row in actual
    )


def test_identical_series_form_one_group():
    prices = np.random.default_rng(5).uniform(90, 110, 70).tolist()
    names = [f"S{n:02}" for n in range(40)]
    symbols = make_df(SYMBOLS, *[(name, None, "Banking") for name in names])
    groups = comovement.find_comovement_groups(
        make_daily_bars(**dict.fromkeys(names, prices)), symbols, block_size=8
    )
    assert values(groups, "group_id", "group_size", "n_links") == [("S00", 40, 39)] * 40
