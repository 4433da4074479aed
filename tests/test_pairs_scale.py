"""Tests that a series is not replicated to hash buckets where it has no candidate pair."""

from tests.effort import measure_execution, market
from tests.rows import values
from tickerloom.research.comovement import find_correlated_pairs


def test_additional_hashes_shuffle_sketches_instead_of_full_series():
    bars, pairs = market(100, 300), []
    bars = bars.union(
        bars.filter("symbol = 'S7'").selectExpr("'TWIN'", "* EXCEPT (symbol)")
    )
    metrics = measure_execution(
        lambda: pairs.extend(
            values(find_correlated_pairs(bars, miss_rate=1e-9), "symbol_a", "symbol_b")
        )
    )
    assert pairs == [("S7", "TWIN")]
    assert metrics.shuffled_bytes < 100 * bars.count()
