"""Test that an audit joins only the data ranges that may contain a discrepancy."""

from tests.effort import measure_execution, market
from tests.rows import day, make_df, values
from tickerloom.jobs import repair
from tickerloom.sources.tables import INDICATORS, SYMBOLS


def test_audit_reports_all_discrepancy_types_without_shuffling_matching_ranges(
    warehouse,
):
    def make_indicator_df(symbol: str, offset: int, rsi: float):
        return make_df(
            "symbol string, date date, rsi_14 double", (symbol, day(offset), rsi)
        )

    valid_df = market(100, 30).selectExpr("symbol", "date", "close AS rsi_14")
    results = []
    warehouse.upsert(SYMBOLS, valid_df.select("symbol").distinct())
    common_df = (
        valid_df.union(make_indicator_df("X", 0, 1))
        .union(make_indicator_df("S1", 30, 1))
        .union(make_indicator_df("S1", 30, 1))
    )
    warehouse.upsert(
        INDICATORS,
        common_df.union(make_indicator_df("S2", 30, 1)).union(
            make_indicator_df("S4", 30, 1)
        ),
    )
    expected_df = (
        common_df.union(make_indicator_df("S2", 30, 2))
        .union(make_indicator_df("S3", 30, 1))
        .union(make_indicator_df("S4", 30, 1 + 1e-9))
    )
    metrics = measure_execution(
        lambda: results.append(
            repair._find_discrepancies(warehouse, INDICATORS, expected_df)
        )
    )
    expected_findings = [
        ("S1", "broken_key"),
        ("S2", "outdated"),
        ("S3", "missing"),
        ("X", "unknown_symbol"),
    ]
    assert values(results[0], "symbol", "finding") == expected_findings
    assert metrics.shuffled_rows < 1500
