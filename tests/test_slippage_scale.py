"""Test that slippage scales with message volume by adding tasks while task size stays bounded."""

from tests.effort import measure_execution
from tests.rows import market_timestamp, make_df, values
from tickerloom import session
from tickerloom.functions.dates import timestamp_literal
from tickerloom.operators.trades import compute_trade_slippage
from tickerloom.sources.tables import TRADES


def test_slippage_ignores_duplicate_messages_and_bounds_rows_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    ts_expr = (
        f"timestampadd(MINUTE, int(id % 15), {timestamp_literal(market_timestamp(0))})"
    )
    messages_df = spark.range(3000).selectExpr(
        "id AS msg_id",
        "string(id DIV 15) AS symbol",
        f"{ts_expr} AS ts",
        f"{ts_expr} AS received_at",
        "10D AS close",
    )
    trades_df = make_df(
        TRADES, *[(n, str(n), market_timestamp(0, 7), None, 11) for n in range(200)]
    )
    slippage_df = compute_trade_slippage(trades_df, messages_df.union(messages_df))
    assert measure_execution(slippage_df.collect).most_rows <= 1000
    assert values(slippage_df, "msg_id", "slippage_bps") == [
        (15 * n + 7, 1000) for n in range(200)
    ]
