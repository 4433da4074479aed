"""Compare the two daily pipeline runs with their jobs' reference SQL statements, applied in sequence."""

import pytest

from tests.compare import assert_same_rows, create_duckdb_connection, run_named_sql
from tests.rows import values
from tickerloom.jobs import scores
from tickerloom.queries import ingest, plans
from tickerloom.queries.sql import statement
from tickerloom.sources import tables
from tickerloom.sources.warehouse import read_table


def override_table(connection, name: str, query: str) -> None:
    """Replace a table with a view of the query result for subsequent statements."""
    connection.from_arrow(connection.sql(query).to_arrow_table()).create_view(name)


def ingest_prices(connection) -> None:
    """Apply the intraday and index ingests so that subsequent statements read the updated bars."""
    override_table(
        connection,
        "fact_daily_ohlcv",
        f"SELECT * EXCLUDE (action) FROM ({statement('ingest_intraday')})",
    )
    index_bars_sql = (
        f"SELECT * EXCLUDE (action, next_from) FROM ({statement('ingest_index')})"
    )
    override_table(
        connection,
        "fact_daily_ohlcv",
        f"FROM fact_daily_ohlcv WHERE symbol != '^JKSE' UNION ALL {index_bars_sql}",
    )


def test_load_rejects_only_rows_with_unknown_symbols(spark, tiny_data):
    connection = create_duckdb_connection(tiny_data)
    outcome_queries = []
    for table in tables.STORED_TABLES:
        symbol = "symbol" if "symbol" in table.columns else "NULL::VARCHAR"
        outcome = f"if({symbol} NOT IN (SELECT symbol FROM dim_symbol), 'foreign_key', 'loaded')"
        projection = (
            f"'{table.name}' AS table_name, {symbol} AS symbol, {outcome} AS outcome"
        )
        outcome_queries.append(f"SELECT {projection} FROM {table.name}")
    expected = connection.sql(
        f"SELECT *, count(*) AS n_rows FROM ({' UNION ALL '.join(outcome_queries)}) GROUP BY ALL"
    )
    assert_same_rows(
        ingest.load_with_constraints(spark, tiny_data), expected.to_arrow_table()
    )


def test_published_plan_lists_weekly_picks_in_rank_order(spark, tiny_data):
    picks = run_named_sql("weekly_plan", tiny_data).sort_values("rr_rank").symbol
    assert values(plans.publish_weekly_plan(spark, tiny_data), "picks") == [
        ",".join(picks)
    ]
