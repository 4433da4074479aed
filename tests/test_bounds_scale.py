"""Test that proposing bounds scales by adding tasks rather than increasing the rows per task."""

from tests.effort import measure_execution, market
from tests.rows import day, make_df
from tickerloom import session
from tickerloom.research.estimates import propose_bounds
from tickerloom.sources.tables import FUNDAMENTALS, NORM_BOUNDS


def test_propose_bounds_limits_rows_per_task(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    bounds_df = propose_bounds(
        market(200, 30), make_df(FUNDAMENTALS), make_df(NORM_BOUNDS), day(29)
    )
    assert measure_execution(bounds_df.collect).most_rows <= 1000
