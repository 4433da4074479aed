"""Tests for steps that run concurrently and commit in order."""

from threading import Event

import pytest
from tests.rows import make_df
from tickerloom.jobs.indicators import populate_beta
from tickerloom.jobs.scores import weekly_reward, weekly_risk
from tickerloom.session import (
    await_earlier_steps,
    run_with_ordered_commits,
    run_concurrently,
)
from tickerloom.sources.layout import TableLayout
from tickerloom.sources.tables import (
    DAILY_BARS,
    INDICATORS,
    REWARD_SCORES,
    RISK_SCORES,
    ROTATION,
    Table,
)

FIRST, SECOND, THIRD = (
    Table(name, "id bigint", ("id",)) for name in ("first", "second", "third")
)


@pytest.fixture
def write(warehouse):
    """Return a factory for steps that upsert one row into a given table."""
    df = make_df("id bigint", (1,))
    return lambda table: lambda: warehouse.upsert(table, df)


@pytest.fixture
def last_files_written(monkeypatch) -> Event:
    written = Event()
    original_write = TableLayout.write

    def write_and_notify(layout: TableLayout, *args):
        folders = original_write(layout, *args)
        if layout.table == THIRD:
            written.set()
        return folders

    monkeypatch.setattr(TableLayout, "write", write_and_notify)
    return written


def test_later_steps_write_files_early_but_commit_in_order(
    spark, warehouse, write, last_files_written
):
    def slow_step() -> None:
        assert last_files_written.wait(60) and not warehouse.exists(THIRD)
        write(FIRST)()

    committed = []
    warehouse.after_write = committed.append
    run_with_ordered_commits(
        spark,
        slow_step,
        lambda: run_with_ordered_commits(spark, write(SECOND), lambda: None),
        write(THIRD),
    )
    assert committed == ["first", "second", "third"]


def test_failed_step_prevents_later_commits(
    spark, warehouse, write, last_files_written
):
    def failing_step() -> None:
        assert last_files_written.wait(60)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_with_ordered_commits(
            spark,
            write(FIRST),
            failing_step,
            lambda: run_concurrently(spark, write(SECOND), write(THIRD)),
        )
    assert warehouse.tables() == [FIRST]
    write(THIRD)()
    assert warehouse.read(THIRD).count() == 1


def test_step_can_wait_for_earlier_commits(spark, warehouse, write):
    def count_rows() -> int:
        await_earlier_steps()
        return warehouse.read(FIRST).count()

    assert run_with_ordered_commits(spark, write(FIRST), count_rows)[-1] == 1
