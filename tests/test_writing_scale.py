"""Test that the initial indicator load scales by adding write tasks while task size stays bounded."""

import pytest

from tests.compare import assert_same_rows
from tests.effort import market
from tickerloom import session
from tickerloom.functions import derive_columns
from tickerloom.jobs.common import resolve_as_of
from tickerloom.jobs.indicators import populate_beta, populate_indicators, populate_macd
from tickerloom.sources import layout
from tickerloom.sources.tables import DAILY_BARS, INDICATORS
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def small_writers(monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_WRITER", 500)


@pytest.mark.parametrize("fill", [populate_indicators, populate_macd])
def test_initial_load_splits_large_month_across_write_tasks(spark, tmp_path, fill):
    warehouse = Warehouse(spark, tmp_path, buckets=1)
    warehouse.replace(DAILY_BARS, market(300, 10))
    fill(warehouse, resolve_as_of(warehouse))
    per_file_df = (
        warehouse.read(INDICATORS)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    row_counts = [row["count"] for row in per_file_df.collect()]
    assert sum(row_counts) == 3000
    assert max(row_counts) <= 750


def test_upsert_writes_rows_missing_from_size_estimate(warehouse):
    bars = market(40, 70)
    warehouse.upsert(DAILY_BARS, bars, sized_like=market(30, 20))
    assert_same_rows(warehouse.read(DAILY_BARS), bars)


def test_populate_beta_tolerates_null_bar_date(spark, tmp_path):
    bars = market(30, 20)
    null_date_df = derive_columns(
        bars.filter("symbol = 'S1'").limit(1), date="date(NULL)"
    )
    bars.union(null_date_df).write.parquet(str(tmp_path / f"{DAILY_BARS.name}.parquet"))
    warehouse = Warehouse(spark, tmp_path / "warehouse", start_from=str(tmp_path))
    assert populate_beta(warehouse).count() == warehouse.read(INDICATORS).count() == 600
