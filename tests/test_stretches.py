"""Tests for sparse upserts into large tables, which limit shuffles and rewrites while keeping reads consistent."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.compare import assert_same_rows
from tests.rows import make_daily_bars, day, make_df, values
from tickerloom.sources import key_filter
from tickerloom.sources.key_filter import KeyFilter
from tickerloom.sources.tables import DAILY_BARS, INDICATORS
from tickerloom.sources.warehouse import Warehouse

BETAS_SCHEMA = "symbol string, date date, beta_1y double"


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("tickerloom.sources.warehouse.LARGE_BYTES", 0)


def make_price_history():
    """Return daily bars for ten symbols covering January and February."""
    return make_daily_bars(**{symbol: range(1, 61) for symbol in "ABCDEFGHIJ"})


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_patch_is_compacted_only_above_size_threshold(
    spark, tmp_path, as_if_large, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, buckets=1)
    warehouse.upsert(INDICATORS, make_price_history())
    for n_changed, (symbol, threshold) in enumerate([("A", 9), ("B", 9), ("C", 0)], 1):
        monkeypatch.setattr("tickerloom.sources.warehouse._PATCH_SHARE", threshold)
        warehouse.upsert(
            INDICATORS, make_df(BETAS_SCHEMA, (symbol, day(3), 1)), compare=False
        )
        assert bool(warehouse.patches(INDICATORS)) == bool(threshold)
        assert values(warehouse.read(INDICATORS), "count(*)", "count(beta_1y)") == [
            (600, n_changed)
        ]


def test_key_filter_false_positives_do_not_drop_or_duplicate_rows(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(key_filter, "_WORDS", 1)
    df = spark.range(500).selectExpr("nullif(id, 3) AS id")
    id_filter = KeyFilter.of(df.filter("id < 20 OR id IS NULL"), "id")
    assert {*range(3), None, *range(4, 20)} < set(values(id_filter.near(df), "id"))
    assert_same_rows(id_filter.near(df).union(id_filter.far(df)), df)

    warehouse = Warehouse(spark, tmp_path, buckets=1)
    new_bars = make_daily_bars(**{f"N{n}": [1] for n in range(30)})
    warehouse.replace(DAILY_BARS, make_price_history())
    warehouse.upsert(DAILY_BARS, new_bars)
    assert_same_rows(warehouse.read(DAILY_BARS), make_price_history().union(new_bars))
