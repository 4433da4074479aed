"""Test symbol bucketing and the catalog tables and views that other sessions read by name."""

import pyarrow as pa
import pytest
from tests.rows import make_daily_bars, day, make_df, values
from tests.watching import list_data_files
from tickerloom.jobs.indicators import populate_indicators
from tickerloom.queries import scores
from tickerloom.queries.sql import statement
from tickerloom.sources.files import table_path
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    INDICATORS,
    RISK_SCORES,
    RISK_WEIGHTS,
    SYMBOLS,
)
from tickerloom.sources.warehouse import DEFAULT_BUCKETS, Warehouse

SYMBOL_NAMES = [f"S{n}" for n in range(20)]


def make_two_months_of_bars():
    return make_daily_bars(**dict.fromkeys(SYMBOL_NAMES, range(1, 41)))


def test_single_row_upsert_rewrites_one_bucket(warehouse):
    warehouse.replace(DAILY_BARS, make_two_months_of_bars())
    warehouse.replace(
        FUNDAMENTALS,
        make_df(FUNDAMENTALS, *[(symbol, "{}") for symbol in SYMBOL_NAMES]),
    )
    assert (
        len(warehouse.parts(DAILY_BARS))
        == 2 * len(warehouse.parts(FUNDAMENTALS))
        == 2 * DEFAULT_BUCKETS
    )
    for table, row in ((DAILY_BARS, ("S3", day(35), 9)), (FUNDAMENTALS, ("S3", "[]"))):
        files_before = list_data_files(warehouse)
        n_rows = warehouse.read(table).count()
        version = warehouse.version(table)
        warehouse.upsert(table, make_df(table, row))
        assert (
            len(list_data_files(warehouse) - files_before)
            == len(warehouse.superseded_folders(table))
            == 1
        )
        changed_df = warehouse.rows_written_since(table, version)
        assert (
            values(changed_df, "symbol") == ["S3"] and len(changed_df.inputFiles()) == 2
        )
        assert warehouse.read(table).count() == n_rows
    bucket_df = warehouse.read_buckets_of(
        DAILY_BARS, make_df(SYMBOLS, ("S3",)), since=day(33)
    )
    assert (
        len(bucket_df.inputFiles()) == 1
        and bucket_df.filter("symbol = 'S3'").count() == 7
    )


def test_upsert_migrates_all_buckets_of_period_from_export_and_preserves_bucket_count(
    spark, tmp_path
):
    make_two_months_of_bars().write.parquet(table_path(tmp_path, DAILY_BARS))
    make_df(FUNDAMENTALS, *zip(SYMBOL_NAMES)).write.parquet(
        table_path(tmp_path, FUNDAMENTALS)
    )
    for n_buckets, symbol in ((3, "S1"), (7, "S2")):
        warehouse = Warehouse(
            spark, tmp_path / "warehouse", start_from=tmp_path, buckets=n_buckets
        )
        warehouse.upsert(DAILY_BARS, make_df(DAILY_BARS, (symbol, day(0))))
        warehouse.upsert(FUNDAMENTALS, make_df(FUNDAMENTALS, (symbol, "{}")))
    assert values(warehouse.read(DAILY_BARS), "count(*)", "count(close)") == [
        (800, 798)
    ]
    assert values(warehouse.read(FUNDAMENTALS), "count(*)", "count(payload)") == [
        (20, 2)
    ]
    assert len(warehouse.parts(DAILY_BARS)) == warehouse.layout(INDICATORS).buckets == 3
