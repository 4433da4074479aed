"""Tests that single-task and distributed merges produce the same rows."""

import pytest

from tests.rows import make_df, values
from tickerloom.session import stage
from tickerloom.sources import merge
from tickerloom.sources.merge import (
    PREFER_STORED,
    Merge,
    merge_by_column,
    insert_missing,
    keep_first,
    overwrite,
)

ROWS = "id bigint, name string, price double"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("merge") / "stored")
    rows = (
        (1, "same", None),
        (2, "old", 2),
        (3, "alone", 3),
        (3, "alone", 3),
        (None, "keyless", 4),
        (6, None, 6),
    )
    make_df(ROWS, *rows).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def incoming():
    return make_df(
        ROWS,
        (1, "same", None),
        (2, None, 1),
        (5, "new", 5),
        (None, "other", 4),
        (6, "named", 6),
    )


@pytest.mark.parametrize(
    ("rule", "left_out"),
    [
        (overwrite, []),
        (overwrite, ["price"]),
        (merge_by_column(name=PREFER_STORED), []),
        (insert_missing, []),
        (keep_first("price, name"), []),
    ],
)
def test_merge_plans_agree_on_nulls_duplicates_and_missing_columns(
    stored, incoming, monkeypatch, rule, left_out
):
    source = stage(incoming.drop(*left_out))
    single_task = Merge(stored, source, ["id"], rule)
    monkeypatch.setattr(merge, "_FEW_BYTES", 0)
    distributed = Merge(stored, source, ["id"], rule)
    assert single_task.in_one_task and not distributed.in_one_task
    for actual, expected in (
        (single_task.changes(), distributed.changes()),
        (single_task.result(), distributed.result()),
    ):
        assert (
            values(actual, *expected.columns)
            == values(expected, *expected.columns)
            != []
        )


def test_small_merge_runs_one_spark_job_per_output(spark, stored, incoming):
    small_merge = Merge(stored, stage(incoming), ["id"], overwrite)
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    assert (stage(small_merge.changes()).count, stage(small_merge.result()).count) == (
        4,
        8,
    )
    assert scheduler.numTotalJobs() - jobs_before == 2
