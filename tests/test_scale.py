"""Tests for cluster scalability: balanced tasks, no Cartesian products and durable intermediate results."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from tickerloom import session
from tickerloom.cli import get_named_queries
from tickerloom.operators.ordering import with_row_number
from tickerloom.operators.ranking import compute_ranking, compute_lazy_ranking
from tickerloom.plans.outcomes import compute_trade_outcomes
from tickerloom.queries.sql import statement
from tickerloom.session import (
    materialize,
    run_concurrently,
    generate_scratch_path,
    get_shared_folder,
)
from tickerloom.sources.tables import DAILY_BARS, PLANS
from tickerloom.sources.warehouse import read_table


@contextmanager
def configured(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_trade_outcomes_join_splits_skewed_partition(spark, tiny_data, plan_of):
    trades = spark.range(60_000, numPartitions=6).selectExpr(
        "id",
        "if(id < 50000, 'HOT', string(id)) AS symbol",
        "TIMESTAMP '2024-01-02 03:00:00Z' AS ts_open",
        "sin(id) AS entry_price",
        "cos(id) AS exit_price",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with configured(spark, skew_join_conf):
        plans, bars = (
            read_table(spark, tiny_data, table) for table in (PLANS, DAILY_BARS)
        )
        outcomes = compute_trade_outcomes(plans, trades, bars)
        outcomes.collect()
        assert "skew=true" in plan_of(outcomes)


@pytest.mark.parametrize(
    "name",
    [
        "plan_history",
        "retune_history",
        "active_config_by_date",
        "open_exposure",
        "response_health",
    ],
)
def test_as_of_and_range_lookups_use_equi_joins_without_python_udfs(
    spark, tiny_data, plan_of, name
):
    plan = plan_of(get_named_queries()[name](spark, tiny_data))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in plan
    ]


def test_symbol_lookup_uses_predicate_pushdown(spark, tiny_data, plan_of):
    assert "EqualTo(symbol,ABCD)" in plan_of(
        get_named_queries()["symbol_reward_lookup"](spark, tiny_data, "ABCD")
    )


def test_each_response_body_is_parsed_once(spark, tiny_data, plan_of):
    assert (
        plan_of(get_named_queries()["response_health"](spark, tiny_data)).count(
            "parseJson"
        )
        == 3
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    materialized = materialize(spark.range(5))
    assert (
        len(set(checkpoint_dir.iterdir()) - checkpoints_before) == 1
        and materialized.count() == 5
    )
    assert checkpoint_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)


def test_ranking_checkpoints_once_and_view_pushes_down_filter_without_checkpoint(
    spark, tmp_path, plan_of
):
    key_exprs = [
        "string(id) AS symbol",
        "date_add(DATE '2024-01-01', 7 * int(id % 3)) AS week_start",
    ]
    score_exprs = [
        "0.5D AS risk_score",
        "id / 30 AS reward_score",
        "id / 15 AS rr_ratio",
    ]
    spark.range(30).selectExpr(*key_exprs, *score_exprs).write.parquet(
        str(tmp_path / "scores")
    )
    scores = spark.read.parquet(str(tmp_path / "scores"))
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.iterdir())

    plan = plan_of(
        compute_lazy_ranking(scores).filter("week_start = DATE '2024-01-08'")
    )
    assert (
        plan.count("EqualTo(week_start,2024-01-08)") == plan.count("PushedFilters") == 2
    )
    assert not set(checkpoint_dir.iterdir()) - checkpoints_before
    ranked = compute_ranking(scores)
    assert (
        len(set(checkpoint_dir.iterdir()) - checkpoints_before) == 1
        and ranked.count() == 30
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered = with_row_number(
        spark.range(5000).selectExpr("id", "-id AS value"), "place", ["value"]
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered.filter("place = 5000 - id").count() == 5000


def test_cluster_requires_checkpoint_dir_config():
    def make_cluster_stub(settings: dict):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert generate_scratch_path(
        make_cluster_stub({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_scratch_path(make_cluster_stub({}), "x")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
