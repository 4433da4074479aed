"""Queries for risk and reward scores, their configuration and the ranking."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions import aggregate_by
from tickerloom.functions.technical import SeriesWindow
from tickerloom.jobs import scores as jobs
from tickerloom.jobs.indicators import populate_indicators
from tickerloom.jobs.prices import ingest_intraday
from tickerloom.jobs.scores import score_history
from tickerloom.jobs.views import RANKING_VIEW, publish
from tickerloom.operators.config import RISK_FEATURES, get_config_by_date
from tickerloom.operators.indicators import weekly_closes
from tickerloom.operators.ranking import compute_ranking
from tickerloom.operators.reward import REWARD_NORM_COLUMNS, with_reward
from tickerloom.operators.risk import with_risk_features
from tickerloom.queries.inputs import (
    generate_scratch_database_name,
    create_scratch_warehouse,
)
from tickerloom.research import rescoring
from tickerloom.session import run_concurrently, generate_scratch_path
from tickerloom.sources.responses import read_responses
from tickerloom.sources.tables import (
    DAILY_BARS,
    FUNDAMENTALS,
    NORM_BOUNDS,
    RAW_FUNDAMENTALS,
    RAW_PRICES,
    REWARD_SCORES,
    RISK_SCORES,
    RISK_WEIGHTS,
    SYMBOLS,
    TRADES,
)
from tickerloom.sources.warehouse import Warehouse, read_table


def weekly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly risk job and return each symbol's stored score as of its latest bar."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    jobs.weekly_risk(warehouse)
    return warehouse.read(RISK_SCORES)


def weekly_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly reward job and return each symbol's stored score as of its latest bar."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    jobs.weekly_reward(warehouse)
    return warehouse.read(REWARD_SCORES)


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill risk scores for all symbols and weeks, using the configuration active at the time."""
    return jobs.backfill_risk(create_scratch_warehouse(spark, data_dir))


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four unscaled features behind the risk score for all symbols and weeks."""
    closes = weekly_closes(read_table(spark, data_dir, DAILY_BARS))
    features = with_risk_features(closes, read_table(spark, data_dir, FUNDAMENTALS))
    return features.selectExpr("symbol", "week_start", "date", *RISK_FEATURES)


def reward_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reward scores for all symbols and weeks."""
    return jobs.backfill_reward(create_scratch_warehouse(spark, data_dir))


def risk_reward_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both scores, their ratio and the rank per symbol and week, and register the result as a temp view."""
    ranked = compute_ranking(score_history(create_scratch_warehouse(spark, data_dir)))
    ranked.createOrReplaceTempView(RANKING_VIEW)
    return ranked


def publish_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three snapshots of the published views, read from a separate Spark session between writes.

    Snapshots are taken after scoring the initial bars, the risk of new trading sessions, and then their reward.
    """
    warehouse = create_scratch_warehouse(spark, sized_for=data_dir)
    database = generate_scratch_database_name()
    input_tables = (SYMBOLS, FUNDAMENTALS, DAILY_BARS, RISK_WEIGHTS, NORM_BOUNDS)
    run_concurrently(
        spark,
        *[
            partial(warehouse.replace, table, read_table(spark, data_dir, table))
            for table in input_tables
        ],
    )
    publish(warehouse, database)
    writer = Warehouse(spark, warehouse.root)
    reader_session = spark.newSession()
    snapshot_path = generate_scratch_path(spark, "moments")
    reader_session.sql(f"USE {database}")

    def write_snapshot(snapshot_id: int) -> None:
        reader_session.sql(f"""
            SELECT {snapshot_id}L AS moment, ranked.*, (SELECT effective_from FROM v_active_risk_weights) AS weights_from,
                   (SELECT effective_from FROM v_active_norm_params) AS bounds_from, coalesce(n_bars, 0) AS n_bars
            FROM {RANKING_VIEW} ranked
            LEFT JOIN (SELECT symbol, count(*) AS n_bars FROM {DAILY_BARS.name} GROUP BY symbol) USING (symbol)
            """).write.parquet(snapshot_path, mode="append")

    populate_indicators(writer)
    jobs.weekly_scores(writer)
    write_snapshot(1)
    ingest_intraday(writer, read_responses(spark, data_dir, RAW_PRICES))
    populate_indicators(writer)
    jobs.weekly_risk(writer)
    write_snapshot(2)
    jobs.weekly_reward(writer)
    write_snapshot(3)
    return spark.read.parquet(snapshot_path)


def active_config_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk weights and normalization bounds active on each trading date."""
    return get_config_by_date(
        *(
            read_table(spark, data_dir, table)
            for table in (DAILY_BARS, RISK_WEIGHTS, NORM_BOUNDS)
        )
    )


def symbol_reward_lookup(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return one symbol's weekly reward scores, numbered newest first. Defaults to the most traded symbol."""
    if symbol is None:
        trade_counts = aggregate_by(
            read_table(spark, data_dir, TRADES).filter("symbol IS NOT NULL"),
            ["symbol"],
            n="count(*)",
        )
        symbol = trade_counts.selectExpr("min_by(symbol, struct(-n, symbol))").first()[
            0
        ]
    bars = read_table(spark, data_dir, DAILY_BARS).filter(col("symbol") == symbol)
    row_number_expr = f"CAST({SeriesWindow('symbol', 'week_start DESC').over('row_number()')} AS bigint) AS row_no"
    return with_reward(weekly_closes(bars)).selectExpr(
        "symbol", "week_start", row_number_expr, *REWARD_NORM_COLUMNS, "reward_score"
    )


def as_written_rank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks under the legacy and corrected reward formulas."""
    return rescoring.compare_legacy_ranks(
        score_history(create_scratch_warehouse(spark, data_dir))
    )


def extended_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking extended with measured beta and sector strength, alongside the default rank."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return rescoring.extended_ranking(
        score_history(warehouse), warehouse.read(DAILY_BARS), warehouse.read(SYMBOLS)
    )


def risk_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the risk history using point-in-time debt ratios."""
    scores = score_history(create_scratch_warehouse(spark, data_dir))
    return rescoring.rescore_risk_point_in_time(
        scores, read_responses(spark, data_dir, RAW_FUNDAMENTALS)
    )


def risk_bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week transitions between risk buckets, by sector."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return rescoring.compute_bucket_transitions(
        score_history(warehouse), warehouse.read(SYMBOLS)
    )
