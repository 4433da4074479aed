"""Market breadth and sector rotation queries."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import week_start
from tickerloom.jobs import breadth as jobs
from tickerloom.queries.inputs import create_scratch_warehouse
from tickerloom.research import estimates
from tickerloom.sources.tables import BREADTH, DAILY_BARS, ROTATION, SYMBOLS
from tickerloom.sources.warehouse import read_table


def breadth_rotation(
    spark: SparkSession, data_dir: str, as_written: bool = False
) -> DataFrame:
    """Return the latest week's sector rotation joined to the latest day's market breadth."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    jobs.breadth_rotation(warehouse, as_written=as_written)
    market_breadth = warehouse.read(BREADTH).selectExpr(
        f"{week_start('date')} AS week_start",
        "date AS as_of",
        "adv",
        "dec",
        "no_change",
        "adv_dec_ratio",
        "pct_above_ma20 AS market_above_ma20",
        "pct_above_ma50 AS market_above_ma50",
    )
    return (
        warehouse.read(ROTATION).drop("momentum_4w").join(market_breadth, "week_start")
    )


def as_written_breadth_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report as the legacy job stored it, without price moves or momentum, for migration validation."""
    return breadth_rotation(spark, data_dir, as_written=True)


def breadth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advances, declines and the share of symbols above their moving averages for every date."""
    return jobs.backfill_breadth(create_scratch_warehouse(spark, data_dir))


def sector_rotation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participation and median momentum for every week and sector."""
    return jobs.backfill_rotation(create_scratch_warehouse(spark, data_dir))


def sector_momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's one- and four-week momentum and its weekly rank."""
    return jobs.populate_sector_momentum(create_scratch_warehouse(spark, data_dir))


def approx_sector_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and spread of weekly momentum per sector."""
    bars = read_table(spark, data_dir, DAILY_BARS)
    symbols = read_table(spark, data_dir, SYMBOLS)
    return estimates.estimate_sector_momentum_spread(bars, symbols)


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded symbols per sector by week, month and overall, using stored sketches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    jobs.summarize_activity(warehouse)
    return estimates.estimate_active_symbols(warehouse.read(jobs.SECTOR_ACTIVITY))
