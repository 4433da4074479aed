"""Helpers for collecting Spark task and shuffle metrics from the driver's status store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.market import INDEX_SYMBOL


@dataclass
class ExecutionMetrics:
    """Aggregated task metrics. ``most_rows`` is the maximum number of shuffle records read by a single task."""

    tasks: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows: int = 0


def measure_execution(action: Callable[[], object]) -> ExecutionMetrics:
    sc = SparkSession.active().sparkContext
    scala_sc = sc._jsc.sc()
    metrics = ExecutionMetrics()
    first_job_id = scala_sc.dagScheduler().numTotalJobs()
    action()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        range(first_job_id, scala_sc.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = scala_sc.statusStore().taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
        ):
            metrics.tasks += 1
            metrics.shuffled_rows += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics.shuffled_bytes += task_metrics.shuffleWriteMetrics().bytesWritten()
            metrics.most_rows = max(
                metrics.most_rows, task_metrics.shuffleReadMetrics().recordsRead()
            )
    return metrics


def market(n_symbols: int, n_days: int) -> DataFrame:
    """Generate synthetic daily bars with uncorrelated prices, starting 2024-01-01. The first symbol is the index."""
    price_expr = "100D + pmod(xxhash64(id), 100000) / 10000"
    return (
        SparkSession.active()
        .range(n_symbols * n_days)
        .selectExpr(
            f"if(id < {n_days}, '{INDEX_SYMBOL}', 'S' || (id DIV {n_days})) AS symbol",
            f"date_add(DATE '2024-01-01', int(id % {n_days})) AS date",
            *[
                f"{price_expr} AS {name}"
                for name in ("open", "high", "low", "close", "volume")
            ],
        )
    )
