"""Spark session setup, shared scratch storage and execution helpers."""

import json
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROW_LIMIT = 200_000

# Staged DataFrames up to this size are coalesced to one partition to avoid shuffles.
_SMALL_ROW_LIMIT = 10_000

# Target rows per task for sorts and Python stages, where rows occupy many times their shuffle size in memory.
ROWS_PER_TASK = 200_000

# Settings the library relies on, including in caller-provided sessions.
RUNTIME_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached DataFrames.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Listing a few years of weekly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat their query plans, so cache generated code and share it between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The steps that must succeed before the current step can commit.
_EARLIER_STEPS: ContextVar[tuple[Future, ...]] = ContextVar("earlier_steps", default=())


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply each runtime setting that is not already set on the session."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_folder(spark).rstrip('/')}/tickerloom/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class StagedFrame:
    """A materialized DataFrame with its row count and observed metrics (``figures``)."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the row count is low enough to broadcast or process in one task, assuming narrow rows."""
        return self.count <= BROADCAST_ROW_LIMIT

    @property
    def is_few(self) -> bool:
        return self.count <= _SMALL_ROW_LIMIT

    def lookup(self, *columns: str) -> DataFrame:
        """Select a narrow projection for a join, with a broadcast hint if it is small."""
        lookup_df = self.rows.select(*columns)
        return broadcast(lookup_df) if self.is_small else lookup_df


def _run_with_observation(
    rows: DataFrame, action: Callable[[DataFrame], Any], aggregates: dict[str, str]
) -> tuple[Any, dict]:
    """Run an action and return its result with the metrics observed in the same pass, as JSON values."""
    observation = Observation()
    metrics_sql = ", ".join(f"{expr} AS {name}" for name, expr in aggregates.items())
    result = action(
        rows.observe(observation, F.expr(f"to_json(struct({metrics_sql})) AS figures"))
    )
    return result, dict.fromkeys(aggregates) | json.loads(observation.get["figures"])


def stage(rows: DataFrame, /, **aggregates: str) -> StagedFrame:
    """Materialize a DataFrame, collecting its row count and small aggregates (``name="expr"``) in the same job."""
    staged_df, metrics = _run_with_observation(
        rows, materialize, aggregates | {"n_staged": "count(*)"}
    )
    n_rows = metrics.pop("n_staged")
    return StagedFrame(
        staged_df.coalesce(1) if n_rows <= _SMALL_ROW_LIMIT else staged_df,
        n_rows,
        metrics,
    )


def collect_metrics(rows: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Compute small global aggregates in one job without a shuffle."""
    return _run_with_observation(
        rows, lambda df: df.write.save(format="noop", mode="append"), aggregates
    )[1]


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most ``limit`` rows."""
    staged = stage(rows)
    return broadcast(staged.rows) if staged.count <= limit else staged.rows


def _required_task_count(spark: SparkSession, n_rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def compute_task_count(rows: DataFrame) -> int:
    """Count rows and return the number of tasks needed to stay within ``ROWS_PER_TASK`` and use every core."""
    return _required_task_count(rows.sparkSession, rows.count())


def repartition_by_row_count(rows: DataFrame, key: str) -> DataFrame:
    """Count rows and repartition by ``key``, sized as in ``compute_task_count``, unless they fit in one task."""
    n_rows = rows.count()
    return (
        rows.repartition(_required_task_count(rows.sparkSession, n_rows), key)
        if n_rows > ROWS_PER_TASK
        else rows
    )


def create_parameter_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small parameter DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    action: Callable[[], Any],
    *earlier: Future,
) -> Future:
    context = copy_context()
    context.run(_EARLIER_STEPS.set, (*_EARLIER_STEPS.get(), *earlier))
    return pool.submit(context.run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, waiting for all of them to finish before raising any exception."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def run_with_ordered_commits(
    spark: SparkSession, *steps: Callable[[], Any]
) -> list[Any]:
    """Run steps concurrently, committing their warehouse writes in the given order.

    If a step fails, later steps do not commit and its exception is raised. A step that reads an earlier
    step's output, or writes the same table, must first call ``await_earlier_steps``.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for step in steps:
            futures.append(_submit(pool, spark, step, *futures))
    return [future.result() for future in futures]


def await_earlier_steps() -> None:
    """Within ``run_with_ordered_commits``, wait for all preceding steps and raise if any of them failed."""
    for future in _EARLIER_STEPS.get():
        future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
