"""Shared helpers for corpus operators: SQL expression builders, sampling, and batched text processing with Arrow."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Distinguishes documents even when their ids are null or duplicated, and sorts null ids last.
DOCUMENT_SORT_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"
)

T = TypeVar("T")
ChunkFunction = Callable[[list[bytes]], Sequence[tuple]]


def words(text_expr: str) -> str:
    """Build a SQL expression that splits text on ASCII whitespace. Null text yields an empty array."""
    return rf"regexp_extract_all(coalesce({text_expr}, ''), r'\S+', 0)"


def let_expr(name: str, value: str, body: str) -> str:
    """Build a SQL expression that binds ``name`` to ``value`` in ``body``, evaluating ``value`` once per row.

    A derived column gives no such guarantee: the optimizer may inline its expression into a lambda or a filter.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, taking those with the lowest hash of ``key``."""
    key_hash = expr(f"pmod(xxhash64({key}), {1 << 40})")
    # Pre-filter so that each task does not contribute ``limit`` rows of its own to the final merge.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return df.where(key_hash < fraction * (1 << 40)).orderBy(key_hash, key).limit(limit)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes in the last column. Texts are never split."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        starts = find_run_starts(chunk_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def prepare_arrow_input(
    df: DataFrame, keep: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Select the ``keep`` columns, followed by the text as a binary ``utf8`` column.

    Also sets a small Arrow batch size unless the session configures one, since each batch has several off-heap copies.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.selectExpr(*keep, f"CAST(coalesce({text_col}, '') AS binary) AS utf8")


def map_texts(
    df: DataFrame,
    make_chunk_fn: Callable[[], ChunkFunction],
    ddl: str,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a Python function to each text and return the ``keep`` columns plus the result columns in ``ddl``.

    ``make_chunk_fn`` is called once per task. The function it returns receives UTF-8 texts in chunks
    of about ``chunk_bytes`` and must return one tuple per text.
    """
    result_schema = StructType.fromDDL(ddl)
    result_type = to_arrow_type(result_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_fn = None
        for chunk in iter_text_chunks(batches, chunk_bytes):
            chunk_fn = chunk_fn or make_chunk_fn()
            *passthrough_columns, texts = chunk.columns
            results = pa.array(chunk_fn(texts.to_pylist()), result_type)
            yield pa.record_batch(
                [*passthrough_columns, *results.flatten()],
                names=[*keep, *result_schema.names],
            )

    input_df = prepare_arrow_input(df, keep, text_col)
    return input_df.mapInArrow(
        map_partition, StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[list[bytes]], list[bool]]
) -> DataFrame:
    """Return the unmodified rows whose text satisfies ``predicate``, which receives chunks of UTF-8 texts."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield chunk.select(["row"]).filter(
                pa.array(predicate(chunk["utf8"].to_pylist()))
            )

    input_df = prepare_arrow_input(df, ["struct(*) AS row"])
    return input_df.mapInArrow(filter_partition, input_df.schema[:1]).select("row.*")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker and caches the result.

    Workers retain broadcast values across tasks, so a cache stored in one stays warm.
    """
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
