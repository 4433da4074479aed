"""Shared helpers for reading, validating and ordering raw vendor responses.

Parsers never drop invalid input. They return it with a ``reason`` and the offending ``content``, both
null on valid rows, so that a job can parse once and route accepted and rejected rows separately.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions import derive_columns
from tickerloom.functions.documents import json_elements, with_parsed_json
from tickerloom.market import INDEX_SYMBOL
from tickerloom.sources.files import Location, read_export, read_files, table_path
from tickerloom.sources.tables import RAW_REPLIES, Table, partition_by_month

# ``seq`` is an element's 1-based position in its response, or 0 for the response as a whole.
INGESTION_ORDER = "struct(fetched_at, response_id, seq)"
INGESTION_ORDER_DESC = "fetched_at DESC, response_id DESC, seq DESC"

QUARANTINE_DDL = "fetch_date date, response_id bigint, seq bigint, symbol string, reason string, content string"

# Spark packs files smaller than the first threshold into one task. Below the second, one task is faster than a shuffle.
_SMALLEST_SPLIT_BYTES = 4 << 20
_NEGLIGIBLE_BYTES = 128 << 10


def repartition_for_parsing(responses: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition inputs too small to give every core a split, since bodies compress well but are costly to parse.

    Larger inputs, and those of negligible size, are parsed without a shuffle.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses.repartition(cores)
        if _NEGLIGIBLE_BYTES < n_bytes < cores * _SMALLEST_SPLIT_BYTES
        else responses
    )


def read_responses(spark: SparkSession, landing_dir: str, table: Table) -> DataFrame:
    """Read all raw responses with their declared schema."""
    return repartition_for_parsing(
        read_export(spark, landing_dir, table),
        Location(spark, table_path(landing_dir, table)).size(),
    )


def read_llm_replies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw LLM replies, or return an empty DataFrame if there are none yet."""
    path = table_path(landing_dir, RAW_REPLIES)
    return read_files(
        spark, RAW_REPLIES, [path] if Location(spark, path).exists() else []
    )


def classify_responses(responses: DataFrame, expected_shape: str) -> DataFrame:
    """Parse ``body`` into ``doc`` and ``shape``, and add an ``outcome`` column.

    The outcome is the first match among 'missing', 'malformed', 'error' (the vendor's error
    object), 'wrong_shape', 'empty' and 'ok'.
    """
    return derive_columns(
        with_parsed_json(responses, "body"),
        outcome=rf"""
            CASE WHEN shape IN ('missing', 'malformed') THEN shape
                 WHEN shape = 'object' AND try_variant_get(doc, '$.error') IS NOT NULL THEN 'error'
                 WHEN shape != '{expected_shape}' THEN 'wrong_shape'
                 WHEN body RLIKE r'^\s*[\[{{]\s*[\]}}]' THEN 'empty'
                 ELSE 'ok' END""",
    )


def explode_array_elements(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per array element, with the variant ``element`` and its position ``seq``.

    A response that is not a non-empty array produces one rejected row, with its outcome as the reason.
    """
    passthrough_columns = [name for name in responses.columns if name != "body"]
    classified = derive_columns(
        classify_responses(responses, "array"),
        reason="nullif(outcome, 'ok')",
        content="CASE WHEN outcome != 'ok' THEN body END",
    )
    elements = classified.selectExpr(
        *passthrough_columns,
        "reason",
        "content",
        f"posexplode_outer({json_elements('doc')}) AS (seq, element)",
    )
    return derive_columns(elements, seq="coalesce(seq + 1L, 0L)")


def reject_where(
    parsed: DataFrame, condition: str, reason: str, content: str = "NULL"
) -> DataFrame:
    """Mark rows matching ``condition`` as rejected, unless they already have a rejection reason."""
    return derive_columns(
        parsed,
        content=f"CASE WHEN reason IS NOT NULL THEN content WHEN {condition} THEN {content} END",
        reason=f"CASE WHEN reason IS NOT NULL THEN reason WHEN {condition} THEN '{reason}' END",
    )


def reject_unknown_symbols(
    parsed: DataFrame, symbols: DataFrame, allow_index: bool = False
) -> DataFrame:
    """Reject rows whose symbol has no exact match in the symbol table."""
    joined = parsed.join(
        symbols.selectExpr("symbol", "true AS is_listed"), "symbol", "left"
    )
    is_unknown = (
        f"is_listed IS NULL AND symbol != '{INDEX_SYMBOL}'"
        if allow_index
        else "is_listed IS NULL"
    )
    return reject_where(joined, is_unknown, "unknown_symbol").drop("is_listed")


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason", "content")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected rows in the quarantine table schema."""
    rejected = parsed.filter("reason IS NOT NULL")
    return rejected.selectExpr(
        "fetch_date", "response_id", "seq", "symbol", "reason", "content"
    ).distinct()


def quarantine_table(job_name: str) -> Table:
    """Return the table definition for a job's rejected rows."""
    key = ("fetch_date", "response_id", "seq")
    return Table(
        f"quarantine_{job_name}",
        QUARANTINE_DDL,
        key,
        filing=partition_by_month("fetch_date"),
    )
