"""Digests of formatted conversations, used to verify that a training set matches its event log."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.chat import ChatTemplate
from tickerloom.llm.texts import iter_text_chunks

_DIGESTS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_BATCH_ROWS = 4096


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations``, and count and hash each conversation's turns and loss text.

    Turns are hashed as newline-terminated role and text. Single-part conversations are hashed before
    the shuffle. SHA-256 is sequential, so the parts of a split conversation are streamed in order
    through one task, which holds only a few in memory at a time.
    """
    parts = formatted.selectExpr(
        "conv_id",
        "part",
        "is_split",
        f"CAST(NULL AS struct<{_DIGESTS_SCHEMA}>) AS digests",
        "loss_spans",
        "formatted",
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def replace_text_with_digests(part: dict) -> dict:
        return part | {
            "digests": _digest_conversation([part], template),
            "loss_spans": [],
            "formatted": "",
        }

    def digest_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = [
                part if part["is_split"] else replace_text_with_digests(part)
                for part in chunk.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, chunk.schema)

    def build_digest_row(conv_parts: Iterator[dict]) -> dict:
        first = next(conv_parts)
        return {"conv_id": first["conv_id"]} | (
            first["digests"]
            or _digest_conversation(chain([first], conv_parts), template)
        )

    def digest_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_parts = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_text_chunks(batches)
        )
        rows = (
            build_digest_row(conv_parts)
            for _, conv_parts in groupby(sorted_parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    repartitioned = parts.mapInArrow(digest_unsplit, parts.schema).repartition(
        "conv_id"
    )
    return repartitioned.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_split, schema
    )
