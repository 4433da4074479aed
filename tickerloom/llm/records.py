"""Token ids stored as length-delimited binary records, with an offset index for random access.

A dataset is a folder with the layout below. All integers are little-endian.

``<shard>.records``
    One frame per document: payload length (8 bytes), length checksum (4), payload, and payload
    checksum (4). Checksums are masked CRC-32 (rotated and offset), so data with embedded checksums
    is protected as well. A payload holds the token id width in bytes (1), a flag for a non-null
    document id (1), the document id (8), and the token ids.
``<shard>.index``
    One entry per record plus an end sentinel: byte offset (8) and token offset (8).
``manifest``
    Parquet, one row per shard, including the shard's global token offset. It is written last and
    lists only files from successful tasks, so orphaned files from a lost executor are never read.

Executors access the folder through pyarrow filesystems.
"""

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tickerloom.llm.texts import (
    prepare_arrow_input,
    cache_per_worker,
    find_run_starts,
    iter_text_chunks,
)
from tickerloom.llm.token_ids import TextEncoder, is_plain_byte_level_bpe
from tickerloom.operators.ordering import with_running_aggregates
from tickerloom.session import materialize
from tickerloom.sources.files import Location

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<B?q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Standard offset for masked CRCs.
_MASK_DELTA = 0xA282EAD8

_TEXT_CHUNK_BYTES = 1 << 18
_RECORD_BATCH_BYTES = 2 << 20
_MANIFEST_SCHEMA = "shard string, n_records bigint, n_tokens bigint, n_bytes bigint"


class CorruptRecordError(OSError):
    """Raised when a record does not match its checksums or its index entry."""


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop URI to a pyarrow filesystem and path."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(
        quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
    )


class ShardReader:
    """Random-access shard reader for data loaders that run without Spark. Verifies checksums on every read."""

    def __init__(self, folder: str, shard: str):
        filesystem, root = _resolve_filesystem(folder)
        with filesystem.open_input_file(f"{root}/{shard}.index") as index_file:
            self.offsets, self.token_starts = (
                np.frombuffer(index_file.read(), "<i8").reshape(-1, 2).T
            )
        self._name = shard
        self._file = filesystem.open_input_file(f"{root}/{shard}.records")

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> Record:
        index = range(len(self))[index]
        return self.read(index, index + 1)[0]

    def read(self, start: int, stop: int) -> list[Record]:
        """Read the records in ``[start, stop)`` with a single request."""
        frame_offsets = (self.offsets[start : stop + 1] - self.offsets[start]).tolist()
        data = self._file.read_at(frame_offsets[-1], self.offsets[start])
        records = []
        for frame_start, frame_end in zip(frame_offsets, frame_offsets[1:]):
            payload = data[
                frame_start
                + _LENGTH_BYTES
                + _CHECKSUM_BYTES : frame_end
                - _CHECKSUM_BYTES
            ]
            if frame_record(payload) != data[frame_start:frame_end]:
                raise CorruptRecordError(
                    f"Record {start + len(records)} of shard {self._name} is damaged."
                )
            width, has_id, doc_id = struct.unpack_from(_HEADER_FORMAT, payload)
            records.append(
                Record(
                    doc_id if has_id else None,
                    np.frombuffer(payload, f"<u{width}", -1, _HEADER_BYTES),
                )
            )
        return records

    def shuffled(self, seed: int) -> Iterator[Record]:
        """Iterate over all records in a random order determined by ``seed``."""
        return (
            self[index] for index in np.random.default_rng(seed).permutation(len(self))
        )


def _encode_payloads(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[bytes, int]]:
    """Yield the payload and token count of each document."""
    width = encoder.id_type.itemsize
    for chunk in iter_text_chunks(batches, _TEXT_CHUNK_BYTES):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder(chunk["utf8"].to_pylist())
        ):
            yield struct.pack(
                _HEADER_FORMAT, width, doc_id is not None, doc_id or 0
            ) + ids, len(ids) // width


def _write_shards(
    payloads: Iterator[tuple[bytes, int]], folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's records to shards whose names sort in record order and are unique to the task attempt."""
    filesystem, root = _resolve_filesystem(folder)
    for shard_number, first_payload in enumerate(payloads):
        filesystem.create_dir(root)
        shard = f"shard-{TaskContext.get().partitionId():08}-{shard_number:06}-{uuid.uuid4().hex[:12]}"
        index = array("q", [0, 0])
        with filesystem.open_output_stream(
            f"{root}/{shard}.records", buffer_size=1 << 20
        ) as records_file:
            for payload, n_tokens in chain([first_payload], payloads):
                index.extend(
                    [
                        index[-2] + records_file.write(frame_record(payload)),
                        index[-1] + n_tokens,
                    ]
                )
                if index[-2] >= shard_bytes:
                    break
        with filesystem.open_output_stream(f"{root}/{shard}.index") as index_file:
            index_file.write(np.asarray(index, "<i8").tobytes())
        manifest_row = {
            "shard": shard,
            "n_records": len(index) // 2 - 1,
            "n_tokens": index[-1],
            "n_bytes": index[-2],
        }
        yield pa.RecordBatch.from_pylist([manifest_row])


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: Path | str,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the records sorted by ``doc_id``.

    Each task encodes one range of ids and rolls over to a new shard after ``shard_bytes``. Every row
    becomes exactly one record, regardless of text length; a null or empty text yields only ``end_id``.
    Null ids sort last, and duplicate ids are ordered by text hash. Empty input produces an empty manifest.
    A completed dataset is never overwritten. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    folder = Location(spark, str(folder)).absolute()
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a data set.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = is_plain_byte_level_bpe(tokenizer_json)
    get_encoder = cache_per_worker(
        spark, lambda: TextEncoder(tokenizer_json, by_word, end_id)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _encode_payloads(batches, get_encoder()), folder, shard_bytes
        )

    # Use the input partition id as the last sort key so that heavily duplicated rows do not cause skew.
    sort_keys = [asc_nulls_last("doc_id"), "digest", "origin"]
    keyed_df = docs.selectExpr(
        "CAST(doc_id AS bigint)",
        "text",
        "xxhash64(text) AS digest",
        "spark_partition_id() AS origin",
    )
    sorted_df = prepare_arrow_input(
        keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        ["doc_id"],
    )
    shards_df = with_running_aggregates(
        materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)),
        [],
        ["shard"],
        so_far=("sum", "n_tokens"),
    )
    shards_df.selectExpr(
        "* EXCEPT (so_far)", "so_far - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are packed as unsigned 32-bit integers. A corrupt record fails the read.
    """
    folder = Location(spark, str(folder)).absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with ShardReader(folder, manifest_row["shard"]) as reader:
                batch_starts = find_run_starts(
                    reader.offsets[:-1] // _RECORD_BATCH_BYTES
                ).tolist()
                for start, stop in zip(batch_starts, [*batch_starts[1:], len(reader)]):
                    records = reader.read(start, stop)
                    columns = {
                        "doc_id": pa.array(
                            [record.doc_id for record in records], pa.int64()
                        ),
                        "start": manifest_row["start"]
                        + reader.token_starts[start:stop],
                        "n_tokens": [len(record.ids) for record in records],
                        "ids": [
                            record.ids.astype("<u4").tobytes() for record in records
                        ],
                    }
                    yield pa.record_batch(columns)

    manifest_df = read_manifest(spark, folder)
    shards_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "shard")
    return shards_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
