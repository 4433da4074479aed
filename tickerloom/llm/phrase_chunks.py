"""Prefix-free parsing of texts into a dictionary of chunks (Boucher et al., 2019), with words as symbols.

A window of ``overlap`` words is a trigger if its hash is divisible by a fixed modulus. A chunk spans from
the start of one trigger to the end of the next. Boundaries are content-defined, so a repeated passage yields
the same chunks wherever it occurs, and the dictionary stores each chunk once with its frequency.

Adjacent chunks share a trigger. A chunk owns the n-grams that start before its closing trigger, so each
n-gram of up to ``overlap + 1`` words is owned by exactly one chunk and is fully contained in it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tickerloom.functions import aggregate_by
from tickerloom.llm.texts import concat_ranges, prepare_arrow_input, iter_text_chunks
from tickerloom.session import generate_scratch_path

# Clause punctuation and line breaks are normalized to this delimiter, which phrases cannot contain.
_BREAK = b"."
_NORMALIZATION_TABLE = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _BREAK * 9).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = (left * _HASH_MULTIPLIER ^ right) * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


class SymbolSequence:
    """The symbols (words and delimiters) of concatenated texts. Each symbol must be followed by a single space.

    ``borders`` holds the index of each text's first symbol, followed by the total symbol count. Each symbol is
    hashed from its length and its first and last eight bytes. Collisions affect performance, never the counts.
    """

    def __init__(self, texts: list[bytes]):
        padded = b"".join([*texts, bytes(8)])
        self._bytes = np.frombuffer(padded, np.uint8)
        self._offsets = np.append(0, np.flatnonzero(self._bytes == 0x20) + 1)
        self.borders = np.searchsorted(self._offsets, np.cumsum([0, *map(len, texts)]))

        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets) - 1
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = uint64_view[starts] << excess_bits
        tail = uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
        self.hashes = combine_hashes(
            (head >> excess_bits) + lengths.astype(np.uint64), tail
        )
        self.is_word = self._bytes[starts] != _BREAK[0]

    def spell(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the bytes of each symbol range from ``start_indices`` (inclusive) to ``end_indices`` (exclusive)."""
        starts = self._offsets[start_indices]
        lengths = self._offsets[end_indices] - starts
        buffers = (
            np.append(0, lengths.cumsum()),
            self._bytes[concat_ranges(starts, lengths)],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        ).cast("binary")


@dataclass(frozen=True)
class ChunkDictionary:
    """The distinct ``chunk`` values per language with their ``frequency``, and their total size in bytes."""

    entries: DataFrame
    overlap: int
    n_bytes: int


def split_into_chunks(
    texts: list[bytes], overlap: int, mean_words: int
) -> tuple[np.ndarray, pa.Array]:
    """Split texts into chunks and return ``(text_indices, chunks)`` in input order.

    Every text is padded on both sides with a window of delimiters, which is always a trigger.
    """
    padding = (_BREAK + b" ") * overlap
    normalized = (
        b" ".join(
            [
                *text.translate(_NORMALIZATION_TABLE)
                .replace(_BREAK, b" %b " % _BREAK)
                .split(),
                b"",
            ]
        )
        for text in texts
    )
    symbols = SymbolSequence([*(padding + text for text in normalized), padding])
    window_hashes = symbols.hashes
    for offset in range(1, overlap):
        window_hashes = combine_hashes(window_hashes[:-1], symbols.hashes[offset:])
    is_trigger = window_hashes % np.uint64(mean_words) == 0
    is_trigger[symbols.borders[:-1]] = True
    triggers = np.flatnonzero(is_trigger)
    text_indices = np.searchsorted(symbols.borders, triggers[:-1], "right") - 1
    return text_indices, symbols.spell(triggers[:-1], triggers[1:] + overlap)


def build_dictionary(
    docs: DataFrame, overlap: int, mean_words: int = 32
) -> ChunkDictionary:
    """Chunk each ``text`` in full and write the distinct chunks per ``lang`` to the shared scratch directory.

    ASCII letters are lowercased, a null language becomes ``und``, and a null text is treated as empty.
    ``mean_words`` is the expected distance between triggers and only affects performance.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            text_indices, chunks = split_into_chunks(
                batch["utf8"].to_pylist(), overlap, mean_words
            )
            yield pa.record_batch(
                [batch["lang"].take(text_indices), chunks], names=["lang", "chunk"]
            )

    chunks_df = prepare_arrow_input(
        docs, ["coalesce(string(lang), 'und') AS lang"]
    ).mapInArrow(chunk_partition, "lang string, chunk binary")
    entries_df = aggregate_by(chunks_df, ["lang", "chunk"], frequency="count(*)")
    size_observation = Observation()
    path = generate_scratch_path(docs.sparkSession, "chunk-dictionary")
    entries_df.observe(
        size_observation, expr("sum(length(chunk)) AS n_bytes")
    ).write.parquet(path)
    stored_df = docs.sparkSession.read.schema(entries_df.schema).parquet(path)
    return ChunkDictionary(stored_df, overlap, size_observation.get["n_bytes"] or 0)
