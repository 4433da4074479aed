"""Exact counts of frequent n-grams, computed over the deduplicated chunks of a prefix-free parse.

Each n-gram is counted once in the chunk that owns it, weighted by that chunk's frequency. Most n-grams are
rare, and materializing them all as text would shuffle many times the corpus size. Each length is therefore
first counted by hash, at five bytes per n-gram, and only where both its (n-1)-grams may be frequent. A hash's
count is an upper bound on the counts of its n-grams, so the resulting bitmap filter has no false negatives.
Candidates that pass the filter are then recounted exactly by text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickerloom.functions import aggregate_by
from tickerloom.llm.phrase_chunks import ChunkDictionary, SymbolSequence, combine_hashes
from tickerloom.llm.texts import find_run_starts, iter_text_chunks
from tickerloom.session import materialize

# Maximum bitmap size per n-gram length (16 MB). A denser bitmap only increases the false positive rate.
MAX_BITMAP_BITS = 1 << 27
_BITS_PER_HASH = 32

# Bytes of chunk data per hash aggregation group, and per batch processed by a task.
_GROUP_BYTES, _BATCH_BYTES = 4 << 20, 4 << 20
_FLUSH_THRESHOLD_ROWS = 1 << 20


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1).view(
        bool
    )


class _EntryBatch:
    """A batch of dictionary entries concatenated into one symbol sequence."""

    def __init__(self, batch: pa.RecordBatch, overlap: int):
        self.symbols = SymbolSequence(batch["chunk"].to_pylist())
        self.entry = np.repeat(np.arange(len(batch)), np.diff(self.symbols.borders))
        self.frequencies = batch["frequency"].to_numpy()
        self._seeds = batch["seed"].to_numpy().view(np.uint64)
        self._is_owned = np.ones(len(self.entry), bool)
        self._is_owned[self.symbols.borders[1:, None] - np.arange(1, overlap + 1)] = (
            False
        )

    def ngrams(
        self, max_length: int, bitmaps: Sequence[Broadcast]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and hashes of owned n-grams that pass the filters, for lengths 1 to ``max_length``.

        ``bitmaps[0]`` is the filter for bigrams.
        """
        hashes = combine_hashes(self._seeds[self.entry], self.symbols.hashes)
        is_candidate = self.symbols.is_word
        positions = np.flatnonzero(is_candidate)
        for length in range(1, max_length + 1):
            if length > 1:
                positions = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
                hashes[positions] = combine_hashes(
                    hashes[positions], self.symbols.hashes[positions + length - 1]
                )
                if length - 2 < len(bitmaps):
                    positions = positions[
                        _bitmap_contains(bitmaps[length - 2].value, hashes[positions])
                    ]
                is_candidate = np.zeros(len(hashes), bool)
                is_candidate[positions] = True
            owned_positions = positions[self._is_owned[positions]]
            yield owned_positions, hashes[owned_positions]


def _select_count_inputs(dictionary: ChunkDictionary) -> DataFrame:
    return dictionary.entries.selectExpr(
        "lang", "xxhash64(lang) AS seed", "frequency", "chunk"
    )


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of weights for each."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(weights[order], starts, dtype=np.int64)


def _find_frequent_hashes(
    dictionary: ChunkDictionary, bitmaps: Sequence[Broadcast], min_count: int
) -> DataFrame:
    """Return the 32-bit ``hash`` values of the next n-gram length that occur at least ``min_count`` times.

    Each task pre-aggregates a batch into one packed row per group, so even the most frequent n-gram
    shuffles only one entry per batch.
    """
    overlap = dictionary.overlap
    n_groups = np.uint64(1 + dictionary.n_bytes // _GROUP_BYTES)
    group_shift = np.uint64(32)
    count_dtype = np.min_scalar_type(min_count)

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, _BATCH_BYTES):
            entries = _EntryBatch(batch, overlap)
            *_, (positions, hashes) = entries.ngrams(len(bitmaps) + 2, bitmaps)
            if len(positions):
                keys = (
                    hashes >> group_shift
                ) % n_groups << group_shift | hashes.astype(np.uint32)
                keys, counts = _sum_by_key(
                    keys, entries.frequencies[entries.entry[positions]]
                )
                starts = find_run_starts(keys >> group_shift)
                columns = keys.astype(np.uint32), np.minimum(counts, min_count).astype(
                    count_dtype
                )
                packed_columns = [
                    [part.tobytes() for part in np.split(column, starts[1:])]
                    for column in columns
                ]
                group_ids = (keys[starts] >> group_shift).astype(np.int64)
                yield pa.record_batch(
                    [group_ids, *packed_columns],
                    names=["hash_group", "hashes", "counts"],
                )

    def merge_and_filter_counts(group: pa.Table) -> pa.Table:
        hashes, counts = (
            b"".join(group[name].to_pylist()) for name in ("hashes", "counts")
        )
        hashes, counts = _sum_by_key(
            np.frombuffer(hashes, np.uint32), np.frombuffer(counts, count_dtype)
        )
        return pa.table({"hash": hashes[counts >= min_count].astype(np.int64)})

    packed_df = _select_count_inputs(dictionary).mapInArrow(
        pack_partial_counts, "hash_group bigint, hashes binary, counts binary"
    )
    return packed_df.groupBy("hash_group").applyInArrow(
        merge_and_filter_counts, "hash bigint"
    )


def _build_bitmap_filters(
    dictionary: ChunkDictionary, min_count: int, max_bits: int
) -> list[Broadcast]:
    """Broadcast a bitmap of frequent hashes per n-gram length, from bigrams up, while it stays selective."""
    bitmaps = []
    for _ in range(dictionary.overlap):
        frequent_df = materialize(
            _find_frequent_hashes(dictionary, tuple(bitmaps), min_count)
        )
        n_hashes = frequent_df.count()
        if n_hashes > max_bits:
            break
        bitmap = np.zeros(
            max(1 << min(_BITS_PER_HASH * n_hashes, max_bits // 2).bit_length(), 64)
            // 64,
            "<i8",
        )
        bits_df = frequent_df.selectExpr(
            f"int(hash DIV 64 % {len(bitmap)}) AS cell",
            "shiftleft(1L, int(hash % 64)) AS bit",
        )
        nonzero_cells = aggregate_by(bits_df, ["cell"], bits="bit_or(bit)").toArrow()
        bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        bitmaps.append(
            frequent_df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
        )
        if not n_hashes:
            break
    return bitmaps


def count_phrases(
    dictionary: ChunkDictionary, min_count: int, max_bitmap_bits: int = MAX_BITMAP_BITS
) -> DataFrame:
    """Return each ``phrase`` of up to ``overlap + 1`` words with ``frequency >= min_count``, per ``lang``.

    Words are joined by single spaces, and occurrences may overlap. The empty phrase holds the language's
    total word count. ``max_bitmap_bits`` caps the size of each broadcast and only affects performance.
    """
    overlap = dictionary.overlap
    bitmaps = _build_bitmap_filters(dictionary, min_count, max_bitmap_bits)

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "phrase"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "n"])

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        entries = _EntryBatch(batch, overlap)
        for length, (positions, _) in enumerate(
            entries.ngrams(overlap + 1, bitmaps), 1
        ):
            entry_indices = entries.entry[positions]
            phrases = entries.symbols.spell(positions, positions + length)
            counts = pa.table(
                {
                    "lang": batch["lang"].take(entry_indices),
                    "phrase": phrases,
                    "n": entries.frequencies[entry_indices],
                }
            )
            yield (counts := merge_counts([counts]))
            if length == 1:
                yield merge_counts(
                    [counts.set_column(1, "phrase", pa.repeat(b"", len(counts)))]
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in iter_text_chunks(batches, _BATCH_BYTES):
            buffer.extend(count_batch(batch))
            if sum(map(len, buffer)) > _FLUSH_THRESHOLD_ROWS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts_df = _select_count_inputs(dictionary).mapInArrow(
        count_partition, "lang string, phrase binary, n bigint"
    )
    frequent_df = aggregate_by(
        partial_counts_df, ["lang", "phrase"], frequency="sum(n)"
    ).filter(f"frequency >= {min_count}")
    return frequent_df.selectExpr(
        "lang", "rtrim(string(phrase)) AS phrase", "frequency"
    )
