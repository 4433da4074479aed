"""A vectorized word-to-token-ids cache that looks up a whole chunk of text in a few array operations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tickerloom.llm.texts import concat_ranges

# Returns the token ids of the given words as one array, plus each word's start offset and token count.
WordEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]

_KEY_BYTES = 16
_SLOT_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "i4"), ("count", "i4")]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The 64-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _pack_keys(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack each word's first 16 bytes into two uint64s, inverted so that zero marks the end (UTF-8 has no 0xFF)."""
    inverted_windows = ~np.ndarray(
        len(data) + 8, "<u8", data + bytes(_KEY_BYTES), strides=1
    )
    return [
        inverted_windows[starts + offset]
        & _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
        for offset in (0, 8)
    ]


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Slots store the full word, so there are no false hits. Words too long for a slot are encoded once per chunk.
    Token ids are stored in a shared pool, and the cache is cleared when the pool is full.
    """

    def __init__(self, id_type: np.dtype, slot_bits: int = 21, pool_ids: int = 1 << 23):
        self._shift = 64 - slot_bits
        self._pool_ids = pool_ids
        self._slots = np.zeros(1 << slot_bits, _SLOT_DTYPE)
        self._pool = np.empty(pool_ids, id_type)
        self._used = 0

    def ids(
        self, data: bytes, word_offsets: np.ndarray, encode: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words delimited by ``word_offsets``, and the token offset at each boundary."""
        if self._used > self._pool_ids:
            self._slots[:], self._used = 0, 0
        lengths = np.diff(word_offsets)
        head, tail = _pack_keys(data, word_offsets[:-1], lengths)
        slot_idx = (
            (head * _HASH_MULTIPLIER + tail) * _HASH_MULTIPLIER >> self._shift
        ).view(np.int64)
        entries = self._slots.take(slot_idx)
        misses = np.flatnonzero(
            (entries["head"] != head)
            | (entries["tail"] != tail)
            | (lengths > _KEY_BYTES)
        )

        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(lengths),
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        entries[misses] = np.rec.fromarrays(
            [head[misses], tail[misses], *self._add(words.take(misses), encode)],
            _SLOT_DTYPE,
        )
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots.put(slot_idx[cacheable], entries.take(cacheable))
        return self._pool[concat_ranges(entries["start"], entries["count"])], np.append(
            0, entries["count"].cumsum()
        )

    def _add(
        self, words: pa.Array, encode: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word into the pool and return every word's pool offset and token count."""
        dict_encoded = words.dictionary_encode()
        ids, starts, counts = encode(dict_encoded.dictionary.to_pylist())
        pool_offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[pool_offset : self._used] = ids
        return pool_offset + starts[dict_encoded.indices], counts[dict_encoded.indices]
