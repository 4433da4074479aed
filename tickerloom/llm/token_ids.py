"""Encode texts to token ids with a ``tokenizers`` file, calling the tokenizer only for uncached words."""

import codecs
import json
import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tickerloom.llm.word_cache import WordCache

_WORDS_PER_CALL = 32

# Leading bytes that never start a whitespace character. Unicode spaces start with 0xC2 or 0xE1 to 0xE3.
_NON_WHITESPACE_BYTES = bytes(
    byte for byte in range(0x21, 0x100) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)
)

# Words that a byte-level pre-tokenizer never splits. Limited to letters of up to two bytes,
# on which recent Unicode versions agree.
_PLAIN_WORD_PATTERN = re.compile(
    f" ?[{''.join(filter(str.isalpha, map(chr, range(0x800))))}]+"
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100, in order.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# This byte never occurs in UTF-8, so no learned merge crosses it.
_SEPARATOR_BYTE = 0xFF


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def is_plain_byte_level_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens never cross word boundaries."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
        and [token for token in model["vocab"] if chr(_SEPARATOR_BYTE) in token]
        == [chr(_SEPARATOR_BYTE)]
        and not any(
            [
                pre_tokenizer.get("add_prefix_space"),
                config.get("normalizer"),
                *unsupported_options,
            ]
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where a byte-level tokenizer always splits and both sides encode independently.

    These are before the last whitespace character preceding a word, also after it if it is a newline,
    and between an ASCII letter and punctuation.
    """

    def is_in(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(byte in byte_set for byte in range(256))),
            bool,
        )

    is_start = np.zeros(len(data), bool)
    next_is_non_whitespace = is_in(_NON_WHITESPACE_BYTES)[1:]
    is_start[:-1] = is_in(b" \n")[:-1] & next_is_non_whitespace
    is_start[1:] |= (data[:-1] == 0x0A) & next_is_non_whitespace
    is_start[1:] |= (
        is_in(string.ascii_letters.encode())[:-1]
        & is_in(string.punctuation.encode())[1:]
    )
    return is_start


class TextEncoder:
    """Encodes each text to packed token ids, using the narrowest dtype that fits the vocabulary and ``end_id``.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(
        self, tokenizer_json: str, by_word: bool, end_id: int, **cache_sizes: int
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._end = np.array([end_id], self.id_type).tobytes()
        self._cache = WordCache(self.id_type, **cache_sizes) if by_word else None

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if self._cache is None:
            decoded = (text.decode(errors="replace") for text in texts)
            return [
                self._encode(self._tokenizer, [text]).tobytes() + self._end
                for text in decoded
            ]
        # Append a tab to each text so that its trailing whitespace is not mistaken for the start of a word.
        parts = [
            part
            for text in texts
            for part in (text.decode(errors="replace").encode(), b"\t")
        ]
        data = b"".join(parts)
        part_offsets = np.cumsum([0, *map(len, parts)])
        is_boundary = np.append(_find_word_starts(np.frombuffer(data, np.uint8)), True)
        is_boundary[part_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, token_offsets = self._cache.ids(data, word_offsets, self._encode_words)
        spans = (
            token_offsets[np.searchsorted(word_offsets, part_offsets[:-1])]
            .reshape(-1, 2)
            .tolist()
        )
        return [ids[start:end].tobytes() + self._end for start, end in spans]

    def _encode(self, tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )

    def _encode_plain(self, words: list[bytes]) -> np.ndarray:
        """Encode words that need no pre-tokenization directly with the model, in batches, which halves the cost."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        joined = map(bytes([_SEPARATOR_BYTE]).join, batches)
        ids = self._encode(
            self._bare_model,
            [
                codecs.charmap_decode(text, None, _BYTE_LEVEL_ALPHABET)[0]
                for text in joined
            ],
        )
        return ids[ids != self._bare_model.token_to_id(chr(_SEPARATOR_BYTE))]

    def _encode_words(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode mixed words, then plain words, and recover each word's token offset and count from byte lengths."""
        is_plain = np.array(
            [
                _PLAIN_WORD_PATTERN.fullmatch(word.decode()) is not None
                for word in words
            ],
            bool,
        )
        order = np.argsort(is_plain, kind="stable")
        n_mixed = len(words) - is_plain.sum()
        words = [words[index] for index in order.tolist()]
        mixed_ids = self._encode(
            self._tokenizer, [word.decode() for word in words[:n_mixed]]
        )
        ids = np.concatenate([mixed_ids, self._encode_plain(words[n_mixed:])])

        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum([0, *map(len, words)]), "right"
        )
        inverse_order = np.argsort(order, kind="stable")
        return ids, token_offsets[inverse_order], np.diff(token_offsets)[inverse_order]
