"""Token counts for a unigram tokenizer, computed without materializing the tokens.

Texts are split into pre-tokens at boundaries that no piece can span, which mostly yields words with
their leading space. Each task inserts its distinct pre-tokens into a trie. Each node is a prefix whose
Viterbi forward score (the score of its best segmentation) is computed once from its ancestors and shared
by all words with that prefix. A word's token count is stored at its terminal node. No shuffle is needed.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickerloom.functions import aggregate_by
from tickerloom.llm.texts import ChunkFunction, map_texts

# SentencePiece's space marker, and how far below the rarest piece it scores an unknown character.
_SPACE_SIGN, _UNKNOWN_PENALTY = "\u2581", 10.0

# Larger than the number of Unicode code points, and odd so that edge keys hash evenly in a dict.
_EDGES_PER_NODE = 1_299_709

_TEXT_CHUNK_BYTES = 4 << 20
_COUNTS_SCHEMA = "n_tokens bigint, n_pre_tokens bigint, n_bytes bigint"


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary that maps pieces to log probabilities.

    Out-of-vocabulary characters fall back to one token per byte. ``normalize`` is applied to each text first.
    """

    log_probabilities: Mapping[str, float]
    normalize: Callable[[str], str] = str


def load_unigram_model(
    model_path: Path | str, scores_are_ranks: bool = False
) -> UnigramModel:
    """Load the pieces, scores and normalizer from a SentencePiece model file.

    BPE models store merge ranks rather than probabilities. With ``scores_are_ranks``, probabilities are
    derived from vocabulary position using Zipf's law. The resulting counts are those of a unigram
    tokenizer over the same vocabulary and only approximate the BPE model's own counts.
    """
    processor = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = processor.get_score(piece_ids)
    if scores_are_ranks:
        frequencies = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(frequencies / frequencies.sum()).tolist()
    pieces = [
        piece.replace(_SPACE_SIGN, " ") for piece in processor.id_to_piece(piece_ids)
    ]
    return UnigramModel(
        dict(zip(pieces, scores)),
        lambda text: processor.normalize(text).replace(_SPACE_SIGN, " "),
    )


class PrefixTrie:
    """A trie of pre-tokens that stores the score and token count of each prefix's best segmentation."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        # Index every suffix of each piece so that the backward scan can stop as soon as no piece can match.
        self._endings = {
            piece[start:]: -math.inf
            for piece in log_probabilities
            for start in range(len(piece))
        }
        self._endings.update(log_probabilities)
        self._unknown = min(log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        self._children, self._scores, self._counts = (
            {},
            array("d", [0]),
            array("q", [0]),
        )
        self._terminal_counts = {}

    def __len__(self) -> int:
        return len(self._children)

    def token_counts(self, words: list[bytes]) -> list[int]:
        """Return the token count of each pre-token, inserting any that are not yet in the trie."""
        cache = self._terminal_counts
        return [
            cache.get(word) or cache.setdefault(word, self._insert(word.decode()))
            for word in words
        ]

    def _insert(self, word: str) -> int:
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, word):
            edge_key = node * _EDGES_PER_NODE + code_point
            node = children.get(edge_key) or children.setdefault(
                edge_key, self._extend(word, path)
            )
            path.append(node)
        return self._counts[node]

    def _extend(self, word: str, path: list[int]) -> int:
        """Add a node below ``path``, scored by its best final piece, and return its id. Ties go to the longest piece."""
        suffix_scores = self._endings
        scores = self._scores
        end = len(path)
        best_score, best_count = -math.inf, 0
        if suffix_scores.get(word[end - 1], best_score) == best_score:
            best_score = scores[path[-1]] + self._unknown
            best_count = self._counts[path[-1]] + len(word[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(word[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                best_count = self._counts[path[start]] + 1
        scores.append(best_score)
        self._counts.append(best_count)
        return len(scores) - 1


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of splittable byte pairs: the second byte starts a character and no piece has the pair."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    # 0xFF is a safe separator: it never occurs in UTF-8, so pairs that contain it match no text.
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    )
    split_table[piece_bytes[:-1], piece_bytes[1:]] = False
    return split_table


def _pre_tokenize(
    texts: list[bytes], split_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens in order and each text's offset into them, without a Python object per pre-token."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.append(split_table[np.roll(data, 1), data], True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    keep: Sequence[str] = ("doc_id",),
    trie_nodes: int = 600_000,
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_tokens``, ``n_pre_tokens`` and ``n_bytes`` for each row.

    Null and empty texts count as 0, and duplicate rows are retained. Each task clears its trie once it
    exceeds ``trie_nodes`` nodes, which bounds memory without affecting the counts. Texts are never
    truncated, and only ``text`` and the ``keep`` columns are read.
    """

    def make_chunk_fn() -> ChunkFunction:
        trie = PrefixTrie(model.log_probabilities)
        split_table = _build_split_table(model.log_probabilities)

        def count_chunk(texts: list[bytes]) -> list[tuple]:
            if len(trie) > trie_nodes:
                trie.clear()
            normalized = [
                model.normalize(text.decode(errors="replace")).encode()
                for text in texts
            ]
            words, text_offsets = _pre_tokenize(normalized, split_table)
            dict_encoded = words.dictionary_encode()
            counts = np.array(
                trie.token_counts(dict_encoded.dictionary.to_pylist()), np.int64
            )
            n_tokens = np.diff(
                np.append(0, counts[dict_encoded.indices.to_numpy()].cumsum())[
                    text_offsets
                ]
            )
            return list(
                zip(n_tokens.tolist(), np.diff(text_offsets).tolist(), map(len, texts))
            )

        return count_chunk

    return map_texts(
        docs, make_chunk_fn, _COUNTS_SCHEMA, keep, chunk_bytes=_TEXT_CHUNK_BYTES
    )


def aggregate_token_counts(
    docs: DataFrame, model: UnigramModel, group_cols: Sequence[str]
) -> DataFrame:
    """Return document count, token count and bytes per token, grouped by ``group_cols`` (e.g. source or language)."""
    return aggregate_by(
        count_tokens(docs, model, keep=group_cols),
        group_cols,
        n_documents="count(*)",
        n_tokens="sum(n_tokens)",
        bytes_per_token="try_divide(sum(n_bytes), sum(n_tokens))",
    )
