"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar (+1/-1) vector. An n-gram binds its letter vectors by rotating each by its
position and multiplying them, and a text bundles its distinct n-grams by summing their vectors. A language's
prototype bundles the n-grams of all its documents, and the prediction is the most cosine-similar prototype.

Signs are stored as bits, so multiplication is XOR. Bundling is linear, so training counts each
language's n-grams with Spark and bundles each distinct n-gram only once.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.texts import (
    DOCUMENT_SORT_KEY,
    prepare_arrow_input,
    map_texts,
    sorted_distinct,
    iter_text_chunks,
)
from tickerloom.session import materialize, stage

UNDETERMINED = "und"

# Approximate number of prototypes a task scores against at a time.
BLOCK_LANGUAGES = 512

# Three 21-bit code points fit in one bigint.
_NGRAM_LETTERS, _LETTER_BITS = 3, 21
_SPACE_CODE_POINT = 0x20

# Maximum number of bit vectors that can be summed without overflowing uint8.
_VECTOR_BATCH_SIZE = 255


def _to_letter_codes(texts: list[bytes]) -> list[np.ndarray]:
    """Convert each text to the code points of its lowercased letters and marks, with single spaces around words."""
    decoded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    decoded = [
        unicodedata.normalize("NFC", text) if any(map(str.isalpha, text)) else " "
        for text in decoded
    ]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    translation_table = np.full(codes.max() + 1, _SPACE_CODE_POINT)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(codes))
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    translation_table[letters] = letters
    codes_per_text = np.split(
        translation_table[codes], np.cumsum(list(map(len, decoded)))[:-1]
    )
    return [
        chars[
            np.append(
                True,
                (chars[1:] != _SPACE_CODE_POINT) | (chars[:-1] != _SPACE_CODE_POINT),
            )
        ]
        for chars in codes_per_text
    ]


def extract_distinct_ngrams(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's letter trigrams, deduplicated so that a repeated line or word cannot dominate."""
    packed = (
        codes[:-2] << 2 * _LETTER_BITS | codes[1:-1] << _LETTER_BITS | codes[2:]
        for codes in _to_letter_codes(texts)
    )
    return [sorted_distinct(ngrams) for ngrams in packed]


@dataclass(frozen=True)
class VectorSpace:
    """Hyperdimensional n-gram encoder. Letter vectors are hash-derived, so they cover any script and need no storage."""

    dimensions: int = 4096
    seed: int = 0

    def letter_vectors(self, codes: np.ndarray) -> np.ndarray:
        digests = (
            hashlib.shake_128(f"{self.seed} {code}".encode()).digest(
                self.dimensions // 8
            )
            for code in codes
        )
        return np.frombuffer(b"".join(digests), np.uint8).reshape(
            -1, self.dimensions // 8
        )

    def bind(self, ngram_sets: list[np.ndarray]) -> Iterator[Iterator[np.ndarray]]:
        """For each n-gram set, yield an iterator over batches of its n-gram vectors, one row of bits per n-gram."""
        positions = np.arange(_NGRAM_LETTERS)
        codes = (
            np.concatenate(ngram_sets) >> _LETTER_BITS * positions[:, None]
            & (1 << _LETTER_BITS) - 1
        )
        is_used = np.bincount(codes.ravel()) > 0
        vectors = self.letter_vectors(np.flatnonzero(is_used))
        rotated = np.concatenate(
            [np.roll(vectors, position, axis=1) for position in positions]
        )
        row_indices = (np.cumsum(is_used) - 1)[codes] + len(vectors) * positions[
            :, None
        ]
        for indices in np.split(
            row_indices, np.cumsum(list(map(len, ngram_sets)))[:-1], axis=1
        ):
            blocks = (
                indices[:, start : start + _VECTOR_BATCH_SIZE]
                for start in range(0, indices.shape[1], _VECTOR_BATCH_SIZE)
            )
            yield (
                np.unpackbits(np.bitwise_xor.reduce(rotated[block]), axis=1)
                for block in blocks
            )

    def profiles(self, ngram_sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the sum of each set's n-gram vectors."""
        for ngrams, blocks in zip(ngram_sets, self.bind(ngram_sets)):
            negative_counts = np.zeros(self.dimensions)
            for bits in blocks:
                negative_counts += bits.sum(axis=0, dtype=np.uint8)
            yield len(ngrams) - 2 * negative_counts

    def weighted_profile(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors, given integer weights."""
        weight_blocks = np.split(
            weights.astype(float),
            range(_VECTOR_BATCH_SIZE, len(weights), _VECTOR_BATCH_SIZE),
        )
        negative_weights = sum(
            block @ bits
            for block, bits in zip(weight_blocks, next(self.bind([ngrams])))
        )
        return (weights.sum() - 2 * negative_weights).astype(np.int64)


@dataclass(frozen=True)
class PrototypeBlock:
    """A subset of the languages, sorted by code point, with their L2-normalized prototypes."""

    space: VectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        predictions = []
        for profile in self.space.profiles(extract_distinct_ngrams(texts)):
            if self.languages and profile.any():
                similarities = (
                    self.prototypes @ profile / np.linalg.norm(profile)
                ).round(12)
                predictions.append(
                    (self.languages[similarities.argmax()], float(similarities.max()))
                )
            else:
                predictions.append((UNDETERMINED, 0.0))
        return predictions


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one prototype ``vector`` row per ``lang``, so it scales to any number of languages."""

    space: VectorSpace
    prototypes: DataFrame
    n_languages: int

    def blocks(self, size: int = BLOCK_LANGUAGES) -> Iterator[PrototypeBlock]:
        """Lazily collect the prototypes in blocks of about ``size``. An empty model yields one empty block."""
        n_blocks = max(-(-self.n_languages // size), 1)
        for block_id in range(n_blocks):
            table = (
                self.prototypes.filter(f"pmod(xxhash64(lang), {n_blocks}) = {block_id}")
                .toArrow()
                .sort_by("lang")
            )
            if len(table) or n_blocks == 1:
                vectors = (
                    pc.list_flatten(table["vector"])
                    .to_numpy()
                    .reshape(-1, self.space.dimensions)
                    .astype(float)
                )
                vectors /= np.linalg.norm(vectors, axis=1)[:, None]
                yield PrototypeBlock(self.space, table["lang"].to_pylist(), vectors)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, docs in _group_by_language(iter_text_chunks(batches)):
        ngrams, counts = np.unique(
            np.concatenate(extract_distinct_ngrams(docs["utf8"].to_pylist())),
            return_counts=True,
        )
        yield pa.record_batch(
            [pa.repeat(lang, len(ngrams)), ngrams, counts], names=["lang", "ngram", "n"]
        )


def fit_language_model(
    docs: DataFrame, space: VectorSpace = VectorSpace()
) -> LanguageModel:
    """Fit a prototype for each ``lang`` from the ``text`` of all its documents.

    Each n-gram is weighted by the square root of its document frequency, so that rarer, more discriminative
    n-grams still contribute. Rows with a null language or no letters are ignored.
    """

    def bundle_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _group_by_language(batches):
            profile = space.weighted_profile(
                rows["ngram"].to_numpy(), rows["weight"].to_numpy()
            )
            columns = [pa.repeat(lang, len(profile)), np.arange(len(profile)), profile]
            yield pa.record_batch(columns, names=["lang", "dimension", "value"])

    texts_df = prepare_arrow_input(docs.filter("lang IS NOT NULL"), ["lang"])
    ngram_counts_df = texts_df.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    # Integer weights sum exactly, so the result does not depend on task completion order.
    weights_df = aggregate_by(
        ngram_counts_df, ["lang", "ngram"], weight="CAST(16 * sqrt(sum(n)) AS bigint)"
    )
    partial_sums_df = weights_df.mapInArrow(
        bundle_ngrams, "lang string, dimension bigint, value bigint"
    )
    totals_df = aggregate_by(partial_sums_df, ["lang", "dimension"], value="sum(value)")
    vectors_df = aggregate_by(
        totals_df,
        ["lang"],
        vector="sort_array(collect_list(struct(dimension, value))).value",
    )
    staged = stage(vectors_df)
    return LanguageModel(space, staged.rows, staged.count)


def identify_languages(
    docs: DataFrame, model: LanguageModel, block_languages: int = BLOCK_LANGUAGES
) -> DataFrame:
    """Predict each document's ``lang_pred`` from its text, with the cosine similarity clipped to [0, 1] as ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Each row is classified independently on its full text, and no
    other columns are read. The texts are scanned once per prototype block; block size does not affect the result.
    """

    def predict_block(block: PrototypeBlock, *passthrough_cols: str) -> DataFrame:
        return map_texts(
            keyed_df,
            lambda: block.identify,
            "lang_pred string, cosine double",
            passthrough_cols,
        )

    keyed_df = docs.selectExpr("doc_id", f"{DOCUMENT_SORT_KEY} AS key", "text")
    blocks = model.blocks(block_languages)
    if model.n_languages <= block_languages:
        predictions_df = predict_block(next(blocks), "doc_id")
    else:
        candidates_df = reduce(
            DataFrame.union,
            [materialize(predict_block(block, "doc_id", "key")) for block in blocks],
        )
        # Duplicate input rows tie under rank(), so all of them are preserved.
        predictions_df = derive_columns(
            candidates_df,
            place="rank() OVER (PARTITION BY key ORDER BY cosine DESC, lang_pred)",
        ).filter("place = 1")
    return predictions_df.selectExpr(
        "doc_id", "lang_pred", "least(greatest(cosine, 0D), 1D) AS score"
    )
