import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    prose,
    records,
    with_conflicting_columns,
)
from tests.rows import values
from tickerloom.llm import queries
from tickerloom.llm.language_id import (
    VectorSpace,
    extract_distinct_ngrams,
    fit_language_model,
    identify_languages,
)

# Synthetic languages in three scripts.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "ak ol im en us",
    "cc": "да ны ро жи",
    "dd": "山 川 の は 空",
}


def reference_profile(space: VectorSpace, weights: dict[str, int]) -> np.ndarray:
    def to_bipolar(letter: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(space.letter_vectors([ord(letter)])).astype(int)

    return sum(
        weight * np.roll(to_bipolar(a), 16) * np.roll(to_bipolar(b), 8) * to_bipolar(c)
        for (a, b, c), weight in weights.items()
    )


def extract_trigrams(text: str) -> set[str]:
    return {f" {text} "[start : start + 3] for start in range(len(text))}


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    space, text = VectorSpace(256), prose(0, 400)
    (profile,) = space.profiles(
        extract_distinct_ngrams([text.upper().replace(" ", ", 12\n").encode()])
    )
    assert len(extract_trigrams(text)) > 255
    assert (
        profile == reference_profile(space, dict.fromkeys(extract_trigrams(text), 1))
    ).all()


def test_prototype_aggregates_ngrams_across_documents():
    space = VectorSpace(256)
    texts = [prose(n, 30) for n in range(12)]
    model = fit_language_model(
        documents(*[(n, text, "aa") for n, text in enumerate(texts)]), space
    )
    counts = Counter(trigram for text in texts for trigram in extract_trigrams(text))
    expected = reference_profile(
        space, {trigram: int(16 * n**0.5) for trigram, n in counts.items()}
    )
    assert next(model.blocks()).prototypes[0] == pytest.approx(
        expected / np.linalg.norm(expected)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    unusable_rows = [(None, "no label"), (9, None, "ee"), (9, "1", "ff")]
    return fit_language_model(
        with_conflicting_columns(documents(*rows, *unusable_rows))
    )


def test_predicts_language_of_unseen_texts(model):
    predictions = records(
        identify_languages(
            make_numbered_documents(
                [prose(77, 6, syllables) for syllables in SYLLABLES.values()]
            ),
            model,
        )
    )
    assert (
        [row["lang_pred"] for row in predictions]
        == list(SYLLABLES)
        == next(model.blocks()).languages
    )


def test_only_texts_without_letters_are_undetermined(model):
    texts = [*EDGE_CASE_TEXTS, "12 ½ ² 😀 ́", "ª"]
    docs = with_conflicting_columns(
        documents(*enumerate(texts), (None, "kalo"), (None, "kalo"))
    )
    for text, row in zip(
        [*texts, "kalo", "kalo"], records(identify_languages(docs, model)), strict=True
    ):
        assert row["lang_pred"] in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row["score"] <= 1


@pytest.mark.parametrize("block_languages", [100, 2])
def test_predictions_match_brute_force_and_break_ties_alphabetically(block_languages):
    space, training_texts = VectorSpace(256), {
        lang: prose(1, 9, syllables) for lang, syllables in SYLLABLES.items()
    }
    training_texts |= {"a_twin": training_texts["aa"], "z_twin": training_texts["aa"]}
    model = fit_language_model(
        documents(*[(1, text, lang) for lang, text in training_texts.items()]), space
    )
    texts = [prose(n, 3, " ".join(SYLLABLES.values())) for n in range(30)]

    def to_unit_vector(text: str) -> np.ndarray:
        profile = reference_profile(space, dict.fromkeys(extract_trigrams(text), 1))
        return profile / np.linalg.norm(profile)

    predictions = records(
        identify_languages(
            documents(*enumerate(texts), (29, texts[29])), model, block_languages
        )
    )
    for text, row in zip([*texts, texts[29]], predictions, strict=True):
        similarities = {
            lang: to_unit_vector(text) @ to_unit_vector(training_texts[lang])
            for lang in sorted(training_texts)
        }
        assert row["lang_pred"] == max(similarities, key=similarities.get)
        assert row["score"] == pytest.approx(max(0, *similarities.values()))
    assert "a_twin" in {row["lang_pred"] for row in predictions}


def test_handles_empty_inputs(model):
    assert values(
        identify_languages(
            make_numbered_documents(["text"]), fit_language_model(documents())
        ),
        "lang_pred",
    ) == ["und"]
    assert identify_languages(documents(), model).count() == 0


def test_accuracy_on_held_out_documents(spark, small_data):
    labels_df = queries.read_corpus_table(spark, small_data, "documents").select(
        "doc_id", "lang"
    )
    rows = records(
        queries.document_languages(spark, small_data).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.98
    )
