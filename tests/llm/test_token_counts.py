import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    prose,
    records,
    with_conflicting_columns,
)
from tests.rows import values
from tickerloom.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_tokens,
    load_unigram_model,
    aggregate_token_counts,
)
from tickerloom.llm.token_ids import get_tokenizer_path

TOY_MODEL = UnigramModel({"a": -1, "b": -1, "ab": -1.5, " ": -1, " a": -3})


def build_unigram_tokenizer(log_probabilities: dict) -> Tokenizer:
    """Build the equivalent unigram model with the ``tokenizers`` library, which segments the full text at once."""
    byte_tokens = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *byte_tokens, *log_probabilities.items()], 0, True
        )
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé漢", min_size=1, max_size=12)),
)
def test_trie_counts_match_viterbi_with_ties_and_unknown_characters(pieces, words):
    pieces = dict.fromkeys("abé", -4.0) | pieces
    tokenizer = build_unigram_tokenizer(pieces)
    expected = [len(tokenizer.encode(word)) for word in words]
    assert (
        PrefixTrie(pieces).token_counts([word.encode() for word in words]) == expected
    )


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(TOY_MODEL.log_probabilities)
    assert trie.token_counts([b"abab", b"aba", b"abb", b"abab"]) == [2, 2, 2, 2]
    assert len(trie) == 5


def test_counts_match_unigram_tokenizer_and_approximate_sentencepiece():
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    model = load_unigram_model(model_path, scores_are_ranks=True)
    texts = [*EDGE_CASE_TEXTS, *[prose(n, 200) for n in range(20)]]
    tokenizer = build_unigram_tokenizer(model.log_probabilities)
    counts = records(
        count_tokens(
            with_conflicting_columns(make_numbered_documents(texts)),
            model,
            trie_nodes=10,
        )
    )
    expected = [len(tokenizer.encode(model.normalize(text or ""))) for text in texts]
    assert [row["n_tokens"] for row in counts] == expected
    sentencepiece_total = sum(
        map(len, SentencePieceProcessor(model_file=str(model_path)).encode(texts[-20:]))
    )
    assert sum(row["n_tokens"] for row in counts[-20:]) == pytest.approx(
        sentencepiece_total, rel=0.05
    )


def test_counts_every_row_and_aggregates_by_given_columns():
    docs = documents(
        (None, "ab  a", None, "x"),
        (1, "é", None, None),
        (1, "é", None, None),
        (2, None, None, "y"),
    )
    counts = values(
        count_tokens(docs, TOY_MODEL), "doc_id", "n_tokens", "n_pre_tokens", "n_bytes"
    )
    assert counts == [(1, 2, 1, 2), (1, 2, 1, 2), (2, 0, 0, 0), (None, 4, 3, 5)]
    totals = values(
        aggregate_token_counts(docs, TOY_MODEL, ["source"]),
        "source",
        "n_documents",
        "n_tokens",
        "bytes_per_token",
    )
    assert totals == [("x", 1, 4, 1.25), ("y", 1, 0, None), (None, 2, 4, 1)]
    assert count_tokens(documents(), TOY_MODEL).count() == 0
