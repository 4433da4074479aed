import math
import random
import re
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
from tests.rows import make_df, values
from tickerloom.llm import queries
from tickerloom.llm.bm25 import BlockMaxIndex, build_bm25_postings
from tickerloom.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_items,
    terms_of,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"

# Synthetic benchmark items.
QUESTION, ANSWER = prose(1001, 24), prose(1002, 8)
OTHER_ITEMS = [(100 + n, prose(2000 + n, 20), prose(3000 + n, 5)) for n in range(30)]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9, 1.0])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 121) ** 0.8
    impacts = rng.random((90, 120)) * (rng.random((90, 120)) < term_probs)
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_terms = np.vstack([rng.random((60, 120)) < 3 * term_probs, impacts[:20] > 0])
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], threshold)
    scores = query_terms @ impacts.T
    actual = {
        (query, entry): score
        for query, entry, score in index.search(
            *np.nonzero(query_terms & impacts.any(axis=0))
        )
    }
    assert actual == pytest.approx(
        {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold - 1e-9))}
    )


def test_impacts_are_bm25_weights_normalized_per_entry():
    terms_df = make_df(
        "entry bigint, term string", (1, "a"), (1, "a"), (1, "b"), (2, "b")
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    weight_a = math.log(2) * 2 * 2.2 / (2 + length_norm)
    weight_b = math.log(1.2) * 2.2 / (1 + length_norm)
    impacts = [
        row["impact"]
        for row in records(build_bm25_postings(terms_df, ["entry"]), "entry", "term")
    ]
    assert impacts == pytest.approx(
        [weight_a / (weight_a + weight_b), weight_b / (weight_a + weight_b), 1]
    )


def test_finds_item_at_any_offset_with_single_or_multiple_shards():
    texts = [
        f"{prose(n, n)} {QUESTION} {ANSWER} {prose(-n, n % 5 * 40)}" for n in range(140)
    ]
    items_df = make_df(ITEMS_SCHEMA, (1, QUESTION, ANSWER), *OTHER_ITEMS)
    unsharded, sharded = (
        records(find_leaks(make_numbered_documents(texts), items_df, shard_words=size))
        for size in (10**6, 130)
    )
    assert [
        (row["doc_id"], row["item_id"], row["answer_overlap"]) for row in unsharded
    ] == [(n, 1, 1) for n in range(140)]
    assert sharded == unsharded


def test_verification_distinguishes_leaks_from_shared_vocabulary():
    edited_question = " ".join(
        "other" if n % 9 == 8 else word for n, word in enumerate(QUESTION.split())
    )
    long_item = prose(7, 500)
    texts = [
        f"{QUESTION} {ANSWER}".upper().replace(" ", ",\n"),
        f"{edited_question} {ANSWER}",
        f"{QUESTION} {prose(5, 300)}",
        f"{prose(6, 9000)} {long_item}",
        "So, what is ２+２? Four!",
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
        f"{prose(8, 50)} {ANSWER}",
        "what is 2+2",
        *EDGE_CASE_TEXTS,
    ]
    items = [(1, QUESTION, ANSWER)] * 2 + [
        (None, long_item, None),
        (3, "What is 2+2?", "four"),
        (4, None, "?!"),
    ]
    items = with_conflicting_columns(make_df(ITEMS_SCHEMA, *items, *OTHER_ITEMS))
    leaks_df = find_leaks(
        with_conflicting_columns(make_numbered_documents(texts)), items
    )
    assert values(
        leaks_df, "doc_id", "item_id", "round(question_overlap, 2)", "answer_overlap"
    ) == [
        (0, 1, 1, 1),
        (1, 1, 0.92, 1),
        (2, 1, 1, 0),
        (3, None, 1, 0),
        (4, 3, 1, 1),
    ]


def reference_is_leak(
    text: str, parts: tuple[str, str], rules: LeakRules = LeakRules()
) -> bool:
    overlap_counts = []
    for words in map(str.split, parts):
        ngram_size = min(rules.run_words, len(words))
        starts = [
            n
            for n in range(len(words) - ngram_size + 1)
            if f" {' '.join(words[n : n + ngram_size])} " in f" {text} "
        ]
        n_shared = len(
            {start + offset for start in starts for offset in range(ngram_size)}
        )
        overlap_counts += [n_shared] * (n_shared >= rules.min_overlap * len(words))
    return len(overlap_counts) == 2 or sum(overlap_counts) >= rules.min_words_alone


def test_copied_question_or_answer_detection_matches_brute_force():
    lengths = [(15, 40), (40, 15), (10, 200), (9, 30), (30, 3), (4, 5)] * 5
    items = {
        n: (prose(4000 + n, question_len), prose(5000 + n, answer_len))
        for n, (question_len, answer_len) in enumerate(lengths)
    }
    copies = [part for parts in items.values() for part in (*parts, " ".join(parts))]
    rng = random.Random(0)
    edited = [
        " ".join("other" if rng.random() < 0.12 else word for word in copy.split())
        for copy in copies * 3
    ]
    texts = [
        f"{prose(n, n % 70)} {copy} {prose(-n, 30)}"
        for n, copy in enumerate(copies + edited)
    ]

    leaks_df = find_leaks(
        make_numbered_documents(texts),
        make_df(ITEMS_SCHEMA, *[(n, *parts) for n, parts in items.items()]),
    )
    actual = set(values(leaks_df, "doc_id", "item_id"))
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id in items
        if reference_is_leak(text, items[item_id])
    }
    verbatim = {
        (doc_id, item_id) for doc_id, item_id in expected if doc_id < len(copies)
    }
    assert len(verbatim) == 70 and verbatim <= actual <= expected
    assert len(actual - verbatim) >= 0.95 * len(expected - verbatim) > 100


def test_drops_rows_by_text_regardless_of_doc_id():
    clean_rows = [(1, prose(1, 50)), (None, prose(2, 50)), (2, None), (2, None)]
    docs = with_conflicting_columns(
        documents(
            *clean_rows, (1, QUESTION), (None, QUESTION), (3, QUESTION), (3, QUESTION)
        )
    )
    result_df = drop_contaminated(docs, make_df(ITEMS_SCHEMA, (1, QUESTION, ANSWER)))
    assert result_df.columns == docs.columns
    assert Counter(values(result_df, "doc_id", "text")) == Counter(clean_rows)


def test_single_shard_avoids_shuffle_and_join_and_matches_sharded_result(capsys):
    texts = [
        f"{question} {answer}" for _, question, answer in OTHER_ITEMS
    ] + EDGE_CASE_TEXTS
    extra_cols = [
        "timestamp_seconds(doc_id) AS seen",
        "map('k', array(1.5)) AS tags",
        "NULL AS unset",
        "1 AS row",
    ]
    docs = make_numbered_documents(texts).selectExpr("*", *extra_cols)
    items_df = make_df(ITEMS_SCHEMA, *OTHER_ITEMS)
    unsharded_df, sharded_df = (
        drop_contaminated(docs, items_df, shard_words=size) for size in (300, 130)
    )
    assert (
        records(unsharded_df)
        == records(sharded_df)
        == records(docs)[len(OTHER_ITEMS) :]
    )
    unsharded_df.explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)


def test_empty_inputs_have_no_leaks():
    assert (
        drop_contaminated(
            make_numbered_documents([QUESTION]), make_df(ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_leaks(documents(), make_df(ITEMS_SCHEMA, (1, QUESTION, ANSWER))).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(), make_df(ITEMS_SCHEMA, (1, QUESTION, ANSWER))
        ).count()
        == 0
    )


def test_splits_item_text_into_question_and_answer():
    texts = ["Why? Answer: so", "Who? Me? You", "a b c d e f g", "Really?", "", None]
    split_df = split_items(make_df("item_id bigint, text string", *enumerate(texts)))
    assert [(row["question"], row["answer"]) for row in records(split_df)] == [
        ("Why? ", " so"),
        ("Who? Me?", " You"),
        ("a b c d e", "f g"),
        ("Really?", ""),
        ("", ""),
        ("", ""),
    ]


def test_sample_corpus_leaks_match_substring_search(spark, small_data):
    def read_normalized_texts(table: str, id_col: str) -> list[tuple]:
        rows = values(
            queries.read_corpus_table(spark, small_data, table), id_col, "text"
        )
        return [(row_id, " ".join(terms_of(text.encode()))) for row_id, text in rows]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    ]
    assert (
        expected
        and values(queries.benchmark_leaks(spark, small_data), "doc_id", "item_id")
        == expected
    )
