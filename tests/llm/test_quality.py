import math
import random
import re
from collections import Counter
from itertools import chain
from operator import sub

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
from tickerloom.llm.quality import (
    LogRatioModel,
    fit_log_ratio_model,
    evaluate_quality,
    filter_by_quality,
    mark_trusted,
)

NEUTRAL_MODEL = LogRatioModel((0,) * 1024)


def reference_statistics(text: str | None) -> dict:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_statistics_match_brute_force():
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", " \n", "\r\n"]
    noisy_texts = [
        "".join(rng.choices(fragments, [9, 9, 2, 1, 1], k=k)) for k in range(0, 200, 5)
    ]
    boundary_texts = [
        f"{prose(1, 9)} {prose(2, n_filler)} {prose(1, 9)}" for n_filler in (41, 42)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        *boundary_texts,
        "a " * 8,
        "a " * 9,
        prose(3, 19),
        prose(3, 20),
    ]
    results = records(
        evaluate_quality(
            with_conflicting_columns(make_numbered_documents(texts)), NEUTRAL_MODEL
        )
    )
    for text, row in zip(texts, results, strict=True):
        expected = reference_statistics(text)
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is not expected["base_failed"]


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials():
    marked_df = make_numbered_documents(
        [prose(n, 40) + " ##" * (n % 2) for n in range(8)]
    ).selectExpr("*", "doc_id % 2 = 0 AS trusted")
    model = fit_log_ratio_model(marked_df, buckets=64, pseudo_count=2)
    hashed_df = marked_df.selectExpr(
        "doc_id", "transform(split(text, ' '), token -> hash(token)) AS hashes"
    )
    doc_buckets = [
        [ngram % 64 for ngram in [*hashes, *map(sub, hashes, hashes[1:])]]
        for _, hashes in sorted(hashed_df.collect())
    ]
    raw_counts = Counter(chain(*doc_buckets))
    trusted_counts = Counter(chain(*doc_buckets[::2]))
    log_ratios = {
        bucket: math.log(
            (trusted_counts[bucket] + 2)
            / (n * trusted_counts.total() / raw_counts.total() + 2)
        )
        for bucket, n in raw_counts.items()
    }
    expected = [
        sum(map(log_ratios.get, buckets)) / len(buckets) for buckets in doc_buckets
    ]
    assert [
        row["log_ratio"] for row in records(evaluate_quality(marked_df, model))
    ] == pytest.approx(expected, abs=1e-3)


def test_filter_drops_low_quality_and_preserves_good_rows_regardless_of_id():
    high_quality = [(n, prose(n, 80)) for n in range(60)] + [
        (None, prose(70, 80)),
        (5, prose(5, 80)),
    ]
    # Deliberately corrupted texts: pipe-separated words and repeated words.
    low_quality = [(100 + n, prose(n, 80).replace(" ", " | ")) for n in range(5)]
    low_quality += [
        (200 + n, " ".join(word for word in prose(n, 20).split() for _ in range(4)))
        for n in range(9)
    ]
    docs = with_conflicting_columns(
        documents(*high_quality, *low_quality, (300, None), (301, ""))
    )
    model = fit_log_ratio_model(
        mark_trusted(
            docs, make_df("doc_id bigint", (None,), (0,), *[(n,) for n in range(40)])
        )
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(values(filtered_df, "doc_id", "text")) == Counter(high_quality)
    assert values(evaluate_quality(docs, model).filter("kept"), "doc_id") == values(
        filtered_df, "doc_id"
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_trusted_sample_size_is_capped():
    docs = make_numbered_documents(["text"] * 500)
    assert mark_trusted(docs, docs, max_trusted=7).filter("trusted").count() == 7


def test_model_is_neutral_for_empty_trusted_set_or_corpus():
    for docs in (make_numbered_documents([prose(0, 50)]), documents()):
        assert set(fit_log_ratio_model(mark_trusted(docs, documents())).log_ratios) == {
            0
        }
    assert evaluate_quality(documents(), NEUTRAL_MODEL).count() == 0


def test_predictions_agree_with_holdout_labels(spark, small_data):
    docs, labels = (
        queries.read_corpus_table(spark, small_data, name)
        for name in ("documents", "labels")
    )
    model = fit_log_ratio_model(
        mark_trusted(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    holdout_df = (
        evaluate_quality(docs, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        holdout_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] == 1 and keep_rates[0] < 0.15
