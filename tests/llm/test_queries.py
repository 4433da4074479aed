"""Test the predefined queries on the sample tables, for operators whose unit tests use synthetic rows."""

import re
import zlib
from collections import Counter
from itertools import accumulate, combinations, cycle

import numpy as np
import pytest

from tests.llm.corpus import records
from tests.llm.test_mixing import reference_targets
from tests.llm.test_quality import reference_statistics
from tests.llm.test_records import build_reference_tokenizer
from tests.llm.test_simhash import reference_fingerprint, reference_connected_components
from tests.llm.test_token_counts import build_unigram_tokenizer
from tests.rows import values
from tickerloom.llm import queries
from tickerloom.llm.token_counts import load_unigram_model
from tickerloom.llm.token_ids import get_tokenizer_path


@pytest.fixture(scope="module")
def docs(spark, tiny_data) -> list[dict]:
    return records(queries.read_corpus_table(spark, tiny_data, "documents"))


def test_source_mix_samples_each_source_close_to_target(spark, tiny_data, docs):
    mix = records(queries.source_mix(spark, tiny_data))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc, row in zip(docs, mix, strict=True):
        assert (
            row["size"]
            == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
            >= row["taken"] / 2
        )
        source_sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
    targets = reference_targets(
        source_sizes,
        dict(zip(sorted(source_sizes), cycle([3, 1, 2]))),
        1.5 * source_sizes.total(),
    )
    assert [row["target"] for row in mix] == pytest.approx(
        [targets[doc["source"]] for doc in docs]
    )
    assert dict(sampled_sizes) == pytest.approx(
        targets, abs=max(row["size"] for row in mix) / 2
    )


def test_token_counts_match_unigram_tokenizer(spark, tiny_data, docs):
    model = load_unigram_model(
        get_tokenizer_path("piece_bpe_32k.model"), scores_are_ranks=True
    )
    tokenizer = build_unigram_tokenizer(model.log_probabilities)
    expected = [
        (doc["doc_id"], len(tokenizer.encode(model.normalize(doc["text"]))))
        for doc in docs
    ]
    assert (
        values(queries.token_counts(spark, tiny_data), "doc_id", "n_tokens") == expected
    )


def test_near_duplicates_match_brute_force(spark, tiny_data, docs):
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    groups_df = queries.near_duplicates(spark, tiny_data)
    assert values(groups_df, *groups_df.columns) == [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


def test_quality_statistics_match_reference(spark, tiny_data, docs):
    for doc, row in zip(
        docs, records(queries.quality_verdicts(spark, tiny_data)), strict=True
    ):
        assert reference_statistics(doc["text"]).items() <= row.items() and not (
            row["base_failed"] and row["kept"]
        )


def test_token_records_match_reference_tokenizer(spark, tiny_data, docs):
    tokenizer = build_reference_tokenizer("byte_bpe_50k.json")
    encoded = [
        np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for doc in docs
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    records_df = queries.token_records(spark, tiny_data)
    assert values(records_df, *records_df.columns) == expected
