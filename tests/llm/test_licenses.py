"""Tests for license detection. All license notices and SPDX tags are synthetic."""

import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    records,
    with_conflicting_columns,
)
from tests.rows import values
from tickerloom.llm import queries
from tickerloom.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    get_restriction,
    to_postfix,
)
from tickerloom.llm.licenses import scan_licenses

BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_report(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in BASE_NOTICES.items()]
    matches = [
        (n, label)
        for n in range(len(words))
        for phrase_words, label in phrases
        if words[n : n + len(phrase_words)] == phrase_words
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_report_matches_naive_phrase_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT\nLicense",
        "CC",
        "BY-NC",
        "cc_by",
        "nc",
        "ncé",
        "Apache License, Version",
        "2.0",
        "20",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc cc by nc",
        *[" ".join(rng.choices(fragments, k=n % 30)) for n in range(300)],
    ]
    with_conflicting_columns(make_numbered_documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = records(queries.license_report(spark, tmp_path))
    assert [tuple(row.values())[1:6] for row in report] == [
        reference_report(text) for text in texts
    ]
    for row in report:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (row["score"] > 0) == bool(row["labels"]) and row["score"] <= 1


@pytest.mark.parametrize(
    "text, expression, restriction",
    [
        ("mit", "mit", 0.2),
        (
            "mit or gpl-2.0+ and cc-by-nc-4.0",
            "(mit or (gpl-2.0+ and cc-by-nc-4.0))",
            0.2,
        ),
        (
            "(mit or gpl-2.0+) and cc-by-nc-4.0 */",
            "((mit or gpl-2.0+) and cc-by-nc-4.0)",
            0.8,
        ),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            "(mit and (gpl-2.0 with classpath-exception-2.0))",
            0.4,
        ),
        (
            "gpl-3.0-only with some-exception\nor mit",
            "(gpl-3.0-only with some-exception)",
            0.6,
        ),
        ("((licenseref-own)). and more prose", "licenseref-own", 0.9),
    ],
)
def test_parser_respects_precedence_and_stops_at_end_of_line(
    text, expression, restriction
):
    assert evaluate(to_postfix(text))[:2] == (expression, restriction)


@pytest.mark.parametrize(
    "text",
    ["", "and mit", "mit or", "(mit", "()", "mit or or isc", "(mit or isc) with x"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate(to_postfix(text))


def joined(left: tuple, operator: str, right: tuple) -> tuple[str, float]:
    return f"({left[0]} {operator} {right[0]})", {"and": max, "or": min}[operator](
        left[1], right[1]
    )


@given(
    st.recursive(
        st.sampled_from(
            [
                (name, get_restriction(name))
                for name in ("cc0-1.0", "mit", "mpl-2.0", "gpl-3.0", "other")
            ]
        ),
        lambda subtrees: st.builds(
            joined, subtrees, st.sampled_from(["and", "or"]), subtrees
        ),
    )
)
def test_expression_trees_round_trip_and_match_recursive_evaluation(tree):
    assert evaluate(to_postfix(tree[0]))[:2] == tree


def test_restriction_combines_spdx_tags_and_notices():
    texts = [
        "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0\ncode",
        "<!-- spdx-license-identifier: Apache-2.0 --> Photos: CC BY-SA.",
        "SPDX-License-Identifier: (MIT OR",
        "SPDX-License-Identifier: 0BSD\nSPDX-License-Identifier: LGPL-2.1",
        "(c) Nobody. All Rights Reserved.",
        "a summit licensed to nobody",
        "Add an SPDX license identifier to each file, as in SPDX-License-Identifier",
        "All rights reserved. Redistribution and use in source and binary forms are permitted.",
        "GNU General Public License, version 2. SPDX-License-Identifier: GPL-2.0-or-later",
    ]
    assert [
        (row["labels"], row["restriction"])
        for row in records(scan_licenses(make_numbered_documents(texts)))
    ] == [
        (["cc-by-nc", "mit"], 0.2),
        (["apache-2", "cc-by-sa"], 0.6),
        (["malformed-spdx"], 0.9),
        (["0bsd", "lgpl-2.1"], 0.4),
        (["all-rights-reserved"], 1),
        ([], 0),
        ([], 0),
        (["all-rights-reserved", "bsd"], 0.2),
        (["gpl-2"], 0.6),
    ]


def test_evaluates_two_megabyte_expression_in_linear_time():
    def measure_cpu_seconds(n_licenses: int) -> float:
        text = " or ".join(f"own-{n}" for n in range(n_licenses))
        start_time = time.process_time()
        assert len(evaluate(to_postfix(text)).licenses) == n_licenses
        return time.process_time() - start_time

    assert measure_cpu_seconds(160_000) < 30 * measure_cpu_seconds(20_000)


def test_handles_duplicate_rows_null_ids_and_empty_input():
    docs = documents((1, "Ours, only."), (1, "Ours, only."), (None, None))
    scanned_df = scan_licenses(docs, {"ours only": "own"}, {"own": 0.5})
    assert values(scanned_df, "doc_id", "restriction") == [
        (1, 0.5),
        (1, 0.5),
        (None, 0),
    ]
    assert scan_licenses(documents()).count() == 0
