import hashlib
import re
from collections import Counter
from collections.abc import Callable

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import make_df, values
from tickerloom.llm import manifest as merkle
from tickerloom.llm import queries
from tickerloom.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    build_inclusion_proofs,
    leaf_digest_expr,
    verify_proofs,
)
from tickerloom.session import materialize

ROWS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof path of (left, right) sibling hashes, ordered leaf to root."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for path, (group_idx, child_idx) in zip(
            paths, (divmod(position, fanout) for position in positions)
        ):
            path.append(
                (
                    "".join(groups[group_idx][:child_idx]),
                    "".join(groups[group_idx][child_idx + 1 :]),
                )
            )
        nodes, positions = [sha256(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], paths


def reference_proofs(
    rows: list[tuple], fanout: int = 8, offered: Callable[[tuple], tuple] = tuple
) -> Counter:
    """Compute the expected ``verify_proofs`` rows from Merkle trees built bottom-up in memory."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    expected = Counter()
    for group, (subroot, paths), subroot_path in zip(groups, subtrees, subroot_paths):
        for row, path in zip(group, paths):
            node = leaf_of(offered(row))
            for left, right in path + subroot_path:
                node = sha256(left, node, right)
            expected[
                row[0],
                leaf_of(row),
                subroot,
                root,
                sha256(*map("".join, path + subroot_path)),
                node,
                node == root,
            ] += 1
    return expected


def count_proof_rows(proofs_df) -> Counter:
    return Counter(values(proofs_df, *proofs_df.columns))


def make_synthetic_rows(sizes: dict) -> list[tuple]:
    return [
        (7 * n - 20, f"s{n % 3}", lang, n, prose(n, 3))
        for lang, size in sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [
        ({"en": 1}, 8),
        ({None: 9}, 8),
        (
            {
                "en": 65,
                "de": 64,
                "": 8,
                None: 1,
                "é": 2,
                "Z": 1,
                "😀": 1,
                "～": 1,
                "x": 9,
            },
            8,
        ),
        ({"a": 10, "b": 1, "c": 3, "d": 4}, 3),
    ],
)
def test_inclusion_proofs_match_in_memory_merkle_tree(sizes, fanout):
    rows = make_synthetic_rows(sizes)
    manifest = build_manifest(make_df(ROWS, *reversed(rows)), fanout=fanout)
    assert count_proof_rows(
        verify_proofs(build_inclusion_proofs(manifest))
    ) == reference_proofs(rows, fanout)
    for digest, children in values(
        manifest.records(), "digest", "concat_ws('', children)"
    ):
        assert digest == sha256(children)


def test_builds_leaves_for_nulls_ties_duplicates_and_long_texts():
    rows = [
        (n % 4 or None, None, "en", None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5] * 64
    docs = with_conflicting_columns(make_df(ROWS, *rows))
    docs = docs.selectExpr("*", "1 AS leaf", "1 AS rank", "1 AS tree", "1 AS width")
    manifest = build_manifest(docs)
    assert count_proof_rows(
        verify_proofs(build_inclusion_proofs(manifest))
    ) == reference_proofs(rows)
    # The duplicate rows form eight identical sibling groups, which are deduplicated into one node record.
    assert manifest.records().count() == (2 + 1) + (1 + 1) + 1


def test_proves_only_requested_rows_and_fails_only_modified_row(capsys, monkeypatch):
    monkeypatch.setattr(
        merkle, "materialize", lambda df: df.explain() or materialize(df)
    )
    rows = make_synthetic_rows({"en": 30, "de": 3})
    modified_leaf_expr = leaf_digest_expr(
        [*DOCUMENT_FIELDS[:-1], "if(doc_id = 1, text || '!', text)"]
    )
    manifest = build_manifest(
        make_df(ROWS, *rows), carry={"offered": modified_leaf_expr}
    )
    result_df = verify_proofs(
        build_inclusion_proofs(manifest, manifest.leaves.filter("doc_id IN (1, -13)")),
        "offered",
    )

    all_proofs = reference_proofs(
        rows, offered=lambda row: (*row[:-1], row[-1] + "!" * (row[0] == 1))
    )
    assert count_proof_rows(result_df) == Counter(
        row for row in all_proofs if row[0] in (1, -13)
    )
    assert values(result_df, "doc_id", "verified") == [
        (-13, True),
        (-13, True),
        (1, False),
    ]
    result_df.explain()
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", capsys.readouterr().out)


def test_empty_input_has_no_root_or_proofs():
    manifest = build_manifest(make_df(ROWS))
    assert manifest.root is None and manifest.records().isEmpty()
    assert verify_proofs(build_inclusion_proofs(manifest)).isEmpty()


def test_sample_corpus_proofs_match_reference(spark, small_data):
    rows = values(
        queries.read_corpus_table(spark, small_data, "documents"), *DOCUMENT_FIELDS
    )
    assert count_proof_rows(
        queries.manifest_proofs(spark, small_data)
    ) == reference_proofs(rows)
