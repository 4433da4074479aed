from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import prose
from tests.llm.test_manifest import ROWS, count_proof_rows, reference_proofs
from tests.rows import make_df, values
from tickerloom.functions import derive_columns
from tickerloom.llm.manifest import (
    build_manifest,
    build_inclusion_proofs,
    verify_proofs,
)
from tickerloom.llm.manifest_files import audit_copy, read_manifest, write_manifest

REGULAR_ROWS = [(n, "web", "en", n, prose(n, 3)) for n in range(9)]
EDGE_CASE_ROWS = [
    (20, None, None, None, None),
    (21, "", None, 0, ""),
    (None, "web", "en", 9, "long " * 200_000),
    REGULAR_ROWS[8],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(build_manifest(make_df(ROWS, *REGULAR_ROWS, *EDGE_CASE_ROWS)), path)
    return path


def test_manifest_round_trips_and_cannot_be_overwritten(spark, folder):
    manifest = read_manifest(spark, folder)
    assert count_proof_rows(
        verify_proofs(build_inclusion_proofs(manifest))
    ) == reference_proofs(REGULAR_ROWS + EDGE_CASE_ROWS)
    with pytest.raises(ValueError, match="has the root"):
        read_manifest(spark, folder, trusted_root="0" * 64)
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(manifest, folder)


def test_audit_distinguishes_modified_rows_from_corrupted_manifest(spark, folder):
    # Inject synthetic corruption into both the copy and the manifest.
    copy_df = make_df(
        ROWS,
        (*REGULAR_ROWS[0][:4], "edited"),
        *REGULAR_ROWS[2:],
        REGULAR_ROWS[2],
        (99, "web", "en", 1, "x"),
        *EDGE_CASE_ROWS,
    )
    manifest = read_manifest(spark, folder)
    tampered_leaves = derive_columns(
        manifest.leaves, leaf="if(doc_id = 5, sha2('forged', 256), leaf)"
    )
    audit_df = audit_copy(
        replace(manifest, leaves=tampered_leaves),
        derive_columns(copy_df, leaf="1", side="2", state="3"),
    )
    assert {
        doc_id: tuple(rest) for doc_id, *rest in values(audit_df, *audit_df.columns)
    } == {
        **dict.fromkeys([3, 4, 6, 7, 20, 21, None], ("intact", 1, 1)),
        0: ("altered", 1, 1),
        1: ("missing", 1, 0),
        2: ("unlisted", 1, 2),
        5: ("unproven", 1, 1),
        8: ("intact", 2, 2),
        99: ("unlisted", 0, 1),
    }


def test_empty_manifest_reports_rows_as_unlisted(spark, tmp_path):
    write_manifest(build_manifest(make_df(ROWS)), str(tmp_path))
    manifest = read_manifest(spark, str(tmp_path))
    assert manifest.root is None and values(
        audit_copy(manifest, make_df(ROWS, REGULAR_ROWS[0])), "state"
    ) == ["unlisted"]
