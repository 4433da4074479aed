"""Read and write the Merkle manifest files that ship with a dataset, and audit a copy of the dataset against them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.manifest import (
    DOCUMENT_FIELDS,
    Manifest,
    build_inclusion_proofs,
    leaf_digest_expr,
    verify_proofs,
)
from tickerloom.session import create_parameter_df

_HEADER_SCHEMA = "fanout int, root string, n_levels int, n_top_levels int"


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write the leaves, subroots and digest-to-children records as Parquet under a new directory.

    The root is written last, so an interrupted write cannot be read. An existing manifest is never overwritten.
    """
    manifest.leaves.write.parquet(f"{path}/leaves")
    manifest.subroots.write.parquet(f"{path}/subroots")
    if levels := [*manifest.levels, *manifest.top_levels]:
        records = reduce(
            DataFrame.union,
            (derive_columns(df, level=str(level)) for level, df in enumerate(levels)),
        )
        records.write.parquet(f"{path}/records", partitionBy="level")
    header = (
        manifest.fanout,
        manifest.root,
        len(manifest.levels),
        len(manifest.top_levels),
    )
    create_parameter_df(
        manifest.leaves.sparkSession, [header], _HEADER_SCHEMA
    ).write.parquet(f"{path}/head")


def read_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Load a manifest, which can build proofs without the source text. Raise if ``trusted_root`` is set and differs."""
    fanout, root, n_levels, n_top_levels = spark.read.parquet(f"{path}/head").first()
    if trusted_root is not None and root != trusted_root:
        raise ValueError(
            f"The manifest in {path} has the root {root}, not {trusted_root}."
        )
    leaves, subroots = (
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "subroots")
    )
    levels = [
        spark.read.parquet(f"{path}/records/level={level}")
        for level in range(n_levels + n_top_levels)
    ]
    return Manifest(
        fanout, root, leaves, subroots, levels[:n_levels], levels[n_levels:]
    )


def audit_copy(
    manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS
) -> DataFrame:
    """Reconcile a dataset copy with its manifest, assigning each ``doc_id`` in either the first ``state`` that applies.

    - 'unproven': a leaf's proof does not verify against the root, so the manifest is corrupt.
    - 'altered': a manifest row is absent, and the copy has a different row with the same id.
    - 'missing' or 'unlisted': the copy only lacks rows, or only has extra rows.
    - 'intact': the copy has exactly the rows in the manifest.

    Duplicate rows are counted in ``n_listed`` and ``n_found``, and null ids form one group. Texts of any length
    are hashed on the map side, columns outside ``fields`` are ignored, and either side may be empty.
    """
    verified_leaves = verify_proofs(build_inclusion_proofs(manifest)).filter("verified")
    actual_leaves = docs.selectExpr("doc_id", f"{leaf_digest_expr(fields)} AS leaf")
    sides = {
        "listed": manifest.leaves,
        "proven": verified_leaves,
        "found": actual_leaves,
    }
    tagged_dfs = (
        df.selectExpr("doc_id", "leaf", f"'{side}' AS side")
        for side, df in sides.items()
    )
    count_exprs = {side: f"count_if(side = '{side}')" for side in sides}
    doc_stats = aggregate_by(
        aggregate_by(
            reduce(DataFrame.union, tagged_dfs), ["doc_id", "leaf"], **count_exprs
        ),
        ["doc_id"],
        n_listed="sum(listed)",
        n_found="sum(found)",
        is_unproven="any(proven < listed)",
        is_short="any(found < listed)",
        is_over="any(found > listed)",
    )
    state_expr = """CASE WHEN is_unproven THEN 'unproven' WHEN is_short AND is_over THEN 'altered'
                    WHEN is_short THEN 'missing' WHEN is_over THEN 'unlisted' ELSE 'intact' END"""
    return doc_stats.selectExpr(
        "doc_id", f"{state_expr} AS state", "n_listed", "n_found"
    )
