"""Merkle manifest of a dataset: a single root digest, plus an inclusion proof for each row.

Each group of rows, such as a language, has its own tree, and a top-level tree combines their subroots. Internal
nodes are content-addressed records mapping a ``digest`` to its ``children``, so identical subtrees are stored once.

Proofs are built by traversing down from the root. The base-``fanout`` digits of a leaf's rank select the child at
each level, and its siblings form that level's proof segment. Requests share a single row while their digit
prefixes match, so the root is looked up once rather than once per leaf. Implemented without UDFs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.operators.joins import skew_safe_join
from tickerloom.operators.ordering import with_row_number
from tickerloom.session import materialize, create_parameter_df

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_SEGMENTS = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset. ``tree`` wraps the group value in a struct, making it a null-safe join key.

    ``leaves`` holds each row's ``doc_id``, ``tree``, zero-based ``rank`` and ``leaf``. ``subroots`` holds each ``tree``
    with its ``tree_rank``, ``height`` and ``subroot``. ``levels`` and ``top_levels`` hold the node records below
    and above the subroots, ordered bottom-up. ``root`` is None for an empty dataset.
    """

    fanout: int
    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    def records(self) -> DataFrame:
        """Return the deduplicated internal nodes, each with its ``digest`` and ordered ``children``."""
        empty_df = self.leaves.selectExpr(
            "leaf AS digest", "array(leaf) AS children"
        ).limit(0)
        return reduce(
            DataFrame.union, [*self.levels, *self.top_levels], empty_df
        ).dropDuplicates(["digest"])


def leaf_digest_expr(fields: Sequence[str]) -> str:
    """Return SQL for a row's SHA-256, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    encoded_fields = (
        f"coalesce(octet_length(string({field})) || ':' || string({field}), '-')"
        for field in fields
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def folded_root(leaf: str, proof_col: str = "proof") -> str:
    """Return SQL that recomputes the root from a leaf digest and its proof."""
    return f"aggregate({proof_col}, {leaf}, (node, segment) -> sha2(concat(segment.before, node, segment.after), 256))"


def proof_digest_expr(proof_col: str = "proof") -> str:
    """Return SQL for the SHA-256 of all sibling digests in a proof, ordered bottom-up and left to right."""
    return f"sha2(array_join(transform({proof_col}, segment -> segment.before || segment.after), ''), 256)"


def _build_tree_levels(
    nodes: DataFrame, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Hash sibling nodes into parents until each ``tree`` has one left; return the per-level records and the roots.

    Each node has a ``digest``, its ``rank`` within its tree, and the ``width`` of that tree at its level.
    """
    max_width = nodes.selectExpr("max(width)").first()[0] or 0
    levels, roots = [], []
    while True:
        roots.append(
            nodes.filter("width = 1").selectExpr(
                "tree", "digest", f"{len(levels)} AS height"
            )
        )
        if fanout ** len(levels) >= max_width:
            return levels, reduce(DataFrame.union, roots)
        child_nodes = nodes.filter("width > 1").selectExpr(
            "tree",
            f"rank DIV {fanout} AS run",
            f"(width - 1) DIV {fanout} + 1 AS width",
            "rank",
            "digest",
        )
        sorted_digests_expr = "sort_array(collect_list(struct(rank, digest))).digest"
        parents = aggregate_by(
            child_nodes, ["tree", "run", "width"], children=sorted_digests_expr
        )
        nodes = materialize(
            derive_columns(
                parents, rank="run", digest="sha2(array_join(children, ''), 256)"
            ).drop("run")
        )
        levels.append(nodes.select("digest", "children").distinct())


def _rank_nodes(nodes: DataFrame, order: Sequence, within: Sequence[str]) -> DataFrame:
    return derive_columns(
        with_row_number(materialize(nodes), "rank", order, within, "width"),
        rank="rank - 1",
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    fanout: int = 8,
    carry: Mapping[str, str] | None = None,
) -> Manifest:
    """Hash each row's ``fields`` into a leaf, then every ``fanout`` consecutive nodes into a parent, up to one root.

    Leaves are sorted by ``doc_id`` within each group, and the last parent may have fewer children. A group's only
    leaf is its subroot, and a single subroot is the root. Groups are sorted in byte order, nulls first. ``carry``
    maps extra column names to SQL expressions whose values are stored with each leaf; other columns are not read.

    Texts are hashed in full on the map side and never shuffled. Null and empty text hash differently. Null
    ids sort last, ties are broken by digest, and duplicate rows each get a leaf.
    """
    if fanout < 2:
        raise ValueError("A node must have room for at least two children.")
    extra_exprs = [f"{expr} AS {name}" for name, expr in (carry or {}).items()]
    tree_expr = f"struct({group_by} AS value) AS tree"
    leaf_expr = f"{leaf_digest_expr(fields)} AS leaf"
    hashed = docs.selectExpr("doc_id", tree_expr, leaf_expr, *extra_exprs)
    leaves = _rank_nodes(hashed, [asc_nulls_last("doc_id"), "leaf"], ["tree"])
    levels, group_roots = _build_tree_levels(
        leaves.withColumnRenamed("leaf", "digest"), fanout
    )

    subroots = materialize(_rank_nodes(group_roots, ["tree"], []))
    top_levels, root_df = _build_tree_levels(derive_columns(subroots, tree="0"), fanout)
    root = next((row.digest for row in root_df.collect()), None)
    subroots = subroots.selectExpr(
        "tree", "rank AS tree_rank", "height", "digest AS subroot"
    )
    return Manifest(fanout, root, leaves.drop("width"), subroots, levels, top_levels)


def _collect_proof_segments(
    roots: DataFrame, levels: Sequence[DataFrame], requests: DataFrame, fanout: int
) -> DataFrame:
    """Add to each request the ``digest`` at its ``rank`` in its ``tree``, and the proof ``segments`` along that path.

    ``roots`` holds each tree's root ``node`` with its ``digest``, ``height`` and the ``segments`` collected so far.
    A tree enters the traversal at the level matching its height.
    """
    frontier = None
    for height in range(len(levels), 0, -1):
        level_roots = roots.filter(f"height = {height}").select(
            "tree", "node", "digest", "segments"
        )
        frontier = (
            level_roots if frontier is None else level_roots.unionByName(frontier)
        )
        # Force sort-merge joins: frontier rows share upper segments and compress well, so they look small enough to broadcast.
        expanded = (
            skew_safe_join(frontier.hint("merge"), levels[height - 1], ["digest"])
            .drop("digest")
            .hint("merge")
        )

        targets = derive_columns(requests, child=f"rank DIV {fanout ** (height - 1)}")
        if height > 1:
            targets = targets.select("tree", "child").distinct()
        targets = derive_columns(
            targets, node=f"child DIV {fanout}", digit=f"int(child % {fanout})"
        )
        before_expr = "slice(children, 1, digit)"
        after_expr = f"slice(children, digit + 2, {fanout})"
        segment_expr = f"struct(array_join({before_expr}, '') AS before, array_join({after_expr}, '') AS after)"
        frontier = derive_columns(
            targets.join(expanded, ["tree", "node"]),
            node="child",
            digest="get(children, digit)",
            segments=f"concat(segments, array({segment_expr}))",
        ).drop("child", "digit", "children")

    singletons = requests.filter("rank = 0").join(
        roots.filter("height = 0").select("tree", "digest", "segments"), "tree"
    )
    return (
        singletons
        if frontier is None
        else singletons.unionByName(frontier.drop("node").filter("digest IS NOT NULL"))
    )


def build_inclusion_proofs(
    manifest: Manifest, requests: DataFrame | None = None
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to the requested rows of ``manifest.leaves`` (all rows by default).

    A proof lists, from leaf to root, the siblings ``before`` and ``after`` the path as concatenated hex digests.
    It is empty for a single-row dataset. Empty requests or an empty manifest return no rows.
    """
    requests = manifest.leaves if requests is None else requests
    root = [(0, 0, manifest.root, len(manifest.top_levels))]
    root = create_parameter_df(
        requests.sparkSession, root, "tree int, node bigint, digest string, height int"
    )
    root = derive_columns(root, segments=_EMPTY_SEGMENTS)
    subroot_requests = manifest.subroots.selectExpr(
        "0 AS tree", "tree_rank AS rank", "struct(tree, height) AS below"
    )
    subroot_paths = _collect_proof_segments(
        root, manifest.top_levels, subroot_requests, manifest.fanout
    )
    subroot_paths = subroot_paths.selectExpr(
        "below.*", "0L AS node", "digest", "segments"
    )

    leaf_requests = skew_safe_join(
        requests, manifest.subroots.select("tree", "subroot"), ["tree"]
    )
    leaf_paths = _collect_proof_segments(
        materialize(subroot_paths),
        manifest.levels,
        materialize(leaf_requests),
        manifest.fanout,
    )
    proofs = leaf_paths.withColumn("root", lit(manifest.root).cast("string"))
    return proofs.selectExpr(
        *requests.columns, "subroot", "root", "reverse(segments) AS proof"
    )


def verify_proofs(proofs: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Recompute the root from each proof and the digest in ``leaf_col``; a row is ``verified`` if it matches ``root``."""
    recomputed = proofs.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"{proof_digest_expr()} AS proof_sha256",
        f"{folded_root(leaf_col)} AS folded_root",
    )
    return derive_columns(recomputed, verified="folded_root <=> root")
