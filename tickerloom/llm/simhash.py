"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the Hamming search,
so exact copies add no search cost, and matches are grouped with distributed connected components.
"""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.hamming import to_bit_matrix, find_hamming_links
from tickerloom.llm.texts import DOCUMENT_SORT_KEY, map_texts
from tickerloom.operators.joins import skew_safe_join
from tickerloom.operators.ordering import first_per_key
from tickerloom.research.components import connected_components
from tickerloom.session import broadcast_if_small, materialize

# Matches the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed integer: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little"),
        "little",
        signed=True,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``doc_id``, fingerprint ``value`` and ``component_id`` of each row."""

    def compute_fingerprints(texts: list[bytes]) -> list[tuple]:
        return [(fingerprint(text, shingle_words),) for text in texts]

    fingerprints_df = materialize(
        map_texts(docs, lambda: compute_fingerprints, "value bigint")
    )
    distinct_df = materialize(
        aggregate_by(fingerprints_df, ["value"], first_id="min(doc_id)")
    )
    roots_df = connected_components(
        find_hamming_links(distinct_df.select("value"), max_distance)
    )

    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "value"), "value", "left"
    )
    members_df = derive_columns(members_df, root="coalesce(root, value)")
    labeled_df = skew_safe_join(
        members_df,
        aggregate_by(members_df, ["root"], component_id="min(first_id)"),
        ["root"],
    )
    return skew_safe_join(
        fingerprints_df, labeled_df.select("value", "component_id"), ["value"]
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex ``fingerprint`` and ``component_id``, the smallest id in its group.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``; the search is exact. Texts with no words share fingerprint 0 and so form a group.
    Every row is returned, including duplicates, and ``component_id`` is null only if all ids in the group
    are null. Texts are never truncated, and only ``doc_id`` and ``text`` are read.
    """
    components_df = _assign_components(docs, shingle_words, max_distance)
    return components_df.selectExpr(
        "doc_id", "lower(lpad(hex(value), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on the id are broken by a content hash, so the result is deterministic.
    """
    components_df = _assign_components(
        docs.selectExpr(f"{DOCUMENT_SORT_KEY} AS doc_id", "text"),
        shingle_words,
        max_distance,
    )
    keys_df = components_df.selectExpr(
        "doc_id AS key", "doc_id = component_id AS leads"
    )
    duplicate_keys_df = materialize(
        aggregate_by(keys_df, ["key", "leads"], n="count(*)").filter(
            "NOT leads OR n > 1"
        )
    )

    keyed_df = docs.selectExpr("struct(*) AS doc", f"{DOCUMENT_SORT_KEY} AS key")
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.select("key")), "key", "left_anti"
    )
    tied_keys_df = duplicate_keys_df.filter("leads").select("key")
    if not tied_keys_df.isEmpty():
        tied_df = keyed_df.join(broadcast_if_small(tied_keys_df), "key", "left_semi")
        deduped_df = deduped_df.unionByName(
            first_per_key(tied_df, ["key"], "xxhash64(to_json(doc))")
        )
    return deduped_df.select("doc.*")
