import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tickerloom.llm import hamming
from tickerloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_values(seed: int) -> list[int]:
    """Generate signed 64-bit values from random walks that flip 1-5 bits per step; one walk forms a dense cluster."""
    rng, fingerprints = random.Random(seed), set()
    for size in [300, *[6] * 40]:
        members = [rng.getrandbits(64)]
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            members.append(rng.choice(members[:9]) ^ flip_mask)
        fingerprints.update(value - (value >> 63 << 64) for value in members)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "distance, widths, tile_rows",
    [(3, None, 512), (3, None, 7), (3, [32, 32], 512), (5, [21, 21, 22], 40)],
)
def test_hamming_links_yield_same_components_as_brute_force(
    distance, widths, tile_rows
):
    nodes = make_clustered_values(distance)
    close_pairs = [
        (a, b)
        for a, b in product(nodes, nodes)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    links_df = hamming.find_hamming_links(
        make_df("value bigint", *zip(nodes)), distance, widths, tile_rows
    )
    assert reference_connected_components(
        nodes, values(links_df, "node", "root")
    ) == reference_connected_components(nodes, close_pairs)


def test_thresholds_minimize_cost_without_losing_recall():
    costs = np.random.default_rng(0).random((3, 5, 20)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: sum(costs[range(3), np.add(allocation, 1), query]),
        )


def test_correlated_bits_share_a_partition_that_skewed_values_skip():
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    nodes = [
        (rng.getrandbits(64) & ~correlated_mask | correlated_mask * (n % 2)) - 2**63
        for n in range(4000)
    ]
    plan = hamming.plan_search(make_df("value bigint", *zip(nodes)), 3)
    thresholds = plan.thresholds(hamming.to_bit_matrix(np.array(nodes).view(np.uint64)))
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    assert set(thresholds[0]) == {-1} and set(thresholds.max(axis=0)) == {1}


def test_partition_width_increases_with_corpus_size():
    assert [
        len(hamming.choose_partition_widths(n, 3)) for n in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_near_duplicate_groups_match_brute_force():
    original = prose(0, 900).split()
    near_duplicates = [
        " ".join(original[:n] + ["changed"] * (n % 4) + original[n + 1 :])
        for n in range(0, 900, 25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(n % 10, 30) for n in range(30)],
        prose(1, 30).upper(),
        "two\nwords",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    close_pairs = [
        (a, b)
        for a, b in product(range(len(texts)), repeat=2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_connected_components(
            range(len(texts)), close_pairs
        ).items()
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_numbered_documents(texts))
    )
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    assert values(groups_df, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_keeps_one_row_per_group():
    a, b, c, d, e = (prose(n, 40) for n in range(5))
    rows = [
        (3, a),
        (2, a),
        (None, a),
        (4, b),
        (4, b),
        (4, c),
        (None, d),
        (None, d),
        (7, None),
        (6, ""),
        (8, e),
    ]
    docs = with_conflicting_columns(documents(*rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        [(2, a), (4, b), (4, c), (None, d), (6, ""), (8, e)]
    )


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents()).count() == 0
