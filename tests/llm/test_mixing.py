import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tickerloom.llm.mixing import assign_cyclic_weights, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def mix(spark):
    """Plan a mix over data skewed toward one source, so that its boundary buckets need refinement."""
    rng = random.Random(0)
    sources = rng.choices(["big", "Small", "ärmlich", None], [90, 1, 5, 9], k=20_000)
    docs = documents(
        *[
            (n, "w " * rng.randint(0, 9), None, source)
            for n, source in enumerate(sources)
        ]
    )
    return plan_mix(
        with_conflicting_columns(docs),
        assign_cyclic_weights(docs, (3, 1, 2)),
        [0.01, 0.4, 1.5],
        max_repeats=2,
    )


def reference_targets(sizes: dict, weights: dict, total: float) -> dict:
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: (total - sum(targets.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


@pytest.mark.parametrize("budget", [0.01, 0.4, 1.5])
def test_source_allocations_match_hash_ordered_sampling(mix, budget):
    hash_ordered_rows = values(mix.sized, "draw", "origin.source", "size")
    source_sizes, sampled_sizes = Counter(), Counter()
    rows = records(mix.allotments(budget))
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(
        source_sizes,
        {"Small": 3, "big": 1, "ärmlich": 2, None: 3},
        budget * source_sizes.total(),
    )

    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert all(
        row["source_size"] == source_sizes[row["source"]] and row["copies"] <= 2
        for row in rows
    )
    for source, target in targets.items():
        prefix_sums = [0]
        for size in [
            size for _, row_source, size in hash_ordered_rows if row_source == source
        ] * 2:
            prefix_sums.append(prefix_sums[-1] + size)
        assert sampled_sizes[source] == min(
            prefix_sums, key=lambda total: abs(total - target)
        )


def test_smaller_mixes_are_subsets_of_larger_mixes_and_rows_are_unchanged(mix):
    small, medium, large = (
        Counter(values(mix.documents(budget), "doc_id")) for budget in mix.budgets
    )
    assert small < medium < large
    assert large == Counter(dict(values(mix.allotments(1.5), "doc_id", "copies")))
    assert mix.documents(1.5).subtract(mix.docs).isEmpty()


def test_handles_edge_case_rows_and_unweighted_sources():
    rows = (
        [(None, text, None, None) for text in EDGE_CASE_TEXTS]
        + [(1, "a b", None, "x")] * 2
        + [(2, "c", None, "y")]
    )
    weights_df = make_df(
        WEIGHTS_SCHEMA, (None, 1.0), ("x", 1.0), ("y", None), ("absent", 5.0)
    )
    allocations_df = plan_mix(
        documents(*rows, (3, None, None, "void")), weights_df, [9.0], max_repeats=3
    ).allotments(9.0)
    expected = [
        (None, len((text or "").encode().split()), 3) for text in EDGE_CASE_TEXTS
    ]
    expected += [(1, 2, 3), (1, 2, 3), (2, 1, 0), (3, 0, 0)]
    assert Counter(values(allocations_df, "doc_id", "size", "copies")) == Counter(
        expected
    )


def test_sampling_depends_on_seed_not_partitioning():
    docs = documents(*[(n, "w", None, "s") for n in range(50)])
    weights_df = make_df(WEIGHTS_SCHEMA, ("s", 1.0))
    baseline, repartitioned, reseeded = (
        values(plan_mix(df, weights_df, [0.5], seed=seed).documents(0.5), "doc_id")
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert len(baseline) == 25 and baseline == repartitioned != reseeded


def test_empty_input_returns_empty_mix():
    assert (
        plan_mix(documents(), assign_cyclic_weights(documents(), [1]))
        .documents(1.0)
        .count()
        == 0
    )
