import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, values
from tickerloom.llm import neighbours, queries
from tickerloom.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    search_shards,
    plan_waves,
)
from tickerloom.llm.statements import EXACT_NEIGHBOURS_SQL
from tickerloom.llm.vantage_tree import TreeSearch, build_vp_tree, euclidean_distances

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def run_tree_search(
    vectors: np.ndarray, n_queries: int, factor: float, leaf_size: int
) -> TreeSearch:
    order, radii = build_vp_tree(vectors, leaf_size)
    tree = TreeSearch(
        vectors[order], radii, order, np.arange(len(order) + 1), leaf_size
    )
    return tree.run(vectors[:n_queries], np.arange(n_queries), 10, factor)


def brute_force_knn(
    vectors: np.ndarray, n_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array(
        [euclidean_distances(query, vectors) for query in vectors[:n_queries]]
    )
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, kind="stable")[:, :10], np.sort(distances)[:, :10]


@pytest.mark.parametrize("leaf_size", [2, 7, 64])
@pytest.mark.parametrize("kind", ["grid", "cloud", "far_from_zero"])
def test_factor_one_is_exact_with_ties_and_tiny_differences(kind, leaf_size):
    rng = np.random.default_rng(leaf_size)
    vectors = {
        "grid": rng.integers(0, 5, (600, 3)) / 10,
        "cloud": rng.normal(size=(600, 20)),
        "far_from_zero": 1e6 + rng.normal(size=(600, 4)) * 1e-6,
    }[kind]
    tree, (ids, scores) = run_tree_search(vectors, 50, 1, leaf_size), brute_force_knn(
        vectors, 50
    )
    assert (tree.found == ids).all() and (tree.scores == scores).all()


def test_larger_factor_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(0).normal(size=(8000, 6))
    _, scores = brute_force_knn(vectors, 100)
    trees = {factor: run_tree_search(vectors, 100, factor, 16) for factor in (1, 2, 4)}
    assert (
        100 * len(vectors) / 2
        > trees[1].n_compared
        > trees[2].n_compared
        > trees[4].n_compared
    )
    assert all((tree.scores <= factor * scores).all() for factor, tree in trees.items())


@pytest.mark.parametrize("width", [4, 16, 64])
def test_production_factor_reaches_90_percent_recall(width):
    vectors = np.random.default_rng(width).normal(size=(8000, width))
    found_ids, (ids, _) = run_tree_search(
        vectors, 100, queries.PRUNING_FACTOR, 128
    ).found, brute_force_knn(vectors, 100)
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ids, found_ids)
            ]
        )
        >= 0.9
    )


def test_initial_bound_prunes_more_and_returns_only_closer_neighbours():
    vectors = np.random.default_rng(0).integers(0, 12, (8000, 4)) / 10
    ids, scores = brute_force_knn(vectors, 100)
    tree = run_tree_search(vectors, 100, 1, 16)
    n_compared_unbounded, tree.n_compared = tree.n_compared, 0
    tree.run(vectors[:100], np.arange(100), 10, 1, to_beat=(scores[:, 3], ids[:, 3]))
    assert (tree.found[:, :3] == ids[:, :3]).all() and np.isnan(
        tree.scores[:, 3:]
    ).all()
    assert tree.n_compared < n_compared_unbounded


@pytest.mark.parametrize(
    ("n_shards", "n_blocks"), [(1, 1), (8, 50), (9, 1), (3600, 36), (100, 1000)]
)
def test_waves_cover_each_shard_once_and_limit_shuffle_to_index_size(
    n_shards, n_blocks
):
    waves = list(plan_waves(n_shards, n_blocks, first_wave=8))
    assert [shard for wave in waves for shard in wave] == list(range(n_shards))
    assert all(len(wave) <= 8 or len(wave) * n_blocks <= n_shards for wave in waves)


def test_later_waves_return_few_rows_and_preserve_recall_with_duplicate_vectors(
    monkeypatch,
):
    vectors = np.random.default_rng(1).normal(size=(12_000, 4))
    wave_results = []
    vectors[::3] = 1
    vectors_df = make_df(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(vectors_df, leaf_size=16, shard_values=750)

    def spy_search_shards(*args):
        wave_results.append(search_shards(*args))
        return wave_results[-1]

    monkeypatch.setattr(neighbours, "search_shards", spy_search_shards)
    neighbours_df = find_nearest_neighbours(
        index,
        vectors_df.filter("vec_id < 60"),
        factor=queries.PRUNING_FACTOR,
        first_wave=4,
    )

    exact_pairs = {
        (query, n)
        for query, ids in enumerate(brute_force_knn(vectors, 60)[0].tolist())
        for n in ids
    }
    assert len(
        exact_pairs.intersection(values(neighbours_df, "query_id", "vec_id"))
    ) >= 0.9 * len(exact_pairs)
    assert (
        len(wave_results) == 3
        and sum(wave.count() for wave in wave_results)
        < index.n_shards * len(exact_pairs) / 5
    )


@pytest.mark.parametrize(("size", "first_wave"), [(10**6, 8), (100, 8), (100, 1)])
def test_sharded_search_matches_brute_force(size, first_wave):
    grid = np.random.default_rng(0).integers(1, 4, (90, 3)).tolist()
    valid_rows = [
        *enumerate(grid),
        *[(n, [2, 2, 2]) for n in range(100, 160)],
        (3, [9, 9, 9]),
        (-1, [1, 0]),
        (-2, [0, 2]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0],
        [1, None, 1],
        [1, math.nan, 1],
        [1, 1, -math.inf],
    ]
    vectors_df = make_df(
        VECTORS_SCHEMA,
        *valid_rows,
        *valid_rows[:9],
        *enumerate(invalid_vectors, 200),
        (None, [1, 1, 1]),
    )
    vectors_df = with_conflicting_columns(vectors_df).selectExpr(
        "*", "1 AS vector", "1 AS shard", "1 AS width"
    )

    expected = []
    for query_id, query in valid_rows:
        candidates = [
            (n, vector)
            for n, vector in valid_rows
            if n != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (math.sqrt(sum((x - y) ** 2 for x, y in zip(query, vector))), n)
            for n, vector in candidates
        )
        expected += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(nearest[:5], 1)
        ]
    index = build_index(vectors_df, leaf_size=3, shard_values=size)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df, k=5, block_values=size, first_wave=first_wave
    )
    assert values(neighbours_df, *neighbours_df.columns) == sorted(expected)
    assert sum(values(index.trees, "size(vec_ids)")) == len(valid_rows)


def test_empty_and_single_row_inputs_return_no_neighbours():
    empty_df = make_df(VECTORS_SCHEMA)
    single_row_df = make_df(VECTORS_SCHEMA, (1, [1.0]))
    for indexed_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(build_index(indexed_df), query_df).count() == 0
    with pytest.raises(ValueError):
        find_nearest_neighbours(build_index(single_row_df), single_row_df, factor=0.5)


def test_sample_search_is_exact_at_factor_one_and_query_has_high_recall(
    spark, small_data
):
    exact = run_sql(EXACT_NEIGHBOURS_SQL, small_data)
    embeddings = queries.read_corpus_table(spark, small_data, "embeddings")
    assert_same_rows(
        find_nearest_neighbours(
            build_index(embeddings), embeddings.filter(queries.IS_QUERY)
        ),
        exact,
        1e-14,
    )
    exact_pairs = set(zip(exact["query_id"].to_pylist(), exact["vec_id"].to_pylist()))
    found_pairs = values(
        queries.nearest_embeddings(spark, small_data), "query_id", "vec_id"
    )
    assert len(found_pairs) == len(exact_pairs) and len(
        exact_pairs.intersection(found_pairs)
    ) >= 0.9 * len(exact_pairs)
