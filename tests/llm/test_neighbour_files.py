import numpy as np
import pytest

from tests.llm.test_neighbours import VECTORS_SCHEMA, brute_force_knn
from tests.rows import make_df, values
from tickerloom.functions import derive_columns
from tickerloom.llm.neighbour_files import (
    build_incremental_index,
    read_index,
    write_index,
)
from tickerloom.llm.neighbours import build_index, find_nearest_neighbours


def test_incremental_index_matches_brute_force(spark, tmp_path):
    vectors = np.random.default_rng(0).integers(1, 5, (120, 3)).astype(float)
    rows = list(enumerate(vectors.tolist()))
    index_dirs = [str(tmp_path / "first")]
    write_index(
        build_index(make_df(VECTORS_SCHEMA, *rows[:70]), leaf_size=4, shard_values=100),
        index_dirs[0],
    )
    batches = {
        "overlapping": [*rows[50:], rows[-1], (None, [1, 1, 1]), (500, None)],
        "repeated": rows,
    }
    for name, batch in batches.items():
        batch_df = derive_columns(make_df(VECTORS_SCHEMA, *batch), shard="'clash'")
        write_index(
            build_incremental_index(read_index(spark, *index_dirs), batch_df, 100),
            str(tmp_path / name),
        )
        index_dirs.append(str(tmp_path / name))
    assert read_index(spark, index_dirs[-1]).trees.isEmpty()

    neighbours_df = find_nearest_neighbours(
        read_index(spark, *index_dirs), make_df(VECTORS_SCHEMA, *rows)
    )
    ids, scores = brute_force_knn(vectors, len(rows))
    expected = [
        (query, rank + 1, ids[query, rank], scores[query, rank])
        for query, rank in np.ndindex(ids.shape)
    ]
    assert values(neighbours_df, *neighbours_df.columns) == expected


def test_read_index_rejects_mismatched_leaf_sizes(spark, tmp_path):
    index_dirs = {leaf_size: str(tmp_path / str(leaf_size)) for leaf_size in (2, 3)}
    for leaf_size, index_dir in index_dirs.items():
        write_index(build_index(make_df(VECTORS_SCHEMA), leaf_size), index_dir)
    with pytest.raises(ValueError, match="same size of leaves"):
        read_index(spark, *index_dirs.values())
