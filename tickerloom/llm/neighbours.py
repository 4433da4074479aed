"""Nearest neighbour search by Euclidean distance, using one vantage-point tree per shard of the vectors.

Rows are hash-partitioned into shards, so clusters and duplicate vectors do not cause skew. Queries are likewise
hash-partitioned into blocks, and each task searches one shard for one block, emitting only the top k per query.

Shards are searched in waves of increasing size, with each query's current k-th best distance bounding the next wave.
A shard is a random sample of the vectors, so the bound quickly approaches its final value. Later trees use it to
prune from the root down, and a wave returns a small multiple of ``k`` rows per query regardless of its shard count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.llm.vantage_tree import TreeSearch, build_vp_tree
from tickerloom.operators.ordering import top_k_per_key
from tickerloom.session import materialize

# Target number of vector components per shard or query block: 16 MB in double precision.
SHARD_VALUES = 1 << 21

# Maximum factor by which each wave grows the cumulative number of shards searched.
_WAVE_GROWTH = 4

_QUERY_COLUMNS = ["query_id", "query_key"]


@dataclass(frozen=True)
class VantageIndex:
    """Index with one row per ``shard`` and distinct ``vector``, holding its ``vec_ids``, node ``place`` and ``radius``.

    ``trees`` is a plain DataFrame, so it can be written as Parquet and searched again later.
    """

    trees: DataFrame
    n_shards: int
    leaf_size: int


def _partition_valid_vectors(
    df: DataFrame, values_per_partition: int, part: str
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors and add a hash partition id in column ``part``; also return the partition count."""
    is_finite = "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector", "size(embedding) AS width"
    )
    vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    n_partitions = math.ceil(
        (vectors.selectExpr("sum(width)").first()[0] or 1) / values_per_partition
    )
    return (
        derive_columns(
            vectors.distinct(),
            **{part: f"int(pmod(xxhash64(vec_id, vector), {n_partitions}))"},
        ),
        n_partitions,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )


def build_index(
    embeddings: DataFrame, leaf_size: int = 128, shard_values: int = SHARD_VALUES
) -> VantageIndex:
    """Index every ``embedding`` by its ``vec_id``. The build is deterministic and uses no sampling.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated on id and vector. No other columns are read.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must hold at least two vectors.")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors = _to_matrix(shard)
        vector_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
        _, unique_indices, inverse, counts = np.unique(
            vector_bytes, return_index=True, return_inverse=True, return_counts=True
        )
        ids = shard["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
        ids = pa.ListArray.from_arrays(np.append(0, counts.cumsum()), ids)
        order, radii = build_vp_tree(vectors[unique_indices], leaf_size)
        columns = {
            name: shard[name].take(unique_indices[order])
            for name in ("width", "shard", "vector")
        }
        return pa.table(
            columns
            | {
                "vec_ids": ids.take(order),
                "place": np.arange(len(order)),
                "radius": radii,
            }
        )

    sharded_df, n_shards = _partition_valid_vectors(embeddings, shard_values, "shard")
    vector_type = sharded_df.schema["vector"].dataType.simpleString()
    schema = f"width int, shard int, vector {vector_type}, vec_ids array<bigint>, place bigint, radius double"
    return VantageIndex(
        materialize(
            sharded_df.groupBy("width", "shard").applyInArrow(build_shard_tree, schema)
        ),
        n_shards,
        leaf_size,
    )


def plan_waves(n_shards: int, n_blocks: int, first_wave: int) -> Iterator[range]:
    """Yield each wave's shard range. A wave exceeds ``first_wave`` only if its per-block replicas fit the index size."""
    start = 0
    max_wave_size = max(n_shards // n_blocks, first_wave)
    while start < n_shards:
        end = min(start * _WAVE_GROWTH or first_wave, start + max_wave_size, n_shards)
        yield range(start, end)
        start = end


def search_shards(
    index: VantageIndex,
    shards: range,
    queries: DataFrame,
    n_blocks: int,
    k: int,
    factor: float,
) -> DataFrame:
    """Return each query's top ``k`` per shard, limited to candidates that rank before its ``bound`` and ``bound_id``."""
    leaf_size = index.leaf_size
    schema = pa.schema(
        {
            "query_id": "int64",
            "query_key": "int64",
            "vec_id": "int64",
            "score": "double",
        }
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        shard = shard.sort_by("place")
        query_ids, keys, bounds, bound_ids = (
            block[name].to_numpy() for name in (*_QUERY_COLUMNS, "bound", "bound_id")
        )
        ids = shard["vec_ids"].combine_chunks()
        offsets = np.append(0, ids.value_lengths().to_numpy().cumsum())
        tree = TreeSearch(
            _to_matrix(shard),
            shard["radius"].to_numpy(),
            ids.flatten().to_numpy(),
            offsets,
            leaf_size,
        )
        tree.run(_to_matrix(block), query_ids, k, factor, (bounds, bound_ids))
        rows, ranks = np.nonzero(~np.isnan(tree.scores))
        return pa.table(
            [
                query_ids[rows],
                keys[rows],
                tree.found[rows, ranks],
                tree.scores[rows, ranks],
            ],
            schema=schema,
        )

    trees = index.trees.filter(f"shard BETWEEN {shards[0]} AND {shards[-1]}")
    trees = derive_columns(trees, block=f"explode(sequence(0, {n_blocks - 1}))")
    group_keys = ("width", "shard", "block")
    queries = derive_columns(
        queries, shard=f"explode(sequence({shards[0]}, {shards[-1]}))"
    )
    cogrouped = trees.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_shard, "query_id bigint, query_key bigint, vec_id bigint, score double"
    )


def find_nearest_neighbours(
    index: VantageIndex,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    block_values: int = SHARD_VALUES,
    first_wave: int = 8,
) -> DataFrame:
    """Return the ``k`` nearest ``vec_id`` values per ``query_id``, excluding itself, with ``rank`` and distance ``score``.

    With ``factor`` 1 the search is exact. Larger values prune more, and the neighbour returned at any rank is
    then at most ``factor`` times as far as the true one. Scores are always exact, in double precision.
    Every shard is searched, the initial ``first_wave`` shards without a bound. Each wave's result is checkpointed
    before the next starts, so executor loss does not recompute earlier waves and Spark can clean up their shuffles.

    Queries use the same schema and validity rules as the indexed rows. Only vectors of the same dimension are
    compared. Ties go to the smaller id, a query with fewer than ``k`` candidates gets them all, and an empty index
    returns no rows. Distinct query vectors that share an id each get their own results under that id.
    """
    if min(k, first_wave) < 1 or not factor >= 1:
        raise ValueError("Each of k, the factor and the first wave must be at least 1.")
    valid_queries, n_blocks = _partition_valid_vectors(queries, block_values, "block")
    valid_queries = derive_columns(
        valid_queries.withColumnRenamed("vec_id", "query_id"),
        query_key="xxhash64(vector)",
    )
    initial_shards, *remaining_waves = plan_waves(index.n_shards, n_blocks, first_wave)
    valid_queries = materialize(valid_queries) if remaining_waves else valid_queries

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_key(candidates, _QUERY_COLUMNS, "score, vec_id", k, "rank")

    unbounded_queries = derive_columns(
        valid_queries, bound="double(NULL)", bound_id="0L"
    )
    top_k = select_top_k(
        search_shards(index, initial_shards, unbounded_queries, n_blocks, k, factor)
    )
    for shards in remaining_waves:
        top_k = materialize(top_k)
        bounds = top_k.filter(f"rank = {k}").selectExpr(
            *_QUERY_COLUMNS, "score AS bound", "vec_id AS bound_id"
        )
        bounded_queries = valid_queries.join(bounds, _QUERY_COLUMNS, "left").fillna(
            {"bound_id": 0}
        )
        top_k = select_top_k(
            top_k.drop("rank").unionByName(
                search_shards(index, shards, bounded_queries, n_blocks, k, factor)
            )
        )
    return top_k.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")
