"""Persist a vantage-point index so that later jobs can search and extend it without rebuilding its trees."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions import derive_columns
from tickerloom.llm.neighbours import SHARD_VALUES, VantageIndex, build_index
from tickerloom.session import materialize, create_parameter_df


def write_index(index: VantageIndex, path: str) -> None:
    """Write the trees as Parquet to a new directory. The header is written last, so a partial write cannot be read."""
    index.trees.write.parquet(f"{path}/trees")
    header = create_parameter_df(
        index.trees.sparkSession,
        [(index.n_shards, index.leaf_size)],
        "n_shards int, leaf_size int",
    )
    header.write.parquet(f"{path}/head")


def read_index(spark: SparkSession, path: str, *increment_paths: str) -> VantageIndex:
    """Load a saved index and append any saved increments created by ``build_incremental_index``."""
    index = VantageIndex(
        spark.read.parquet(f"{path}/trees"), *spark.read.parquet(f"{path}/head").first()
    )
    for increment in (
        read_index(spark, increment_path) for increment_path in increment_paths
    ):
        if increment.leaf_size != index.leaf_size:
            raise ValueError(
                "Only trees with the same size of leaves can be searched together."
            )
        trees = index.trees.unionByName(
            derive_columns(increment.trees, shard=f"shard + {index.n_shards}")
        )
        index = VantageIndex(
            trees, index.n_shards + increment.n_shards, index.leaf_size
        )
    return index


def build_incremental_index(
    index: VantageIndex, embeddings: DataFrame, shard_values: int = SHARD_VALUES
) -> VantageIndex:
    """Build a separate index for rows whose ``vec_id`` is not yet indexed. Only the ids are read from ``index``.

    Rows are filtered as in ``build_index``. Existing ids keep their vectors, so empty or already indexed input
    returns an empty index.
    """
    indexed_ids = index.trees.selectExpr("explode(vec_ids) AS vec_id")
    new_embeddings = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    ).join(indexed_ids, "vec_id", "left_anti")
    return build_index(materialize(new_embeddings), index.leaf_size, shard_values)
