"""Find symbols with correlated returns using blocked matrix multiplication.

Pairs are only emitted as rows once they meet the threshold. Each group's series are hash-partitioned
into blocks of bounded size, and each pair of blocks (a *tile*) is multiplied in one task, in chunks of
rows. A series is shuffled once per block in its group, so blocks are as large as task memory allows.
A skewed group, even one holding a third of the market, only produces more tiles.
"""

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.market import INDEX_SYMBOL
from tickerloom.operators.bars import without_symbols
from tickerloom.operators.joins import skew_safe_join
from tickerloom.research.components import connected_components
from tickerloom.research.series import build_return_series, to_normalized_matrix
from tickerloom.session import broadcast_if_small, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SIZE = 1024

# Size limits: dense matrix elements per block in the exact search, and correlations per chunk of rows.
_MAX_BLOCK_VALUES = 1 << 22
_MAX_STRIP_VALUES = 1 << 20

# Minimum sketch length in bits, false negative rate of the sketch filter, and block size multiplier for sketches.
_SKETCH_BITS = 1024
_SKETCH_MISS_RATE = 1e-6
_SKETCHES_PER_SERIES = 4


def _apply_per_tile(
    series: DataFrame,
    group_col: str,
    block_size: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile. Each pair of series within a group is assigned to exactly one tile."""
    block_counts = broadcast_if_small(
        aggregate_by(
            series, [group_col], blocks=f"ceil(count(*) / {block_size})"
        ).filter("blocks > 1")
    )
    with_block_count = derive_columns(
        series.join(block_counts, group_col, "left"), blocks="coalesce(blocks, 1)"
    )
    replicated = derive_columns(
        with_block_count,
        block="pmod(xxhash64(symbol), blocks)",
        partner="explode(sequence(0L, blocks - 1))",
    )
    tiles = derive_columns(
        replicated,
        first_block="least(block, partner)",
        second_block="greatest(block, partner)",
    )
    return tiles.groupBy(group_col, "first_block", "second_block").applyInArrow(
        func, schema
    )


def _iter_tile_edges(
    tile: pa.Table, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and dot products of the tile's unique pairs that meet the threshold, in chunks."""
    first_block = tile["first_block"][0].as_py()
    second_block = tile["second_block"][0].as_py()
    left_indices, right_indices = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (first_block, second_block)
    )
    right_matrix = vectors[right_indices].T
    for chunk in np.array_split(
        left_indices, 1 + len(left_indices) * len(right_indices) // _MAX_STRIP_VALUES
    ):
        correlations = (vectors[chunk] @ right_matrix).round(8)
        is_edge = correlations >= threshold
        rows, columns = np.nonzero(
            is_edge & (chunk[:, None] < right_indices)
            if first_block == second_block
            else is_edge
        )
        yield chunk[rows], right_indices[columns], correlations[rows, columns]


def _merge_component_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find array ``roots``, mapping each row to the lowest index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_comovement_groups(
    bars: DataFrame,
    symbols: DataFrame,
    threshold: float = 0.7,
    block_size: int | None = None,
) -> DataFrame:
    """Group each sector's symbols into components connected by correlations of at least ``threshold``.

    The result is exact. Each tile emits one row per connected symbol, with its degree and one edge to
    its local component root, so pairs are never materialized, even for a large clique.
    """
    series, n_days = build_return_series(bars)
    block_size = block_size or _MAX_BLOCK_VALUES // max(n_days, 1)
    sector_series = materialize(
        series.join(
            symbols.filter("sector IS NOT NULL").select("symbol", "sector"), "symbol"
        )
    )

    def find_local_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        nodes = tile["symbol"]
        for left, right, _ in _iter_tile_edges(
            tile, to_normalized_matrix(tile["moves"], n_days), threshold
        ):
            degrees += np.bincount(np.concatenate([left, right]), minlength=len(tile))
            roots = _merge_component_roots(roots, left, right)
        return pa.table(
            {"node": nodes, "root": nodes.take(roots), "n_links": degrees}
        ).filter(degrees > 0)

    schema = "node string, root string, n_links long"
    edges = materialize(
        _apply_per_tile(
            sector_series, "sector", block_size, find_local_components, schema
        )
    )
    grouped = (
        sector_series.selectExpr("symbol AS node", "sector")
        .join(connected_components(edges.filter("node != root")), "node", "left")
        .join(aggregate_by(edges, ["node"], n_links="sum(n_links)"), "node", "left")
        .selectExpr(
            "node AS symbol",
            "sector",
            "coalesce(root, node) AS group_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    with_group_size = skew_safe_join(
        grouped,
        aggregate_by(grouped, ["group_id"], group_size="count(*)"),
        ["group_id"],
    )
    return with_group_size.select(
        "symbol", "sector", "group_id", "group_size", "n_links"
    )


def _choose_lsh_params(
    n_series: int, threshold: float, miss_rate: float, block_size: int
) -> tuple[int, int]:
    """Return the bits per hash and hash count so that a typical bucket fills half a block and ``miss_rate`` is met."""
    hash_bits = max(2, math.ceil(math.log2(max(1, 2 * n_series / block_size))))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** hash_bits
    return hash_bits, (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )


def _min_sketch_agreement(n_bits: int, threshold: float) -> int:
    """Return a high-probability lower bound on matching minus mismatching sketch bits for a pair at the threshold."""
    mismatch_prob = math.acos(threshold) / math.pi
    margin = NormalDist().inv_cdf(1 - _SKETCH_MISS_RATE) * math.sqrt(
        n_bits * mismatch_prob * (1 - mismatch_prob)
    )
    return n_bits - 2 * math.ceil(n_bits * mismatch_prob + margin + 4)


def find_correlated_pairs(
    bars: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.005,
    block_size: int = BLOCK_SIZE,
    seed: int = 7,
) -> DataFrame:
    """Find stock pairs, across all sectors, whose correlation is at least ``threshold``.

    Series are bucketed with random hyperplane locality-sensitive hashing (LSH; Charikar, 2002) and
    compared only within buckets. Every returned pair is verified exactly. A pair exactly at the
    threshold is missed with probability ``miss_rate``, and more correlated pairs are missed less often.

    A series falls into one bucket per hash and has no match in most of them. To reduce shuffle, the first pass sends
    only its *sketch* (one bit per hyperplane). The full series is then sent only to buckets with a similar sketch.
    """
    series, n_days = build_return_series(bars)
    stock_series = materialize(without_symbols(series, [INDEX_SYMBOL]))
    hash_bits, n_hashes = _choose_lsh_params(
        stock_series.count(), threshold, miss_rate, block_size
    )
    n_bits = max(_SKETCH_BITS, n_hashes * hash_bits)
    min_agreement = _min_sketch_agreement(n_bits, threshold)

    def compute_bucket_ids(sign_bits: np.ndarray) -> np.ndarray:
        bands = sign_bits[:, : n_hashes * hash_bits].reshape(
            len(sign_bits), n_hashes, hash_bits
        )
        return bands @ (1 << np.arange(hash_bits)) + (np.arange(n_hashes) << hash_bits)

    def unpack_sketches(tile: pa.Table) -> np.ndarray:
        packed = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        return np.unpackbits(packed, axis=1, count=n_bits)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        hyperplanes = np.hstack(
            [
                rng.standard_normal((n_days, n))
                for n in (n_hashes * hash_bits, n_bits - n_hashes * hash_bits)
            ]
        )
        for chunk in (
            batch.slice(offset, BLOCK_SIZE)
            for batch in batches
            for offset in range(0, len(batch), BLOCK_SIZE)
        ):
            sign_bits = to_normalized_matrix(chunk["moves"], n_days) @ hyperplanes > 0
            sketches = pa.array(map(bytes, np.packbits(sign_bits, axis=1)), pa.binary())
            buckets = pa.array(
                list(compute_bucket_ids(sign_bits)), pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"symbol": chunk["symbol"], "sketch": sketches, "buckets": buckets}
            )

    def iter_deduplicated_edges(
        tile: pa.Table, vectors: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the tile's edges, skipping pairs that already collided under an earlier hash."""
        earlier_buckets = compute_bucket_ids(unpack_sketches(tile)).T[
            : tile["bucket"][0].as_py() >> hash_bits
        ]
        for left, right, dot_products in _iter_tile_edges(
            tile, vectors, min_similarity
        ):
            for bucket_ids in earlier_buckets:
                is_new = bucket_ids[left] != bucket_ids[right]
                left = left[is_new]
                right = right[is_new]
                dot_products = dot_products[is_new]
            yield left, right, dot_products

    def find_candidates(tile: pa.Table) -> pa.Table:
        has_match = np.zeros(len(tile), bool)
        for left, right, _ in iter_deduplicated_edges(
            tile, 2 * unpack_sketches(tile).astype(np.float32) - 1, min_agreement - 0.5
        ):
            has_match[left] = has_match[right] = True
        return tile.select(["symbol", "bucket", "sketch"]).filter(has_match)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        edges = iter_deduplicated_edges(
            tile, to_normalized_matrix(tile["moves"], n_days), threshold
        )
        left, right, correlations = map(np.concatenate, zip(*edges))
        return pa.table(
            {
                "a": tile["symbol"].take(left),
                "b": tile["symbol"].take(right),
                "correlation": correlations,
            }
        )

    sketched = materialize(
        stock_series.mapInArrow(
            compute_sketches, "symbol string, sketch binary, buckets array<long>"
        )
    )
    bucketed = sketched.selectExpr("symbol", "explode(buckets) AS bucket", "sketch")
    schema = "symbol string, bucket long, sketch binary"
    candidates = _apply_per_tile(
        bucketed, "bucket", _SKETCHES_PER_SERIES * block_size, find_candidates, schema
    )
    candidate_buckets = aggregate_by(
        candidates, ["symbol", "sketch"], buckets="collect_set(bucket)"
    )
    candidate_series = materialize(
        stock_series.join(candidate_buckets, "symbol")
    ).selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
    pairs = _apply_per_tile(
        candidate_series,
        "bucket",
        block_size,
        verify_candidates,
        "a string, b string, correlation double",
    )
    return pairs.selectExpr(
        "least(a, b) AS symbol_a", "greatest(a, b) AS symbol_b", "correlation"
    )
