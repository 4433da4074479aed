"""Exact Hamming distance search over 64-bit values, using the generalised pigeonhole principle.

The bits are split into partitions, each with a threshold of -1 or more. If the sum of (threshold + 1) over
all partitions exceeds the search distance, any two values within that distance are within the
threshold in at least one partition. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).

Every value is indexed by its key in each partition. Thresholds are chosen per value from global
histograms, so a value skips its hot buckets and probes a larger radius in the other partitions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions import aggregate_by
from tickerloom.llm.texts import concat_ranges, find_run_starts
from tickerloom.operators.joins import skew_safe_join
from tickerloom.session import broadcast_if_small

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 40

# Buckets with more entries or probes than this are split into tiles to spread the comparisons across tasks.
TILE_ROWS = 512

_FIELD_BITS = 16
_BATCH_ROWS = 1 << 19


def _to_uint64(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["value"].to_numpy().view(np.uint64)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _gather_bits(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Pack each row's bits at the given positions into an integer."""
    return bits[:, positions] @ (
        np.uint64(1) << np.arange(len(positions), dtype=np.uint64)
    )


def _split_into_fields(partition: Sequence[int]) -> list[Sequence[int]]:
    """Split a bit partition into fields narrow enough for a dense histogram."""
    return [
        partition[start : start + _FIELD_BITS]
        for start in range(0, len(partition), _FIELD_BITS)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flipped) for n_flipped in range(radius + 1))


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        positions
        for n_flipped in range(radius + 1)
        for positions in combinations(range(width), n_flipped)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds that guarantee full recall, by dynamic programming over the partitions.

    ``costs[p, t + 1, q]`` is the cost to query ``q`` of threshold ``t`` in partition ``p``, for ``t`` from -1
    to the search distance. The result has one row per partition and one column per query.
    """
    _, n_budgets, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_budgets)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_queries, n_budgets - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(n_queries)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def choose_partition_widths(n_values: int, distance: int) -> list[int]:
    """Choose the cheapest even bit split for ``n_values`` random values. More values need fewer, wider partitions."""

    def estimate_cost(widths: list[int]) -> float:
        probe_counts = [
            [_hamming_ball_size(width, radius) for radius in range(-1, distance + 1)]
            for width in widths
        ]
        costs = (
            np.array(probe_counts, float)
            * (PROBE_COST + n_values / 2.0 ** np.array(widths))[:, None]
        )
        return np.take_along_axis(
            costs, allocate_thresholds(costs[..., None]) + 1, 1
        ).sum()

    partition_counts = range(1, min(distance + 1, BITS) + 1)
    return min(
        ([(BITS + i) // count for i in range(count)] for count in partition_counts),
        key=estimate_cost,
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, widths: Sequence[int]
) -> list[list[int]]:
    """Greedily group correlated bits into partitions of the given widths.

    ``cooccurrence[i, j]`` is the fraction of values with both bits set. Grouping correlated bits confines
    skew to a few partitions, which threshold allocation can then avoid.
    """
    bit_means = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(bit_means * (1 - bit_means), 1e-12))
    abs_correlation = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        stddev, stddev
    )
    unassigned, partitions = list(range(BITS)), []
    for width in widths:
        members = []
        while len(members) < width:
            members.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(members)
    return partitions


def _compute_mass_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return an array whose ``[d, key]`` entry is the histogram mass at Hamming distance ``d`` from ``key``."""
    mass = np.zeros((distance + 1, len(histogram)), np.float32)
    keys = np.arange(len(histogram))
    mass[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        mass[1:] += mass[:-1, keys ^ (1 << bit)]
    return mass


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and, per field, the fraction of values at each Hamming distance from every key."""

    distance: int
    n_values: int
    partitions: list[list[int]]
    rings: list[list[np.ndarray]]

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Compute each value's thresholds. Candidate estimates assume a partition's fields are independent."""
        costs = np.zeros((len(self.partitions), self.distance + 2, len(bits)))
        for cost, partition, tables in zip(costs, self.partitions, self.rings):
            mass, *other_masses = [
                table[:, _gather_bits(bits, field)]
                for field, table in zip(_split_into_fields(partition), tables)
            ]
            for field_mass in other_masses:
                mass = np.array(
                    [
                        (mass[: d + 1] * field_mass[d::-1]).sum(axis=0)
                        for d in range(self.distance + 1)
                    ]
                )
            probe_counts = np.array(
                [
                    _hamming_ball_size(len(partition), radius)
                    for radius in range(self.distance + 1)
                ],
                float,
            )
            cost[1:] = (
                self.n_values * mass.cumsum(axis=0) + PROBE_COST * probe_counts[:, None]
            )
        return allocate_thresholds(costs)

    def entries_and_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row for each bucket that a value is indexed in or probes."""

        def build_batch(
            partition_id: int, keys: np.ndarray, values: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [
                np.full(len(keys), partition_id),
                keys.view(np.int64),
                values.view(np.int64),
            ]
            return pa.record_batch(
                [*columns, np.full(len(keys), is_probe)],
                names=["part", "key", "value", "probes"],
            )

        for batch in batches:
            values = _to_uint64(batch)
            bits = to_bit_matrix(values)
            for partition_id, (partition, thresholds) in enumerate(
                zip(self.partitions, self.thresholds(bits))
            ):
                keys = _gather_bits(bits, partition)
                yield build_batch(partition_id, keys, values, False)
                for radius in np.unique(thresholds[thresholds >= 0]):
                    masks = _hamming_ball_masks(len(partition), radius)
                    indices = np.flatnonzero(thresholds == radius)
                    for chunk in np.array_split(
                        indices, 1 + len(indices) * len(masks) // _BATCH_ROWS
                    ):
                        yield build_batch(
                            partition_id,
                            (keys[chunk, None] ^ masks).ravel(),
                            values[chunk].repeat(len(masks)),
                            True,
                        )


def _sum_bit_counts(values: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum ``count_fn(bits)``, an array of fixed length ``size``, over all values with a Spark aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(to_bit_matrix(_to_uint64(batch))) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["cell", "n"]
        )

    totals = aggregate_by(
        values.mapInArrow(count_partition, "cell bigint, n bigint"),
        ["cell"],
        n="sum(n)",
    ).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size)


def plan_search(
    values: DataFrame, distance: int, widths: Sequence[int] | None = None
) -> SearchPlan:
    """Build a search plan from two statistics passes: bit correlations, then histograms for the chosen partitions."""
    n_values = max(values.count(), 1)
    cooccurrence_counts = _sum_bit_counts(
        values,
        lambda bits: (bits.T.astype(float) @ bits).astype(np.int64).ravel(),
        BITS * BITS,
    )
    widths = widths or choose_partition_widths(n_values, distance)
    partitions = group_correlated_bits(
        cooccurrence_counts.reshape(BITS, BITS) / n_values, widths
    )

    fields = [
        field for partition in partitions for field in _split_into_fields(partition)
    ]
    end_offsets = np.cumsum([1 << len(field) for field in fields])

    def count_keys(bits: np.ndarray) -> np.ndarray:
        counts = [
            np.bincount(
                _gather_bits(bits, field).astype(int), minlength=1 << len(field)
            )
            for field in fields
        ]
        return np.concatenate(counts)

    histograms = iter(
        np.split(
            _sum_bit_counts(values, count_keys, end_offsets[-1]) / n_values,
            end_offsets[:-1],
        )
    )
    mass_tables = [
        [
            _compute_mass_by_distance(next(histograms), distance)
            for _ in _split_into_fields(partition)
        ]
        for partition in partitions
    ]
    return SearchPlan(distance, n_values, partitions, mass_tables)


def _assign_cells(df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets into bounded-size cells, so each probe shares a ``cell`` with every entry in its bucket."""
    slice_counts_df = aggregate_by(
        df,
        ["part", "key"],
        entry_slices=f"int(ceil(count_if(NOT probes) / {tile_rows}))",
        probe_slices=f"int(ceil(count_if(probes) / {tile_rows}))",
    )
    skewed_buckets_df = broadcast_if_small(
        slice_counts_df.filter("greatest(entry_slices, probe_slices) > 1")
    )
    replicated_df = skew_safe_join(
        df, skewed_buckets_df, ["part", "key"], "left"
    ).selectExpr(
        *df.columns,
        "pmod(hash(value), coalesce(if(probes, probe_slices, entry_slices), 1)) AS own",
        "posexplode(array_repeat(0, coalesce(if(probes, entry_slices, probe_slices), 1))) AS (other, unused)",
    )
    tile_expr = "if(probes, own, other), if(probes, other, own)"
    return replicated_df.selectExpr(
        f"xxhash64(part, key, {tile_expr}) AS cell", "value", "probes"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by cell so that no cell spans two output tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_cell_start = find_run_starts(table["cell"].to_numpy())[-1]
        yield table.slice(0, last_cell_start)
        pending = table.slice(last_cell_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def compute_spanning_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest that links each ``node`` to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], names=["node", "root"]
    )


def _verify(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_cell(batches):
        cells, values, is_probe = (
            table[name].to_numpy() for name in ("cell", "value", "probes")
        )
        probe_values = values[is_probe]
        entry_values = values[~is_probe]
        starts, ends = (
            np.searchsorted(cells[~is_probe], cells[is_probe], side)
            for side in ("left", "right")
        )
        n_candidates = ends - starts
        for chunk in np.split(
            np.arange(len(probe_values)),
            find_run_starts(np.cumsum(n_candidates) // _BATCH_ROWS)[1:],
        ):
            left = probe_values[chunk].repeat(n_candidates[chunk])
            right = entry_values[concat_ranges(starts[chunk], n_candidates[chunk])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            is_match &= left != right
            yield compute_spanning_links(left[is_match], right[is_match])


def find_hamming_links(
    values: DataFrame,
    distance: int,
    widths: Sequence[int] | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``root`` that connect values within Hamming ``distance``.

    The edges form the same connected components as the full set of matching pairs. Matches are reduced to
    spanning edges within each task, so the output for a dense cluster is proportional to its size.

    ``values`` must have a distinct bigint ``value`` column and is read several times. ``widths`` overrides
    the bit partition widths; like ``tile_rows``, it only affects performance.
    """
    plan = plan_search(values, distance, widths)
    buckets_df = values.mapInArrow(
        plan.entries_and_probes, "part bigint, key bigint, value bigint, probes boolean"
    )
    cells_df = (
        _assign_cells(buckets_df, tile_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells_df.mapInArrow(
        lambda batches: _verify(batches, distance), "node bigint, root bigint"
    )
