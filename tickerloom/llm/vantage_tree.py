"""A vantage-point tree (Yianilos, 1993) over one shard of vectors, with batched nearest-neighbour search.

The tree is stored as a permutation of the vectors. A node is an index range: its first vector is the vantage
point, the first half of the rest lies within the node's radius of it, and the second half at or beyond the radius.
"""

from collections.abc import Iterator

import numpy as np

# Relative tolerance added to bounds so that rounding errors never prune a true neighbour.
_DISTANCE_TOLERANCE = 1e-9

_VANTAGE_TRIALS, _TRIAL_VECTORS = 8, 64
_MAX_BATCH_VALUES = 1 << 21


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _split_index(start: int, stop: int) -> int:
    return (start + stop + 1) // 2


def build_vp_tree(vectors: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts the vectors in tree order, and the radius at each vantage point's position.

    Each vantage point is the random candidate with the highest distance variance over a sample of the node's vectors.
    """
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    stack = [(0, len(vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_size:
            members = order[start:stop]
            candidates, sample = (
                rng.choice(members, size) for size in (_VANTAGE_TRIALS, _TRIAL_VECTORS)
            )
            vantage = candidates[
                euclidean_distances(vectors[candidates, None], vectors[sample])
                .var(axis=1)
                .argmax()
            ]
            rest = members[members != vantage]
            mid = _split_index(start, stop)
            distances = euclidean_distances(vectors[rest], vectors[vantage])
            distance_order = np.argsort(distances, kind="stable")
            order[start], order[start + 1 : stop] = vantage, rest[distance_order]
            radii[start] = distances[distance_order[mid - start - 1]]
            stack += [(start + 1, mid), (mid, stop)]
    return order, radii


class TreeSearch:
    """k-nearest-neighbour search over vectors in tree order. ``scores`` and ``found`` hold one row per query.

    The vector at position ``p`` maps to the ascending ids ``ids[id_offsets[p] : id_offsets[p + 1]]``. A query
    never matches its own id. If fewer than ``k`` neighbours are found, the remaining scores are NaN.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
        leaf_size: int,
    ):
        self._vectors = vectors
        self._radii = radii
        self._leaf_size = leaf_size
        self._ids, self._id_borders = ids, id_offsets
        self.n_compared = 0

    def run(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        k: int,
        prune_factor: float,
        to_beat: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> "TreeSearch":
        """Scan each query's home leaf for an initial bound, then visit all other nodes that cannot be pruned.

        By the triangle inequality, a query's distance to a node's radius is a lower bound for every vector on the
        far side. That subtree is pruned if ``prune_factor`` times the lower bound exceeds the k-th best distance.

        ``to_beat`` holds the score and id of each query's k-th best neighbour from other trees, with a NaN score
        if there is none. The search starts from that bound and returns only neighbours that rank ahead of it.
        """
        self._queries, self._query_ids = queries, query_ids
        to_beat = to_beat or (
            np.full(len(queries), np.nan),
            np.zeros(len(queries), np.int64),
        )
        initial_scores, initial_ids = (column[:, None] for column in to_beat)
        self.scores, self.found = initial_scores.repeat(k, axis=1), initial_ids.repeat(
            k, axis=1
        )
        all_query_idx = np.arange(len(queries))
        home_leaf = np.zeros(len(queries), int)
        for start, stop, query_idx in self._own_leaves(
            0, len(self._vectors), all_query_idx
        ):
            home_leaf[query_idx] = start
            self._scan(start, stop, query_idx)

        stack = [(0, len(self._vectors), all_query_idx, np.zeros(len(queries)))]
        while stack:
            start, stop, query_idx, lower_bounds = stack.pop()
            is_active = ~(prune_factor * lower_bounds > self.scores[query_idx, -1])
            query_idx = query_idx[is_active]
            lower_bounds = lower_bounds[is_active]
            if stop - start <= self._leaf_size:
                self._scan(start, stop, query_idx[home_leaf[query_idx] != start])
            elif len(query_idx):
                distances = euclidean_distances(
                    queries[query_idx], self._vectors[start]
                )
                radius = self._radii[start]
                self.n_compared += len(query_idx)
                self._offer(query_idx, np.full(len(query_idx), start), distances)
                mid = _split_index(start, stop)
                tolerance = _DISTANCE_TOLERANCE * (distances + radius)
                stack.append(
                    (
                        mid,
                        stop,
                        query_idx,
                        np.maximum(lower_bounds, radius - distances - tolerance),
                    )
                )
                stack.append(
                    (
                        start + 1,
                        mid,
                        query_idx,
                        np.maximum(lower_bounds, distances - radius - tolerance),
                    )
                )
        self.scores[(self.scores == initial_scores) & (self.found == initial_ids)] = (
            np.nan
        )
        return self

    def _own_leaves(
        self, start: int, stop: int, query_idx: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        if stop - start <= self._leaf_size:
            yield start, stop, query_idx
        elif len(query_idx):
            is_inside = (
                euclidean_distances(self._queries[query_idx], self._vectors[start])
                < self._radii[start]
            )
            yield from self._own_leaves(
                start + 1, _split_index(start, stop), query_idx[is_inside]
            )
            yield from self._own_leaves(
                _split_index(start, stop), stop, query_idx[~is_inside]
            )

    def _scan(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        """Estimate a leaf's distances with one matrix product, then compute exact distances for top-k candidates."""
        if start == stop or not len(query_idx):
            return
        queries = self._queries[query_idx]
        leaf = self._vectors[start:stop]
        k = self.scores.shape[1]
        self.n_compared += len(queries) * len(leaf)
        # Centre on one of the leaf's vectors to avoid catastrophic cancellation between near-duplicates.
        centred_queries = queries - leaf[0]
        centred_leaf = leaf - leaf[0]
        sq_norm_sums = np.square(centred_queries).sum(axis=1)[:, None] + np.square(
            centred_leaf
        ).sum(axis=1)
        sq_distances = sq_norm_sums - 2 * centred_queries @ centred_leaf.T
        tolerance = _DISTANCE_TOLERANCE * sq_norm_sums
        thresholds = np.square(self.scores[query_idx, -1])
        if len(leaf) > k:
            is_self = (
                self._query_ids[query_idx, None]
                == self._ids[self._id_borders[start:stop]]
            )
            thresholds = np.fmin(
                thresholds,
                np.partition(
                    np.where(is_self, np.inf, sq_distances + tolerance), k - 1
                )[:, k - 1],
            )
        rows, cols = np.nonzero(~(sq_distances - tolerance > thresholds[:, None]))
        batch_size = max(_MAX_BATCH_VALUES // max(leaf.shape[1], k), 1)
        for offset in range(0, len(rows), batch_size):
            batch_rows = rows[offset : offset + batch_size]
            batch_cols = cols[offset : offset + batch_size]
            self._offer(
                query_idx[batch_rows],
                start + batch_cols,
                euclidean_distances(queries[batch_rows], leaf[batch_cols]),
            )

    def _offer(
        self, query_idx: np.ndarray, positions: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into each query's top k. Only the first ``k + 1`` ids of a vector can qualify."""
        k = self.scores.shape[1]
        is_candidate = ~(scores > self.scores[query_idx, -1])
        query_idx = query_idx[is_candidate]
        positions = positions[is_candidate]
        scores = scores[is_candidate]
        id_positions = self._id_borders[positions, None] + np.arange(k + 1)
        candidate_idx, duplicate_idx = np.nonzero(
            id_positions < self._id_borders[positions + 1, None]
        )
        ids = self._ids[id_positions[candidate_idx, duplicate_idx]]
        is_not_self = ids != self._query_ids[query_idx[candidate_idx]]
        candidate_idx = candidate_idx[is_not_self]
        ids = ids[is_not_self]

        affected_idx = np.unique(query_idx[candidate_idx])
        merged_query_idx = np.concatenate(
            [affected_idx.repeat(k), query_idx[candidate_idx]]
        )
        scores = np.concatenate(
            [self.scores[affected_idx].ravel(), scores[candidate_idx]]
        )
        ids = np.concatenate([self.found[affected_idx].ravel(), ids])
        order = np.lexsort((ids, scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], affected_idx)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_idx], self.found[affected_idx] = scores[top_k], ids[top_k]
