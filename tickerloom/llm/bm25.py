"""BM25 postings built with Spark, and threshold retrieval over them using block-max WAND.

Retrieval follows Ding and Suel (2011), with blocks aligned by entry ID across all posting lists
(Dimopoulos et al., 2013). This allows block upper bounds to be summed for a batch of queries at once,
so cursors traverse only the blocks that can reach the threshold.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.texts import concat_ranges, find_run_starts
from tickerloom.operators.joins import skew_safe_join

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

BLOCK_ENTRIES = 2
_BOUNDS_BATCH_SIZE = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


def build_bm25_postings(terms: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Aggregate ``term`` occurrences into one row per entry and distinct term, with its ``impact``.

    Impacts are BM25 weights normalised by the entry's score against itself. They sum to 1 per entry, so
    the same threshold works for short and long entries.
    """
    key_sql = ", ".join(key_columns)
    n_entries, n_terms = terms.selectExpr(
        f"count(DISTINCT {key_sql})", "count(*)"
    ).first()
    term_counts = aggregate_by(terms, [*key_columns, "term"], frequency="count(*)")
    term_idf = aggregate_by(
        term_counts,
        ["term"],
        idf=f"ln(1 + ({n_entries} - count(*) + 0.5D) / (count(*) + 0.5D))",
    )
    relative_length = (
        f"sum(frequency) OVER (PARTITION BY {key_sql}) / {n_terms / max(n_entries, 1)}D"
    )
    weight_expr = f"idf * frequency * {K1 + 1}D / (frequency + {K1}D * ({1 - B}D + {B}D * {relative_length}))"
    weighted = derive_columns(
        skew_safe_join(term_counts, term_idf, ["term"]), weight=weight_expr
    )
    return weighted.selectExpr(
        *key_columns,
        "term",
        f"weight / sum(weight) OVER (PARTITION BY {key_sql}) AS impact",
    )


class BlockMaxIndex:
    """Inverted index over integer term and entry IDs that retrieves all entries scoring at least ``threshold``."""

    def __init__(
        self,
        term_ids: np.ndarray,
        entry_ids: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        order = np.lexsort((entry_ids, term_ids))
        term_ids = term_ids[order].astype(np.int64)
        self._entries = entry_ids[order]
        self._impacts = impacts[order]
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._n_blocks = int(entry_ids.max()) // BLOCK_ENTRIES + 1

        # A run is the postings of one term within one block.
        keys = term_ids * self._n_blocks + self._entries // BLOCK_ENTRIES
        run_starts = find_run_starts(keys)
        self._run_keys = keys[run_starts]
        self._run_borders = np.append(run_starts, len(keys))
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)

        # Assume every query matches each entry's most frequent terms, up to this cumulative impact.
        # This excludes the longest posting lists from the block bounds, which remain valid upper bounds.
        self._granted = threshold / 3
        essential_impacts = np.where(
            self._commonest_share(term_ids) > self._granted, self._impacts, 0
        )
        block_maxima = np.maximum.reduceat(essential_impacts, run_starts)
        bound_terms, self._bound_blocks = np.divmod(
            self._run_keys[block_maxima > 0], self._n_blocks
        )
        self._bounds = block_maxima[block_maxima > 0]
        self._bound_borders = np.searchsorted(bound_terms, np.arange(term_ids[-1] + 2))

    def _commonest_share(self, term_ids: np.ndarray) -> np.ndarray:
        """Return each posting's cumulative impact within its entry, in descending order of document frequency."""
        order = np.lexsort((-np.bincount(term_ids)[term_ids], self._entries))
        cumulative_impacts = np.cumsum(self._impacts[order])
        entry_ids = self._entries[order]
        share = np.empty(len(term_ids))
        share[order] = (
            cumulative_impacts
            - np.append(0, cumulative_impacts)[np.searchsorted(entry_ids, entry_ids)]
        )
        return share

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) at or above the threshold. Input pairs must be distinct and sorted by query."""
        batch_starts = find_run_starts(
            query_ids // max(_BOUNDS_BATCH_SIZE // self._n_blocks, 1)
        )
        for batch_queries, batch_terms in zip(
            np.split(query_ids, batch_starts)[1:], np.split(term_ids, batch_starts)[1:]
        ):
            for query, block in self._live_blocks(batch_queries, batch_terms):
                start, end = np.searchsorted(batch_queries, [query, query + 1])
                for entry, score in self._wand(batch_terms[start:end], block):
                    yield query, entry, score

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (query, block) pairs whose score upper bound reaches the threshold."""
        starts = self._bound_borders[term_ids]
        lengths = self._bound_borders[term_ids + 1] - starts
        runs = concat_ranges(starts, lengths)
        pair_keys = (
            np.repeat((query_ids - query_ids[0]) * self._n_blocks, lengths)
            + self._bound_blocks[runs]
        )
        live_keys = np.flatnonzero(
            np.bincount(pair_keys, self._bounds[runs])
            >= self._threshold - self._granted
        )
        return zip(
            (query_ids[0] + live_keys // self._n_blocks).tolist(),
            (live_keys % self._n_blocks).tolist(),
        )

    def _wand(self, term_ids: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Run WAND over a block with one cursor per term, scoring the pivot entry only when no cursor is behind it."""
        keys = term_ids * self._n_blocks + block
        runs = np.minimum(
            np.searchsorted(self._run_keys, keys), len(self._run_keys) - 1
        )
        runs = runs[self._run_keys[runs] == keys]
        cursors = self._run_borders[runs]
        while len(runs):
            order = np.argsort(self._entries[cursors])
            runs, cursors = runs[order], cursors[order]
            current_entries = self._entries[cursors]
            pivot_index = np.searchsorted(
                np.cumsum(self._run_maxima[runs]), self._threshold
            )
            if pivot_index == len(runs):
                return
            pivot = current_entries[pivot_index]
            advance_mask = current_entries < pivot
            if not advance_mask.any():
                advance_mask = current_entries == pivot
                if (
                    score := self._impacts[cursors[advance_mask]].sum()
                ) >= self._threshold:
                    yield int(pivot), float(score)
            cursors = cursors + advance_mask
            is_active = cursors < self._run_borders[runs + 1]
            runs = runs[is_active]
            cursors = cursors[is_active]
