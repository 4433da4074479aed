"""Mix sources to target weights using hash-based sampling.

Each document gets a deterministic sampling hash (``draw``) from its id. A source is repeated in full as many times
as its target allows, and the remainder is sampled by a threshold on that hash. The threshold comes from a histogram
of word counts by source and hash bucket; only the bucket containing the target is refined further.
Documents are therefore filtered but never sorted, and a large source costs no more than its histogram rows.

The hashes are independent of the budget, so the mix for a smaller budget is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.texts import words
from tickerloom.operators.joins import skew_safe_join
from tickerloom.operators.ordering import with_row_number
from tickerloom.session import broadcast_if_small, materialize

_DRAW_BITS = 60
_BUCKET_BITS = 12

# Wrap the source in a struct to make it a null-safe join key.
_ORIGIN_EXPR = "struct(source) AS origin"
_COPIES_EXPR = "passes + if(draw < threshold, 1, 0)"


def _sampling_hash_expr(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed}, doc_id, if(doc_id IS NULL, text, NULL)), {64 - _DRAW_BITS}) AS draw"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan: the documents, their word counts, and the full passes and hash threshold per source and budget."""

    docs: DataFrame
    sized: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def _with_threshold(self, df: DataFrame, budget: float) -> DataFrame:
        budget_thresholds = self.thresholds.filter(
            f"budget_number = {self.budgets.index(budget)}"
        )
        return skew_safe_join(df, broadcast_if_small(budget_thresholds), ["origin"])

    def allotments(self, budget: float) -> DataFrame:
        """Return each document's ``size``, ``copies`` and words ``taken``, with its source's size and ``target``."""
        return derive_columns(
            self._with_threshold(self.sized, budget), copies=_COPIES_EXPR
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "origin.source",
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mixed corpus, with each document's row unchanged and emitted once per sampled copy."""
        docs_with_threshold = self._with_threshold(
            self.docs.selectExpr(
                "struct(*) AS doc", _ORIGIN_EXPR, _sampling_hash_expr(self.seed)
            ),
            budget,
        )
        return docs_with_threshold.selectExpr(
            "doc", f"explode(array_repeat(0, {_COPIES_EXPR}))"
        ).select("doc.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code-point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered_sources = with_row_number(sources, "place", [asc_nulls_last("source")])
    weight_literals = ", ".join(f"{float(weight)}D" for weight in weight_cycle)
    return numbered_sources.selectExpr(
        "source",
        f"array({weight_literals})[(place - 1) % {len(weight_cycle)}] AS weight",
    )


def _with_targets(
    sources: DataFrame, budget_words: float, max_repeats: int
) -> DataFrame:
    """Allocate ``budget_words`` by weight, redistributing any excess over a source's cap until no cap is exceeded."""
    cap_expr = f"{max_repeats}D * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D >= {cap_expr}"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped}, {cap_expr}, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        if (
            not uncapped_weight
            or (budget_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            return derive_columns(
                sources, target=f"least(weight * {words_per_weight!r}D, {cap_expr})"
            )
        words_per_weight = (budget_words - capped_words) / uncapped_weight


def _build_histogram(doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Sum words per source and hash bucket; ``before`` is the total of preceding buckets with the same ``parent``."""
    bucketed = derive_columns(
        doc_sizes,
        bucket=f"shiftright(draw, {shift})",
        parent=f"shiftright(draw, {shift + _BUCKET_BITS})",
    )
    histogram = aggregate_by(
        bucketed,
        ["origin", "parent", "bucket"],
        words="sum(size)",
        low="min(draw)",
        high="max(draw)",
    )
    return derive_columns(
        histogram,
        before="sum(words) OVER (PARTITION BY origin, parent ORDER BY bucket) - words",
    )


def _find_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each quota, find the hash ``threshold`` below which its source's word count is closest to ``wanted``."""
    quotas = derive_columns(quotas, parent="0L")
    resolved_dfs = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = _build_histogram(doc_sizes, shift).join(
            quotas, ["origin", "parent"]
        )
        boundary = materialize(
            derive_columns(candidates, wanted="wanted - before").filter(
                "wanted >= 0 AND wanted < words"
            )
        )
        threshold_expr = "low + if(2 * wanted > words, 1, 0) AS threshold"
        resolved_dfs.append(
            boundary.filter("low = high").selectExpr(
                "origin", "budget_number", threshold_expr
            )
        )

        quotas = boundary.filter("low < high").selectExpr(
            "origin", "budget_number", "wanted", "bucket AS parent"
        )
        if quotas.isEmpty():
            break
        unresolved_buckets = broadcast_if_small(quotas.select("origin", "parent"))
        bucketed = derive_columns(doc_sizes, parent=f"shiftright(draw, {shift})")
        doc_sizes = materialize(
            bucketed.join(unresolved_buckets, ["origin", "parent"], "left_semi")
        )
    return reduce(DataFrame.unionByName, resolved_dfs)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` by ``source`` for each budget, expressed as a multiple of the total word count.

    ``weights`` maps each ``source`` to a ``weight``; sources without a positive weight are excluded. No
    document is sampled more than ``max_repeats`` times, even if that leaves the budget unmet. Each
    source ends up within half a document of its target.

    A null source is treated like any other, and null text has size 0. Rows with the same id are included or
    excluded together, as are rows with a null id and the same text. Empty input gives an empty mix.
    Texts of any length are counted and sampled in full, and other columns do not affect the plan.
    """
    size_expr = f"CAST(size({words('text')}) AS bigint) AS size"
    doc_sizes = materialize(
        docs.selectExpr("doc_id", _ORIGIN_EXPR, size_expr, _sampling_hash_expr(seed))
    )
    weights = aggregate_by(
        weights.filter("weight > 0").selectExpr(_ORIGIN_EXPR, "weight"),
        ["origin"],
        weight="sum(weight)",
    )
    sources = aggregate_by(doc_sizes, ["origin"], source_size="sum(size)").join(
        weights, "origin", "left"
    )
    sources = materialize(derive_columns(sources, weight="coalesce(weight, 0D)"))
    total_words = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]

    targets_by_budget = [
        derive_columns(
            _with_targets(sources, budget * total_words, max_repeats),
            budget_number=str(i),
        )
        for i, budget in enumerate(budgets)
    ]
    targets = derive_columns(
        reduce(DataFrame.unionByName, targets_by_budget),
        passes="CAST(target / greatest(source_size, 1) AS int)",
    )
    quotas = targets.selectExpr(
        "origin", "budget_number", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    thresholds = targets.join(
        _find_thresholds(doc_sizes, quotas), ["origin", "budget_number"], "left"
    )
    return MixPlan(
        docs,
        doc_sizes,
        derive_columns(thresholds, threshold="coalesce(threshold, 0)"),
        tuple(budgets),
        seed,
    )
