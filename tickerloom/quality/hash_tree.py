"""Diff two copies of a table with a hash tree, without shuffling their rows.

Keys are bucketed by hash prefix, and the prefix gets longer at each level. A bucket's digest is the sum of its
row hashes, so each task pre-aggregates its own rows and only partial sums are shuffled. The comparison
descends into buckets with mismatched digests and prunes the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.session import BROADCAST_ROW_LIMIT, stage


def row_hash_expr(columns: Sequence[str]) -> str:
    """Return SQL for a null-aware 64-bit row hash, cast to decimal so it can be summed without overflow."""
    return f"CAST(xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)}) AS decimal(28))"


def find_differing_rows(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    bits_per_level: int = 12,
    leaf_rows: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return each copy's rows in mismatched buckets, which cover a superset of the keys whose rows differ.

    The search stops once mismatched buckets average at most ``leaf_rows`` rows. It also stops when there are
    too many bucket IDs to broadcast, in which case the previous level's result is returned.
    """
    digest_expr, candidates = row_hash_expr(left.columns), (left, right)
    for prefix_bits in range(bits_per_level, 64, bits_per_level):
        bucket_expr = (
            f"shiftrightunsigned(xxhash64({', '.join(key_cols)}), {64 - prefix_bits})"
        )
        left_hashes, right_hashes = (
            df.selectExpr(
                f"{bucket_expr} AS _bucket",
                f"{sign} AS sign",
                f"{digest_expr} AS digest",
            )
            for df, sign in zip(candidates, (1, -1))
        )
        agg_exprs = {
            "n_rows": "count(*)",
            "surplus": "sum(sign)",
            "drift": "sum(sign * digest)",
        }
        bucket_diffs = aggregate_by(
            left_hashes.union(right_hashes), ["_bucket"], **agg_exprs
        )
        mismatched = stage(
            bucket_diffs.filter("surplus != 0 OR drift != 0"), n_rows="sum(n_rows)"
        )
        if not mismatched.count:
            return left.limit(0), right.limit(0)
        if mismatched.count > BROADCAST_ROW_LIMIT:
            break
        bucket_ids = mismatched.lookup("_bucket")
        candidates = tuple(
            derive_columns(df, _bucket=bucket_expr)
            .join(bucket_ids, "_bucket", "semi")
            .drop("_bucket")
            for df in (left, right)
        )
        if mismatched.figures["n_rows"] <= leaf_rows * mismatched.count:
            break
    return candidates
