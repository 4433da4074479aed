"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with at most one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a lookup just aggregated or joined on the same key. Adding a redundant
    join key forces a separate shuffle. A small lookup is still broadcast.
    """
    key_hash = f"hash({', '.join(join_keys)})"
    joined = derive_columns(df, _key_hash=key_hash).join(
        derive_columns(lookup, _key_hash=key_hash), [*join_keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")
