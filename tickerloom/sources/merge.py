"""Rules for merging incoming rows into stored rows.

A rule takes the stored rows, the incoming rows (at most one per key) and the key columns, and
returns the merged table contents. Rules never delete a key and are idempotent, which makes
every job safe to rerun.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.operators.ordering import first_per_key
from tickerloom.session import StagedFrame
from tickerloom.sources.files import Location

MergeRule = Callable[[DataFrame, DataFrame, list[str]], DataFrame]

# Per-column conflict resolution policies for matched rows.
OVERWRITE = "CASE WHEN is_incoming THEN {incoming} ELSE {stored} END"
PREFER_INCOMING = "coalesce({incoming}, {stored})"
PREFER_STORED = "coalesce({stored}, {incoming})"

# Maximum stored file count and total size for merging a small batch without a shuffle.
_FEW_FILES, _FEW_BYTES = 8, 1 << 20


def merge_by_column(insert: bool = True, **policies: str) -> MergeRule:
    """Build a rule that resolves each incoming column by its policy, defaulting to ``OVERWRITE``.

    Columns missing from the incoming rows keep their stored values and are null for new keys. With
    ``insert=False`` new keys are ignored.
    """

    def merge(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
        value_columns = [name for name in incoming.columns if name not in key]
        incoming = incoming.selectExpr(
            *key,
            "true AS is_incoming",
            *[f"{name} AS incoming_{name}" for name in value_columns],
        )
        merge_exprs = {
            name: policies.get(name, OVERWRITE).format(
                incoming=f"incoming_{name}", stored=name
            )
            for name in value_columns
        }
        return stored.join(incoming, key, "full" if insert else "left").selectExpr(
            *[f"{merge_exprs.get(name, name)} AS {name}" for name in stored.columns]
        )

    return merge


def overwrite(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Upsert rows: insert new keys and update matched rows with the incoming columns, including nulls."""
    if set(incoming.columns) != set(stored.columns):
        return merge_by_column()(stored, incoming, key)
    return stored.join(incoming, key, "left_anti").unionByName(incoming)


def insert_missing(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Insert new keys and leave stored rows unchanged."""
    return stored.unionByName(
        incoming.join(stored, key, "left_anti"), allowMissingColumns=True
    )


def keep_first(order: str) -> MergeRule:
    """Build a rule that keeps the first row per key by ``order``, regardless of arrival time.

    The incoming rows may contain duplicate keys.
    """
    return lambda stored, incoming, key: first_per_key(
        stored.unionByName(incoming), key, order
    )


def keep_distinct(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Union and deduplicate by key, assuming rows with equal keys are identical. ``incoming`` may have duplicates."""
    return stored.unionByName(incoming).dropDuplicates(key)


def _is_small_input(stored: DataFrame) -> bool:
    files = stored.inputFiles()
    sizes = (Location(stored.sparkSession, unquote(file)).size() for file in files)
    return len(files) <= _FEW_FILES and sum(sizes) <= _FEW_BYTES


def _anti_join(df: DataFrame, other_df: DataFrame, in_one_task: bool) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other_df``, joining on all columns of ``other_df``."""
    if not in_one_task:
        return df.join(other_df, other_df.columns, "left_anti")
    # Use a left join and filter: an anti join would be pushed below the coalesce and still cause a shuffle.
    flagged = derive_columns(other_df, _is_matched="true").coalesce(1).hint("merge")
    return (
        df.coalesce(1)
        .join(flagged, other_df.columns, "left")
        .filter("_is_matched IS NULL")
        .drop("_is_matched")
    )


def exclude_matching_rows(
    df: DataFrame, other_df: DataFrame, in_one_task: bool = False
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other_df``, comparing all columns of ``df``."""
    row_struct = f"struct({', '.join(df.columns)}) AS whole"
    return _anti_join(
        df.selectExpr(row_struct), other_df.selectExpr(row_struct), in_one_task
    ).selectExpr("whole.*")


def exclude_matching_ranges(
    df: DataFrame, other_df: DataFrame, range_key: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``range_key`` value does not appear in ``other_df``."""
    range_struct = f"struct({range_key})"
    excluded_ranges = other_df.selectExpr(f"{range_struct} AS _stretch").distinct()
    return (
        derive_columns(df, _stretch=range_struct)
        .join(excluded_ranges, "_stretch", "left_anti")
        .drop("_stretch")
    )


class Merge:
    """Applies a merge rule to a staged batch and the corresponding stored rows.

    A small batch is merged into a few small files ``in_one_task``, avoiding Spark jobs for a shuffle or broadcast.
    Ledger, breadth and rotation tables stay that small regardless of market size. The result is the same either way.
    """

    def __init__(
        self, stored: DataFrame, offered: StagedFrame, key: list[str], rule: MergeRule
    ):
        self.in_one_task = offered.is_few and _is_small_input(stored)
        self._stored = stored
        self._incoming = offered.rows
        self._offered = offered
        self._key = key
        self._rule = rule
        if self.in_one_task:
            # The limit drops no rows. It gives the planner a size estimate, which a checkpoint does not provide.
            self._stored = stored.coalesce(1)
            self._incoming = offered.rows.limit(offered.count)

    def changes(self) -> DataFrame:
        """Return the rows that the rule would insert or update, with their new values."""
        merged = self._incoming
        if self._rule is not overwrite:
            matched = self._stored.join(
                self._offered.lookup(*self._key), self._key, "left_semi"
            )
            merged = self._rule(matched, self._incoming, self._key)
        return exclude_matching_rows(merged, self._stored, self.in_one_task)

    def result(self) -> DataFrame:
        """Return all rows after the merge."""
        if self._rule is not overwrite or len(self._incoming.columns) < len(
            self._stored.columns
        ):
            return self._rule(self._stored, self._incoming, self._key)
        keys = (
            self._incoming.select(*self._key)
            if self.in_one_task
            else self._offered.lookup(*self._key)
        )
        return _anti_join(self._stored, keys, self.in_one_task).unionByName(
            self._incoming
        )
