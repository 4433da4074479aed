"""Ranks, medians and running totals over groups that may be too large for one task.

A standard window function sends each group to a single task. Here rows are range-partitioned by both
the group and sort columns, so a large group spans consecutive partitions, called *slices*. Each slice
is processed independently, then adjusted using summaries of the preceding slices (one row per group
and slice). The sort order must break all ties.

Range boundaries are sampled, so the partitioned rows are checkpointed before they are reused.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, row_number, spark_partition_id
from pyspark.sql.types import DateType

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.technical import SeriesWindow
from tickerloom.session import StagedFrame, broadcast_if_small, materialize

# SQL templates that merge a slice's local running aggregate with the aggregate of the preceding slices.
_RUNNING_MERGE_TEMPLATES = {
    "sum": "coalesce({carried} + {local}, {carried}, {local})",
    "max": "greatest({carried}, {local})",
}


def top_k_per_key(
    df: DataFrame, key_cols: Sequence[str], order: str, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    ranked = derive_columns(
        df, **{rank_col: SeriesWindow(", ".join(key_cols), order).over("row_number()")}
    )
    return derive_columns(
        ranked.filter(f"{rank_col} <= {k}"), **{rank_col: f"CAST({rank_col} AS bigint)"}
    )


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key by ``order``, keeping all columns."""
    return top_k_per_key(df, key_cols, order, 1, "_place").drop("_place")


def with_range_slice(
    df: DataFrame, order: Sequence[str | Column], n_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``, which is non-decreasing in that order.

    Spark chooses the number of partitions unless ``n_slices`` is given.
    """
    partitioned = (
        df.repartitionByRange(n_slices, *order)
        if n_slices
        else df.repartitionByRange(*order)
    )
    return derive_columns(partitioned, _slice="spark_partition_id()")


def preceding_slices_expr(agg_expr: str, within: Sequence[str]) -> str:
    """Return a SQL window expression that aggregates the summary rows of a group's preceding slices."""
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    return f"{agg_expr} OVER ({partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def with_slice_summary(
    df: DataFrame, summaries: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Left-join each row to the summary for its group and slice, using null-safe equality."""
    join_keys = [*within, "_slice"]
    key_aliases = {name: f"_summary_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(
        summaries.withColumnsRenamed(key_aliases), F.expr(join_condition), "left"
    ).drop(*key_aliases.values())


def with_row_number(
    df: DataFrame | StagedFrame,
    output_col: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``output_col``, and add the group's row count as ``group_size`` if given.

    The input is read twice, once to sample the range boundaries, so stage it first if it is expensive to
    compute. Small staged inputs use a standard window function instead.
    """
    if isinstance(df, StagedFrame) and df.is_small:
        window = Window.partitionBy(*within or [spark_partition_id()])
        coalesced = df.rows.coalesce(1)
        numbered = coalesced.withColumn(
            output_col, row_number().over(window.orderBy(*order)).cast("bigint")
        )
        return (
            numbered.withColumn(group_size, count("*").over(window))
            if group_size
            else numbered
        )
    df = df.rows if isinstance(df, StagedFrame) else df
    sort_cols = [*within, *order]
    sorted_df = with_range_slice(df, sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df = materialize(
        derive_columns(sorted_df, _id="monotonically_increasing_id()")
    )

    summaries = aggregate_by(
        sorted_df, [*within, "_slice"], _rows="count(*)", _first_id="min(_id)"
    )
    summary_exprs = {
        "_shift": f"coalesce({preceding_slices_expr('sum(_rows)', within)}, 0) + 1 - _first_id"
    }
    if group_size:
        summary_exprs[group_size] = (
            f"sum(_rows) OVER ({'PARTITION BY ' + ', '.join(within) if within else ''})"
        )
    summaries = derive_columns(summaries, **summary_exprs).drop("_rows", "_first_id")

    # There is one summary row per group plus one per slice boundary, and date keys have low cardinality.
    is_low_cardinality = [df.schema[column].dataType for column in within] in (
        [],
        [DateType()],
    )
    summaries = (
        broadcast(summaries) if is_low_cardinality else broadcast_if_small(summaries)
    )
    numbered = derive_columns(
        with_slice_summary(sorted_df, summaries, within), **{output_col: "_id + _shift"}
    )
    return numbered.drop("_slice", "_id", "_shift")


def exact_median(
    df: DataFrame, within: Sequence[str], value_col: str, identity: Sequence[str]
) -> DataFrame:
    """Compute the interpolated ``median`` of each group that has a non-null value.

    Spark's built-in median collects a group's values in one task's memory; this uses a distributed sort.
    The ``identity`` columns act as a tiebreaker, so that equal values can also be split across partitions.
    """
    non_null_values = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *within, f"{value_col} AS _value", f"xxhash64({', '.join(identity)}) AS _tie"
    )
    numbered = with_row_number(
        non_null_values, "_place", ["_value", "_tie"], within, group_size="_size"
    )
    middle_rows = numbered.filter("_place IN ((_size + 1) DIV 2, (_size + 2) DIV 2)")
    return aggregate_by(middle_rows, within, median="avg(_value)")


def with_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    n_slices: int | None = None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates per group, each given as ``name=("sum" or "max", sql_expression)``."""
    agg_exprs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in aggregates.items()
    }
    window = SeriesWindow(", ".join([*within, "_slice"]), ", ".join(order))
    partitioned = materialize(with_range_slice(df, [*within, *order], n_slices))

    # Only one group can span each slice boundary, so the broadcast has fewer rows than there are slices.
    prior_aggregates = aggregate_by(
        partitioned, [*within, "_slice"], **agg_exprs
    ).selectExpr(
        *within,
        "_slice",
        f"{preceding_slices_expr('count(*)', within)} AS _earlier",
        *[
            f"{preceding_slices_expr(f'{agg_func}({name})', within)} AS _carried_{name}"
            for name, (agg_func, _) in aggregates.items()
        ],
    )
    prior_aggregates = broadcast(
        prior_aggregates.filter("_earlier > 0").drop("_earlier")
    )

    repartitioned = (
        partitioned.repartition(n_slices, *within, "_slice")
        if n_slices
        else partitioned
    )
    local_aggregates = derive_columns(
        repartitioned, **{name: window.so_far(expr) for name, expr in agg_exprs.items()}
    )
    merge_exprs = {
        name: _RUNNING_MERGE_TEMPLATES[agg_func].format(
            carried=f"_carried_{name}", local=name
        )
        for name, (agg_func, _) in aggregates.items()
    }
    merged = derive_columns(
        with_slice_summary(local_aggregates, prior_aggregates, within), **merge_exprs
    )
    return merged.drop("_slice", *[f"_carried_{name}" for name in aggregates])
