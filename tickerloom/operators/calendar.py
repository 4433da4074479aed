"""Trading calendar, date range filters and as-of joins."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.dates import date_literal, get_week_start
from tickerloom.functions.technical import SeriesWindow

# Inclusive start and end of each span, as day offsets from the Monday of the as-of week.
_WEEK_SPAN_OFFSETS = {"this_week": (0, 6), "weekdays": (0, 4), "last_week": (-7, -1)}


def get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the distinct bar dates with a zero-based ``day_no``. The result is small enough to broadcast."""
    return bars.selectExpr("sort_array(collect_set(date)) AS days").selectExpr(
        "posexplode(days) AS (day_no, date)"
    )


def get_span_bounds(span: str, as_of: date) -> tuple[date, date]:
    """Return the inclusive start and end dates of a span relative to ``as_of``.

    ``span`` is one of 'today', 'so_far', 'this_week', 'weekdays' or 'last_week'.
    """
    if span in ("today", "so_far"):
        return as_of if span == "today" else date.min, as_of
    start_date, end_date = (
        get_week_start(as_of) + timedelta(days=offset)
        for offset in _WEEK_SPAN_OFFSETS[span]
    )
    return start_date, end_date


def filter_by_date_span(df: DataFrame, span: str, as_of: date) -> DataFrame:
    """Keep the rows whose ``date`` falls within a span relative to ``as_of``."""
    start_date, end_date = get_span_bounds(span, as_of)
    return df.filter(
        f"date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    )


def as_of_join(df: DataFrame, facts: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add ``value_cols`` from the symbol's latest fact dated on or before each row.

    Both inputs must have at most one row per ``symbol`` and ``date``. They are unioned and
    forward-filled in one window pass, which avoids the fan-out of a range join.
    """
    fact_structs = facts.selectExpr(
        "symbol", "date", f"struct({', '.join(value_cols)}) AS _fact"
    )
    combined = df.unionByName(fact_structs, allowMissingColumns=True)
    filled = derive_columns(
        combined,
        _known=SeriesWindow("symbol", "date, _fact IS NULL").so_far(
            "last(_fact, true)"
        ),
    )
    return filled.filter("_fact IS NULL").selectExpr(*df.columns, "_known.*")
