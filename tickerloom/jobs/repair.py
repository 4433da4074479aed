"""Reconcile the five derived tables against the current bars and repair their history.

The daily jobs write only the latest day or week, so a late-arriving or corrected bar leaves earlier rows stale.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.jobs.common import upsert_stamped
from tickerloom.jobs.scores import score_history, with_stored_beta
from tickerloom.operators.breadth import market_breadth, sector_rotation
from tickerloom.operators.indicators import INDICATOR_COLUMNS, with_week_end_flag
from tickerloom.operators.reward import to_reward_rows, with_reward
from tickerloom.operators.risk import to_risk_rows
from tickerloom.quality.tables import Tables, broken_keys, refers_to_symbols
from tickerloom.session import materialize, run_concurrently, compute_task_count
from tickerloom.sources.key_filter import KeyFilter
from tickerloom.sources.tables import (
    BREADTH,
    DAILY_BARS,
    INDICATORS,
    REWARD_SCORES,
    RISK_SCORES,
    ROTATION,
    SYMBOLS,
    Table,
)
from tickerloom.sources.warehouse import Warehouse

TOLERANCE = 1e-6

# Input and intermediate columns that can be dropped once the indicators are computed.
_UNUSED_MEASURES = (
    "open",
    "high",
    "low",
    "prev_volume",
    "true_range",
    "gain",
    "loss",
    "mean_gain",
    "mean_loss",
)

FINDINGS = Table(
    "derived_table_findings",
    "table_name string, item string, period date, finding string, old_value double",
    key=("table_name", "item", "period", "finding"),
)


@dataclass(frozen=True)
class _FindingColumns:
    """SQL expressions that identify a table's row in a finding and select the value to report."""

    item: str
    period: str
    value: str


_FINDING_COLUMNS = {
    INDICATORS: _FindingColumns("symbol", "date", "rsi_14"),
    RISK_SCORES: _FindingColumns("symbol", "week_start", "score"),
    REWARD_SCORES: _FindingColumns("symbol", "week_start", "reward_score"),
    BREADTH: _FindingColumns("string(NULL)", "date", "pct_above_ma20"),
    ROTATION: _FindingColumns("sector", "week_start", "momentum_1w"),
}


def compute_derived_history(
    warehouse: Warehouse, use_stored_beta: bool = False
) -> Tables:
    """Compute the expected full history of the five derived tables, sorting the bars only once.

    Risk scores assume a beta of 1 unless ``use_stored_beta`` is set.
    """
    bars = warehouse.read(DAILY_BARS)
    indicators = materialize(
        with_week_end_flag(bars.repartition(compute_task_count(bars), "symbol")).drop(
            *_UNUSED_MEASURES
        )
    )
    closes = indicators.filter("ends_week")
    scores = score_history(
        warehouse, with_stored_beta(warehouse, closes) if use_stored_beta else closes
    )
    history = {
        INDICATORS: indicators.select(*INDICATORS.key, *INDICATOR_COLUMNS),
        RISK_SCORES: to_risk_rows(scores),
        REWARD_SCORES: to_reward_rows(with_reward(closes)),
        BREADTH: market_breadth(indicators),
        ROTATION: sector_rotation(indicators, warehouse.read(SYMBOLS)),
    }
    return {
        table: df.drop(*set(df.columns) - set(table.columns))
        for table, df in history.items()
    }


def upsert_derived_tables(
    warehouse: Warehouse, tables: Tables, now: datetime | None = None
) -> None:
    """Upsert rows into the derived tables. Rows and columns absent from the input are left unchanged."""
    writes = [
        (
            partial(upsert_stamped, warehouse, table, df, now)
            if "created_at" in table.columns
            else partial(warehouse.upsert, table, df)
        )
        for table, df in tables.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def _find_suspect_ranges(
    warehouse: Warehouse, table: Table, stored: DataFrame, expected: DataFrame
) -> KeyFilter:
    """Return the key ranges of a daily table that may contain mismatches, unknown symbols, or null or duplicate keys."""
    broken_key_expr = (
        "count(*) > coalesce(bit_count(bit_or(shiftleft(1L, day(date)))), 0)"
    )
    stored_with_month = derive_columns(stored, month=table.filing.period)
    symbol_months = aggregate_by(
        stored_with_month, ["symbol", "month"], is_broken=broken_key_expr
    ).withColumnRenamed("month", "date")
    symbol_months = symbol_months.join(
        warehouse.read(SYMBOLS).selectExpr("symbol", "true AS is_listed"),
        "symbol",
        "left",
    )
    invalid_ranges = KeyFilter.of(
        symbol_months.filter("is_broken OR is_listed IS NULL"), table.stretch
    )
    return invalid_ranges.union(
        KeyFilter.of_differences(expected, stored, table.stretch)
    )


def _find_discrepancies(
    warehouse: Warehouse, table: Table, expected: DataFrame
) -> DataFrame:
    """Return one row per key and ``finding``, with the stored ``old_value`` and the ``expected`` row, if any."""
    stored = warehouse.read(table)
    key_columns = list(table.key)
    if table.stretch:
        suspect_ranges = _find_suspect_ranges(warehouse, table, stored, expected)
        stored, expected = suspect_ranges.near(stored), suspect_ranges.near(expected)
    value_columns = [name for name in expected.columns if name not in key_columns]
    mismatch_expr = " OR ".join(
        f"abs(stored.{name} - expected.{name}) > {TOLERANCE}D OR isnull(stored.{name}) != isnull(expected.{name})"
        for name in value_columns
        if table.types[name] == "double"
    )
    struct_expr = f"struct({', '.join(value_columns)})"
    comparison_df = stored.selectExpr(*key_columns, f"{struct_expr} AS stored")
    comparison_df = comparison_df.join(
        expected.selectExpr(*key_columns, f"{struct_expr} AS expected"),
        key_columns,
        "full",
    )
    outdated_expr = f"expected IS NOT NULL AND ({mismatch_expr})"
    finding_exprs = [
        f"CASE WHEN stored IS NULL THEN 'missing' WHEN {outdated_expr} THEN 'outdated' END"
    ]
    if refers_to_symbols(table):
        comparison_df = comparison_df.join(
            warehouse.read(SYMBOLS).selectExpr("symbol", "true AS is_listed"),
            "symbol",
            "left",
        )
        finding_exprs.append(
            "CASE WHEN stored IS NOT NULL AND is_listed IS NULL THEN 'unknown_symbol' END"
        )
    findings = comparison_df.selectExpr(
        *key_columns,
        "expected",
        f"stored.{_FINDING_COLUMNS[table].value} AS old_value",
        f"explode(array_compact(array({', '.join(finding_exprs)}))) AS finding",
    )
    key_violations = broken_keys(stored, table).selectExpr(
        *key_columns, "'broken_key' AS finding"
    )
    return materialize(
        findings.dropDuplicates([*key_columns, "finding"]).unionByName(
            key_violations, allowMissingColumns=True
        )
    )


def _to_findings(discrepancies: Tables, *extra_columns: str) -> DataFrame:
    def select_finding_columns(table: Table, df: DataFrame) -> DataFrame:
        item_expr = f"{_FINDING_COLUMNS[table].item} AS item"
        period_expr = f"{_FINDING_COLUMNS[table].period} AS period"
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            item_expr,
            period_expr,
            "finding",
            "old_value",
            *extra_columns,
        )

    return reduce(
        DataFrame.union,
        [select_finding_columns(table, df) for table, df in discrepancies.items()],
    )


def _audit_derived_tables(warehouse: Warehouse, use_stored_beta: bool) -> Tables:
    expected = compute_derived_history(warehouse, use_stored_beta)
    audits = [
        partial(_find_discrepancies, warehouse, table, df)
        for table, df in expected.items()
    ]
    discrepancies = dict(zip(expected, run_concurrently(warehouse.spark, *audits)))
    warehouse.replace(FINDINGS, _to_findings(discrepancies))
    return discrepancies


def audit_derived_tables(
    warehouse: Warehouse, use_stored_beta: bool = False
) -> DataFrame:
    """Write and return audit findings for the derived tables without modifying those tables.

    A row can have several findings: 'missing', 'outdated' (a double differs by more than ``TOLERANCE`` or is
    null on one side only), 'unknown_symbol', or 'broken_key' (a null or duplicate key).
    """
    _audit_derived_tables(warehouse, use_stored_beta)
    return warehouse.read(FINDINGS)


def repair_derived_tables(
    warehouse: Warehouse, now: datetime | None = None, use_stored_beta: bool = False
) -> DataFrame:
    """Audit, upsert missing and outdated rows, and return the findings with the ``new_value`` stored after the repair.

    Rows are never deleted, so those with unknown symbols remain.
    """
    discrepancies = _audit_derived_tables(warehouse, use_stored_beta)
    repairable = {
        table: df.filter("finding IN ('missing', 'outdated')")
        for table, df in discrepancies.items()
    }
    upsert_derived_tables(
        warehouse,
        {
            table: df.select(*table.key, "expected.*")
            for table, df in repairable.items()
        },
        now,
    )

    def with_new_value(table: Table, df: DataFrame) -> DataFrame:
        stored = warehouse.read_matching(table, df.dropna(subset=list(table.key)))
        return df.join(
            derive_columns(stored, new_value=_FINDING_COLUMNS[table].value),
            list(table.key),
            "left",
        )

    return _to_findings(
        {table: with_new_value(table, df) for table, df in discrepancies.items()},
        "new_value",
    )
