"""Helpers shared by several jobs."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.dates import timestamp_literal
from tickerloom.market import HISTORY_START_DATE
from tickerloom.operators.calendar import filter_by_date_span
from tickerloom.session import run_concurrently
from tickerloom.sources.merge import PREFER_STORED, merge_by_column
from tickerloom.sources.responses import quarantine_table, get_rejected_rows
from tickerloom.sources.tables import DAILY_BARS, Table
from tickerloom.sources.warehouse import Warehouse


def resolve_as_of(warehouse: Warehouse, as_of: date | None = None) -> date:
    """Return ``as_of``, falling back to the latest bar date and then to the history start date."""
    return as_of or warehouse.latest_date(DAILY_BARS) or HISTORY_START_DATE


def read_bars_as_of(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    bars = warehouse.read(DAILY_BARS)
    return filter_by_date_span(bars, "so_far", as_of) if as_of else bars


def run_timestamp_expr(now: datetime | None) -> str:
    """Return the SQL expression for a run's audit timestamps: ``now`` if given, else the current timestamp."""
    return timestamp_literal(now) if now else "current_timestamp()"


def upsert_stamped(
    warehouse: Warehouse, table: Table, rows: DataFrame, now: datetime | None
) -> None:
    """Upsert rows, setting ``created_at`` on new keys only."""
    warehouse.upsert(
        table,
        derive_columns(rows, created_at=run_timestamp_expr(now)),
        merge_by_column(created_at=PREFER_STORED),
    )


def write_with_quarantine(
    warehouse: Warehouse,
    job_name: str,
    parsed_df: DataFrame,
    *writes: Callable[[], object]
) -> None:
    """Upsert the rejected rows of ``parsed_df`` into the job's quarantine table, concurrently with ``writes``."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            quarantine_table(job_name), get_rejected_rows(parsed_df)
        ),
        *writes
    )
