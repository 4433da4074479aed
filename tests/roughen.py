"""Generate a copy of the sample tables with synthetic data quality issues for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tickerloom.sources import tables
from tickerloom.sources.tables import Table

_LANDING_TABLES = (
    tables.INTRADAY_BARS,
    tables.RAW_PRICES,
    tables.RAW_LISTINGS,
    tables.RAW_FUNDAMENTALS,
    tables.RAW_REPLIES,
)


def _get_nullable_columns(table: Table) -> list[str]:
    if "body" in table.columns:
        return ["body"]
    if table == tables.RISK_WEIGHTS:
        return ["note"]
    required_columns = (
        ("msg_id", "received_at") if table == tables.INTRADAY_BARS else table.key
    )
    return [name for name in table.columns if name not in required_columns]


def _replace_where(
    data: pa.Table, column: str, mask: np.ndarray, replacement
) -> pa.Table:
    return data.set_column(
        data.column_names.index(column),
        column,
        pc.if_else(mask, replacement, data[column]),
    )


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Inject nulls, fractional prices, duplicates, misaligned timestamps and skew (a third of rows on one symbol)."""
    rng = np.random.default_rng(seed)
    hot_symbol = (
        pq.read_table(f"{source_dir}/trade_log.parquet").to_pandas().symbol.mode()[0]
    )
    for table in (*tables.STORED_TABLES, *_LANDING_TABLES):
        data = pq.read_table(f"{source_dir}/{table.name}.parquet")
        # Deduplicate first and add duplicates last, so that rows sharing an ID remain exact copies.
        data = (
            data.group_by(table.columns, use_threads=False)
            .aggregate([])
            .combine_chunks()
        )
        if table in (tables.INTRADAY_BARS, tables.TRADES):
            data = _replace_where(
                data, "symbol", rng.random(len(data)) < 0.25, hot_symbol
            )
        if table == tables.INTRADAY_BARS:
            offsets = pa.array(rng.integers(0, 86_400, len(data)), pa.duration("s"))
            data = _replace_where(
                data,
                "ts",
                rng.random(len(data)) < 0.05,
                pc.subtract(data["ts"], offsets),
            )
        for column in sorted({"close", "entry_price"} & set(table.columns)):
            data = _replace_where(
                data, column, rng.random(len(data)) < 0.1, pc.add(data[column], 0.1)
            )
        for column in _get_nullable_columns(table):
            data = _replace_where(data, column, rng.random(len(data)) < 0.02, None)
        duplicate_indices = rng.integers(
            0, len(data), len(data) // 10 if table in _LANDING_TABLES else 0
        )
        shuffled_indices = rng.permutation(
            np.concatenate([np.arange(len(data)), duplicate_indices])
        )
        pq.write_table(
            data.take(shuffled_indices), target_dir / f"{table.name}.parquet"
        )
    return str(target_dir)
