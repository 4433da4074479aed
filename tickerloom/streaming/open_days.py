"""Stateful aggregation of daily bars for days that are still open.

Each symbol has a ring buffer of ``MAX_OPEN_DAYS`` slots, indexed by date modulo the buffer size. A slot holds the
deduplicated five-minute bars of the latest date it has seen, so a new day evicts and closes an old one. This bounds
state per symbol without a watermark. No message is silently dropped: one for a closed day is flagged in the output.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickerloom.market import OHLCV_COLUMNS
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.tables import OHLCV_DDL

register_pickle_by_value(__name__)

# Messages arrive up to three days late.
MAX_OPEN_DAYS = 4

_SORT_COLUMNS = ["day", "ts", "received_at", "msg_id"]
_MESSAGE_DTYPE = np.dtype(
    [
        *[(name, "<i8") for name in _SORT_COLUMNS],
        *[(name, "<f8") for name in OHLCV_COLUMNS],
    ]
)
_MIN_TIMESTAMP = np.iinfo(np.int64).min + 1


def _deduplicate_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest message per bar in each batch, to avoid shuffling duplicates for high-traffic symbols."""
    for pdf in frames:
        yield pdf.sort_values(_SORT_COLUMNS).drop_duplicates(
            ["symbol", "ts"], keep="last"
        )


def _deduplicate_messages(messages: np.ndarray) -> np.ndarray:
    sorted_messages = messages[
        np.lexsort([messages[name] for name in reversed(_SORT_COLUMNS)])
    ]
    return sorted_messages[
        np.append(sorted_messages["ts"][1:] != sorted_messages["ts"][:-1], True)
    ]


def _aggregate_daily_bar(bars: np.ndarray) -> tuple:
    high = np.fmax.reduce(bars["high"])
    low = np.fmin.reduce(bars["low"])
    return (
        bars["open"][0],
        high,
        low,
        bars["close"][-1],
        np.nansum(bars["volume"]),
        len(bars),
    )


def _update_day_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a batch's messages into one slot of a symbol's ring buffer, and emit a row per affected day."""
    bars = np.frombuffer(state.get[0] if state.exists else b"", _MESSAGE_DTYPE)
    open_day = bars["day"][0] if len(bars) else _MIN_TIMESTAMP
    affected_days = set()
    for pdf in frames:
        messages = np.empty(len(pdf), _MESSAGE_DTYPE)
        for name in _MESSAGE_DTYPE.names:
            messages[name] = pdf[name].to_numpy()
        affected_days.update(np.unique(messages["day"]).tolist())
        bars = _deduplicate_messages(
            np.concatenate([bars, messages[messages["day"] >= open_day]])
        )
    state.update((bars[bars["day"] == bars["day"][-1]].tobytes(),))

    closed_day_values = (*[np.nan] * len(OHLCV_COLUMNS), 0)
    rows = [
        (
            key[0],
            day,
            *(
                _aggregate_daily_bar(bars[bars["day"] == day])
                if day >= open_day
                else closed_day_values
            ),
        )
        for day in affected_days
    ]
    yield pd.DataFrame(rows, columns=["symbol", "day", *OHLCV_COLUMNS, "n_bars"])


def aggregate_open_day_bars(messages: DataFrame) -> DataFrame:
    """Aggregate dated messages in update mode, emitting the full daily bar for each symbol and date in a batch.

    A closed day is emitted with ``n_bars`` 0, and its bar must be recomputed from the stored messages.
    """
    numeric_df = messages.selectExpr(
        "symbol",
        f"pmod(unix_date(date), {MAX_OPEN_DAYS}) AS place",
        "unix_date(date) AS day",
        "unix_micros(ts) AS ts",
        f"coalesce(unix_micros(received_at), {_MIN_TIMESTAMP}) AS received_at",
        f"coalesce(msg_id, {_MIN_TIMESTAMP}) AS msg_id",
        *OHLCV_COLUMNS,
    )
    grouped_by_slot = numeric_df.mapInPandas(
        _deduplicate_batches, numeric_df.schema
    ).groupBy("symbol", "place")
    output_schema = f"symbol string, day int, {OHLCV_DDL}, n_bars bigint"
    bars = grouped_by_slot.applyInPandasWithState(
        _update_day_state,
        output_schema,
        "bars binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return bars.selectExpr(
        "symbol", "date_from_unix_date(day) AS date", *OHLCV_COLUMNS, "n_bars"
    )
