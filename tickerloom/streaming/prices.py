"""Streaming jobs that update daily prices and latest scores as files land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions import aggregate_by
from tickerloom.jobs.intake import release_streamed_bars
from tickerloom.jobs.prices import BAR_KEY
from tickerloom.market import OHLCV_COLUMNS
from tickerloom.operators.indicators import (
    INDICATOR_COLUMNS,
    MAX_WINDOW_BARS,
    latest_closes,
)
from tickerloom.operators.reward import with_reward
from tickerloom.session import materialize, run_concurrently
from tickerloom.sources.prices import parse_daily_bars
from tickerloom.sources.tables import ModuloPartitioning, Table, double_columns_ddl
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import start

LATEST_SCORES = Table(
    "live_latest_scores",
    f"symbol string, date date, n_bars bigint, {double_columns_ddl(*INDICATOR_COLUMNS, 'reward_score')}",
    key=("symbol",),
    filing=ModuloPartitioning("hash(symbol)", 32),
)

_BAR_STRUCT = (
    f"struct<date:date,{','.join(f'{name}:double' for name in OHLCV_COLUMNS)}>"
)
_RECENT_BARS_STATE = Table(
    "state_latest_scores",
    f"symbol string, dates array<date>, tail array<{_BAR_STRUCT}>",
    key=("symbol",),
    filing=LATEST_SCORES.filing,
)


def stream_upsert_bars(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert bars from incoming price responses into the price table.

    The lineage table, shared with the daily runs, records each bar's source response, so a
    late-arriving older response cannot overwrite a newer one.

    A stream reads each file only once, so bars for unlisted symbols are both quarantined and kept pending.
    The first batch or stream start after the symbol is listed stores them without rereading their files.
    """
    release_streamed_bars(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        release_streamed_bars(warehouse, parse_daily_bars(batch_df))

    return start(responses, warehouse, "upsert_bars", process_batch, every)


def _update_recent_bars(state_df: DataFrame, bars: DataFrame) -> DataFrame:
    """Return updated state for each symbol with new bars: all dates seen and the recent bars that indicators need.

    A bar for a date already seen is a correction. It replaces the old one and is not counted again.
    """
    new_bars_df = aggregate_by(
        bars.dropDuplicates(BAR_KEY),
        ["symbol"],
        arrived=f"collect_list(struct(date, {', '.join(OHLCV_COLUMNS)}))",
    )
    retained_bars_expr = "filter(coalesce(tail, array()), bar -> NOT array_contains(arrived.date, bar.date))"
    return new_bars_df.join(state_df, "symbol", "left").selectExpr(
        "symbol",
        "array_union(coalesce(dates, array()), arrived.date) AS dates",
        f"slice(sort_array(concat(arrived, {retained_bars_expr}), false), 1, {MAX_WINDOW_BARS}) AS tail",
    )


def stream_latest_scores(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each symbol's latest indicators and reward score from daily bars, which may arrive out of order."""

    def process_batch(batch_df: DataFrame) -> None:
        state_df = warehouse.read(
            _RECENT_BARS_STATE, warehouse.periods_of(_RECENT_BARS_STATE, batch_df)
        )
        updated_state_df = materialize(_update_recent_bars(state_df, batch_df))
        recent_bars_df = updated_state_df.selectExpr(
            "symbol", "CAST(size(dates) AS bigint) AS n_bars", "inline(tail)"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(_RECENT_BARS_STATE, updated_state_df),
            lambda: warehouse.upsert(
                LATEST_SCORES, with_reward(latest_closes(recent_bars_df))
            ),
        )

    return start(bars, warehouse, "latest_scores", process_batch, every)
