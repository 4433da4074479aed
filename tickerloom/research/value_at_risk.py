"""One-day value at risk (VaR) of open positions, by historical simulation over the past year's returns.

Losses are additive across symbols. Each task multiplies position values by returns in batches of symbols,
so positions are never joined to scenarios, and only partial sums per sector, date and scenario are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.operators.bars import daily_returns
from tickerloom.operators.calendar import get_trading_days
from tickerloom.operators.symbols import with_sector
from tickerloom.research.series import to_dense_matrix
from tickerloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SCENARIO_DAYS = 252

_SYMBOL_BATCH_SIZE = 512
_GROUP_KEY = ["day_no", "grain", "sector"]


def _compute_partial_losses(
    batches: Iterator[pa.RecordBatch], n_days: int, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sector in batch["sector"].unique():
            sector_table = pa.table(batch.filter(pc.equal(batch["sector"], sector)))
            for chunk in sector_table.to_batches(_SYMBOL_BATCH_SIZE):
                position_values, returns = to_dense_matrix(
                    chunk["held"], n_days
                ), to_dense_matrix(chunk["moves"], n_days)
                days = np.unique(pc.struct_field(chunk["held"].flatten(), "day_no"))
                losses = [
                    -position_values[:, day]
                    @ returns[:, max(day + 1 - window, 0) : day + 1]
                    for day in days
                ]
                yield pa.record_batch(
                    [pa.repeat(sector, len(days)), days, losses],
                    ["sector", "day_no", "losses"],
                )


def _expand_to_sector_and_book(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (sector)", "stack(2, 'sector', sector, 'book', '') AS (grain, sector)"
    )


def compute_value_at_risk(
    exposure: DataFrame,
    bars: DataFrame,
    symbols: DataFrame,
    window: int = SCENARIO_DAYS,
) -> DataFrame:
    """Compute the 95% VaR and expected shortfall per date, for each sector and the whole book.

    ``exposure`` is the output of ``open_exposure``; rows without a mark price are excluded. The scenarios
    are the last ``window`` trading days, with missing or invalid returns treated as zero.
    """
    trading_days = materialize(get_trading_days(bars))
    n_days = trading_days.count()
    marked_exposure = exposure.filter("mark IS NOT NULL").join(
        broadcast(trading_days), "date"
    )
    positions = materialize(
        with_sector(
            marked_exposure.selectExpr("symbol", "day_no", "net_qty * mark AS value"),
            symbols,
        )
    )

    returns = (
        daily_returns(bars).filter("ret != 0").join(broadcast(trading_days), "date")
    )
    series = aggregate_by(
        positions,
        ["symbol", "sector"],
        held="collect_list(struct(day_no, value AS ret))",
    ).join(
        aggregate_by(returns, ["symbol"], moves="collect_list(struct(day_no, ret))"),
        "symbol",
        "left",
    )
    partial_losses = derive_columns(
        series, moves="coalesce(moves, array())"
    ).mapInArrow(
        lambda batches: _compute_partial_losses(batches, n_days, window),
        "sector string, day_no int, losses array<double>",
    )
    scenario_losses = _expand_to_sector_and_book(partial_losses).selectExpr(
        *_GROUP_KEY, "posexplode(losses) AS (scenario, loss)"
    )
    total_losses = aggregate_by(
        scenario_losses, [*_GROUP_KEY, "scenario"], loss="sum(loss)"
    )
    tail_expr = (
        "slice(sort_array(collect_list(loss), false), 1, int(ceil(count(*) / 20)))"
    )
    tail_losses = aggregate_by(
        total_losses, _GROUP_KEY, n_scenarios="count(*)", worst=tail_expr
    )
    position_totals = aggregate_by(
        _expand_to_sector_and_book(positions),
        _GROUP_KEY,
        n_positions="count(*)",
        exposure="sum(value)",
    )
    return (
        position_totals.join(tail_losses, _GROUP_KEY)
        .join(broadcast(trading_days), "day_no")
        .selectExpr(
            "date",
            "grain",
            "CASE WHEN grain = 'sector' THEN sector END AS sector",
            "n_positions",
            "exposure",
            "n_scenarios",
            "round(array_min(worst), 6) + 0D AS var_95",
            "round(aggregate(worst, 0D, (total, loss) -> total + loss) / size(worst), 6) + 0D AS shortfall_95",
        )
    )
