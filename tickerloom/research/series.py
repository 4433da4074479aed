"""Build sparse return series, one row per symbol, and convert them to dense matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.operators.bars import daily_returns
from tickerloom.operators.calendar import get_trading_days
from tickerloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_PRICE_MOVES = 60


def build_return_series(bars: DataFrame, damped: bool = False) -> tuple[DataFrame, int]:
    """Return the series of all symbols with enough non-zero returns, and the number of trading days.

    A series covers every date on which any symbol has a bar. Only non-zero returns are stored, in
    ``moves`` as (``day_no``, ``ret``), so row size is bounded by the calendar. ``damped`` divides returns
    by twice the symbol's mean absolute move and applies tanh, so that stock splits cannot dominate.
    """
    trading_days = materialize(get_trading_days(bars))
    returns = (
        daily_returns(bars).filter("ret != 0").join(broadcast(trading_days), "date")
    )
    if damped:
        returns = derive_columns(
            returns, ret="tanh(ret / (2 * avg(abs(ret)) OVER (PARTITION BY symbol)))"
        )
    series = aggregate_by(
        returns, ["symbol"], moves="collect_list(struct(day_no, ret))"
    )
    return series.filter(f"size(moves) >= {MIN_PRICE_MOVES}"), trading_days.count()


def to_dense_matrix(
    sparse_series: pa.Array | pa.ChunkedArray, n_days: int
) -> np.ndarray:
    """Convert sparse series to a dense matrix with one row per series and one column per date."""
    entries = pc.list_flatten(sparse_series)
    row_indices = np.repeat(
        np.arange(len(sparse_series)), pc.list_value_length(sparse_series).to_numpy()
    )
    matrix = np.zeros((len(sparse_series), n_days))
    matrix[row_indices, pc.struct_field(entries, "day_no").to_numpy()] = (
        pc.struct_field(entries, "ret").to_numpy()
    )
    return matrix


def to_normalized_matrix(
    sparse_series: pa.Array | pa.ChunkedArray, n_days: int
) -> np.ndarray:
    """Return mean-centered, L2-normalized series, whose dot products are Pearson correlations."""
    matrix = to_dense_matrix(sparse_series, n_days)
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
