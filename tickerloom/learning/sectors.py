"""Sector inference: assign each symbol to the sector whose summed returns are most similar to its own.

A labelled symbol is first subtracted from its own sector's sum, so its label cannot leak into its
prediction and the accuracy on labelled symbols is a leave-one-out estimate.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.learning.registry import record_model_metrics
from tickerloom.research.series import to_dense_matrix, build_return_series
from tickerloom.session import materialize, register_pickle_by_value
from tickerloom.sources.tables import DAILY_BARS, SYMBOLS
from tickerloom.sources.warehouse import Warehouse

register_pickle_by_value(__name__)

MODEL_NAME = "sector_inference"

_MATCH_SCHEMA = pa.schema(
    {"symbol": pa.string(), "candidate": pa.string(), "likeness": pa.float64()}
)


def _sum_by_sector(symbol_series: DataFrame) -> DataFrame:
    labelled = symbol_series.filter("sector IS NOT NULL")
    daily_returns = aggregate_by(
        labelled.selectExpr("sector", "inline(moves)"),
        ["sector", "day_no"],
        ret="sum(ret)",
    )
    sector_series = aggregate_by(
        daily_returns, ["sector"], moves="collect_list(struct(day_no, ret))"
    )
    sector_sizes = aggregate_by(labelled, ["sector"], n_members="count(*)")
    return sector_series.join(sector_sizes, "sector").withColumnRenamed(
        "sector", "candidate"
    )


def _find_best_matches(symbols: pa.Table, sectors: pa.Table, n_days: int) -> pa.Table:
    """Return each symbol's most similar sector, by projecting its returns onto the leave-one-out sector sums."""
    if not len(symbols) or not len(sectors):
        return _MATCH_SCHEMA.empty_table()
    returns = to_dense_matrix(symbols["moves"], n_days)
    sector_sums = to_dense_matrix(sectors["moves"], n_days)
    own_sector_index = (
        pc.index_in(symbols["sector"], sectors["candidate"]).fill_null(-1).to_numpy()
    )
    is_own_sector = own_sector_index[:, None] == np.arange(len(sectors))
    dot_products = returns @ sector_sums.T
    squared_norms = (returns**2).sum(axis=1, keepdims=True)
    sector_norms = np.sqrt(
        np.maximum(
            (sector_sums**2).sum(axis=1)
            - is_own_sector * (2 * dot_products - squared_norms),
            1e-12,
        )
    )
    has_peers = sectors["n_members"].to_numpy() > is_own_sector
    similarity = np.where(
        has_peers,
        (dot_products - is_own_sector * squared_norms) / sector_norms,
        -np.inf,
    )
    match_columns = [
        symbols["symbol"],
        sectors["candidate"].take(similarity.argmax(axis=1)),
        similarity.max(axis=1),
    ]
    return pa.table(match_columns, schema=_MATCH_SCHEMA).filter(has_peers.any(axis=1))


def predict_sectors(
    bars: DataFrame, symbols: DataFrame, block_size: int = 512
) -> DataFrame:
    """Return the stored and predicted sector of each listed symbol with enough price moves.

    Symbols and sectors are cogrouped block by block, so neither side has to fit on one machine.
    """
    series, n_days = build_return_series(bars, damped=True)
    symbol_series = materialize(
        series.join(symbols.select("symbol", "sector"), "symbol")
    )
    counts = symbol_series.selectExpr("count(*)", "count(DISTINCT sector)").first()
    n_symbol_blocks, n_sector_blocks = (
        max(1, math.ceil(count / block_size)) for count in counts
    )

    left = derive_columns(
        symbol_series,
        symbol_block=f"pmod(hash(symbol), {n_symbol_blocks})",
        sector_block=f"explode(sequence(0, {n_sector_blocks - 1}))",
    )
    right = derive_columns(
        _sum_by_sector(symbol_series),
        symbol_block=f"explode(sequence(0, {n_symbol_blocks - 1}))",
        sector_block=f"pmod(hash(candidate), {n_sector_blocks})",
    )
    block_pairs = left.groupBy("symbol_block", "sector_block").cogroup(
        right.groupBy("symbol_block", "sector_block")
    )
    matches = block_pairs.applyInArrow(
        lambda block, sectors: _find_best_matches(block, sectors, n_days),
        "symbol string, candidate string, likeness double",
    )
    best_matches = aggregate_by(
        matches,
        ["symbol"],
        predicted_sector="max(struct(likeness, candidate)).candidate",
    )
    return symbol_series.selectExpr("symbol", "sector AS stored_sector").join(
        best_matches, "symbol", "left"
    )


def learn_missing_sectors(warehouse: Warehouse) -> DataFrame:
    """Predict every symbol's sector and record the accuracy. The symbol table is not modified."""
    predictions = materialize(
        predict_sectors(warehouse.read(DAILY_BARS), warehouse.read(SYMBOLS))
    )
    metrics = predictions.selectExpr(
        "count(stored_sector) AS n_labelled",
        "try_divide(count_if(predicted_sector = stored_sector), count(stored_sector)) AS accuracy",
    )
    record_model_metrics(warehouse, MODEL_NAME, metrics.first().asDict())
    return predictions
