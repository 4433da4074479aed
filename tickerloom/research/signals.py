"""Detect common technical indicator signals in historical bars."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.numbers import price_return
from tickerloom.functions.technical import DAILY
from tickerloom.operators.indicators import with_indicators

SIGNAL_CONDITIONS = {
    "golden_cross": "sma_20 > sma_50",
    "death_cross": "sma_20 < sma_50",
    "overbought": "rsi_14 > 70",
    "oversold": "rsi_14 < 30",
    "above_band": "close > bb_up",
    "below_band": "close < bb_dn",
}

_SIGNAL_INPUT_COLUMNS = ("close", "rsi_14", "sma_20", "sma_50", "bb_up", "bb_dn")


def detect_indicator_signals(bars: DataFrame) -> DataFrame:
    """Return one row per bar and signal whose condition turns from false to true, with the five-bar forward return.

    Values are rounded to six decimals before comparison so that floating-point noise does not trigger signals.
    """
    indicators = with_indicators(
        derive_columns(bars, close_in_5=DAILY.lead("close", 5))
    ).selectExpr(
        "symbol",
        "date",
        f"{price_return('close_in_5', 'close')} AS return_5",
        *[f"round({name}, 6) AS {name}" for name in _SIGNAL_INPUT_COLUMNS],
    )
    crossovers = derive_columns(
        derive_columns(indicators, **SIGNAL_CONDITIONS),
        **{name: f"{name} AND NOT {DAILY.lag(name)}" for name in SIGNAL_CONDITIONS},
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in SIGNAL_CONDITIONS)
    signals = crossovers.selectExpr(
        "symbol",
        "date",
        f"stack({len(SIGNAL_CONDITIONS)}, {stack_args}) AS (signal, fired)",
        "return_5",
    )
    return signals.filter("fired").drop("fired")
