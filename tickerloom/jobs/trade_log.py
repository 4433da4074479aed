"""Maintain a cleaned copy of the trade log for retuning. The manually entered log is never modified."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.quality.trade_log import validate_trades
from tickerloom.session import materialize, run_concurrently
from tickerloom.sources.tables import SYMBOLS, TRADES
from tickerloom.sources.warehouse import Warehouse

CLEANED_TRADES = replace(TRADES, name="trade_log_cleaned")
QUARANTINED_TRADES = replace(
    TRADES,
    name="quarantine_clean_trade_log",
    ddl=f"{TRADES.ddl}, given_symbol string, verdict string, duplicate_of bigint",
)


def clean_trade_log(warehouse: Warehouse) -> DataFrame:
    """Rebuild the cleaned and quarantine tables using ``validate_trades``, and return each trade's validation result.

    Every run revalidates all trades, so a trade quarantined for an unknown symbol is restored once it is listed.
    """
    raw_trades = warehouse.read(TRADES)
    validated_trades = materialize(validate_trades(raw_trades, warehouse.read(SYMBOLS)))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            CLEANED_TRADES, validated_trades.filter("verdict = 'kept'")
        ),
        lambda: warehouse.replace(
            QUARANTINED_TRADES, validated_trades.filter("verdict != 'kept'")
        ),
    )
    cleaned_trades = warehouse.read(CLEANED_TRADES).join(
        raw_trades.selectExpr("id", "symbol AS given_symbol"), "id"
    )
    all_trades = warehouse.read(QUARANTINED_TRADES).unionByName(
        derive_columns(cleaned_trades, verdict="'kept'"), allowMissingColumns=True
    )
    return all_trades.select("id", "given_symbol", "symbol", "verdict", "duplicate_of")
