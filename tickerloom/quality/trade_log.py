"""Validation of manually entered trades."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.market import EXCHANGE
from tickerloom.operators.joins import skew_safe_join
from tickerloom.session import materialize
from tickerloom.sources.tables import TRADES

_NORMALIZED_SYMBOL_EXPR = rf"regexp_replace(translate(trim(symbol), '{ascii_lowercase}', '{ascii_uppercase}'), r'\.{EXCHANGE}\z', '')"


def build_symbol_mapping(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Map each distinct raw symbol in the trade log (``given_symbol``) to a listed ``symbol``, or null if unmatched.

    Exact matches take precedence. Otherwise the symbol is trimmed, uppercased and stripped of one exchange suffix.
    """
    raw_symbols = (
        trades.select("symbol")
        .distinct()
        .selectExpr("symbol AS given_symbol", f"{_NORMALIZED_SYMBOL_EXPR} AS respelt")
    )
    exact_lookup = symbols.selectExpr("symbol AS exact")
    normalized_lookup = symbols.selectExpr("symbol AS repaired")
    matched = raw_symbols.join(
        exact_lookup, raw_symbols.given_symbol == exact_lookup.exact, "left"
    )
    matched = matched.join(
        normalized_lookup, raw_symbols.respelt == normalized_lookup.repaired, "left"
    )
    return matched.selectExpr("given_symbol", "coalesce(exact, repaired) AS symbol")


def validate_trades(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each trade with its normalized ``symbol``, original ``given_symbol``, ``verdict`` and ``duplicate_of``.

    The verdict is the first match among 'unknown_symbol', 'closed_before_open', 'bad_price' (zero or negative),
    'duplicate' and 'kept'. A duplicate matches a trade with a smaller id on all other columns (null-safe), and
    ``duplicate_of`` is the smallest such id. Open trades are allowed and quantities are not validated.
    """
    raw_trades = trades.select(*TRADES.columns).withColumnRenamed(
        "symbol", "given_symbol"
    )
    normalized = derive_columns(
        skew_safe_join(
            raw_trades, build_symbol_mapping(trades, symbols), ["given_symbol"], "left"
        ),
        fault="""
            CASE WHEN symbol IS NULL THEN 'unknown_symbol' WHEN ts_close < ts_open THEN 'closed_before_open'
                 WHEN entry_price <= 0 OR exit_price <= 0 THEN 'bad_price' END""",
    )
    dedup_key_expr = (
        f"struct({', '.join(name for name in TRADES.columns if name != 'id')})"
    )
    normalized = derive_columns(materialize(normalized), entry=dedup_key_expr)
    duplicate_groups = aggregate_by(
        normalized.filter("fault IS NULL"), ["entry"], first_id="min(id)", n="count(*)"
    ).filter("n > 1")
    flagged = skew_safe_join(normalized, duplicate_groups, ["entry"], "left")
    return flagged.selectExpr(
        *TRADES.columns,
        "given_symbol",
        "coalesce(fault, if(first_id < id, 'duplicate', 'kept')) AS verdict",
        "nullif(first_id, id) AS duplicate_of",
    )
