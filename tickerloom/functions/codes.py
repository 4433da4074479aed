"""SQL expressions for parsing vendor instrument codes into symbols."""

from tickerloom.market import EXCHANGE


def is_stock(instrument_type: str) -> str:
    return f"({instrument_type} RLIKE '(?i)stock')"


def strip_suffix(code: str, exchange: str = EXCHANGE) -> str:
    """Remove the first exchange suffix (e.g. ``.JK``), keeping the original code if the result would be empty."""
    return f"coalesce(nullif(regexp_replace({code}, '(?s)^(.*?)[.]{exchange}', '$1'), ''), {code})"


def trim_to_null(code: str) -> str:
    """Trim leading and trailing Unicode whitespace, returning null if the code is blank."""
    return rf"nullif(regexp_replace({code}, r'(?U)^\s+|\s+$', ''), '')"


def extract_symbol(code: str) -> str:
    """Return the part before the first dot, or the whole code if that part is empty."""
    return f"coalesce(nullif(split_part({code}, '.', 1), ''), {code})"


def extract_exchange(code: str, default: str = EXCHANGE) -> str:
    """Return the second dot-separated part of the code, or ``default`` if it is missing or empty."""
    return f"coalesce(nullif(split_part({code}, '.', 2), ''), '{default}')"
