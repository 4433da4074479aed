"""Parsers that extract stocks from raw pages of the exchange's instrument list.

The daily and weekly syncs apply different rules to the same pages, so each has its own parser.
Funds, warrants and other instruments are filtered out rather than rejected as errors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.functions.codes import (
    extract_exchange,
    extract_symbol,
    is_stock,
    strip_suffix,
    trim_to_null,
)
from tickerloom.functions.documents import json_text
from tickerloom.sources.responses import explode_array_elements, reject_where

_LISTING_FIELDS = ("Code", "Name", "Type", "Sector")


def _entries(listings: DataFrame, extract_field: Callable[[str], str]) -> DataFrame:
    return derive_columns(
        explode_array_elements(listings),
        **{key.lower(): extract_field(key) for key in _LISTING_FIELDS},
    )


def _filter_stocks(entries: DataFrame) -> DataFrame:
    validated = reject_where(
        entries, "code IS NULL", "no_code", content="to_json(element)"
    )
    return validated.filter(f"reason IS NOT NULL OR {is_stock('type')}").drop("element")


def parse_daily_listings(listings: DataFrame) -> DataFrame:
    """Parse listings for the daily sync: keys may be lowercase, and only the home exchange suffix is stripped."""
    entries = _entries(listings, lambda key: json_text("element", key, key.lower()))
    return derive_columns(_filter_stocks(entries), symbol=strip_suffix("code"))


def parse_weekly_listings(listings: DataFrame) -> DataFrame:
    """Parse listings for the weekly sync: keys must be capitalised, and codes are split into symbol and exchange."""
    entries = derive_columns(
        _entries(listings, lambda key: json_text("element", key)),
        code=trim_to_null("code"),
    )
    return derive_columns(
        _filter_stocks(entries),
        symbol=extract_symbol("code"),
        exchange=extract_exchange("code"),
    )
