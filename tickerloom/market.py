"""Constants for the market that the warehouse covers."""

from datetime import date

MARKET_TIMEZONE = "Asia/Jakarta"
EXCHANGE = "JK"
INDEX_SYMBOL = "^JKSE"

BAR_MINUTES = 5
UNKNOWN_SECTOR = "UNKNOWN"

# Default high-water mark for a symbol with no bars; its history is fetched from the following day.
HISTORY_START_DATE = date(2000, 1, 1)

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
