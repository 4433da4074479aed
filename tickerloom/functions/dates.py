"""Date and timestamp helpers, all independent of the session time zone and the system clock."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from tickerloom.market import MARKET_TIMEZONE

MICROS_PER_DAY = 86_400_000_000


def get_week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def market_midnight(day: date) -> datetime:
    """Return midnight at the start of ``day`` in the market time zone."""
    return datetime.combine(day, time.min, ZoneInfo(MARKET_TIMEZONE))


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone to name an instant.")
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def week_start(day: str) -> str:
    """Truncate a date to the start of its Monday-to-Sunday week."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    return f"trunc({day}, 'month')"


def is_weekday(day: str) -> str:
    return f"(weekday({day}) < 5)"


def market_date(timestamp: str) -> str:
    """Convert a timestamp to its date in the market time zone."""
    local_micros = f"unix_micros(from_utc_timestamp({timestamp}, '{MARKET_TIMEZONE}'))"
    return f"date_from_unix_date(CAST(floor({local_micros} / {MICROS_PER_DAY}) AS int))"
