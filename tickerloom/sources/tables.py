"""Schema definitions for the warehouse tables and the raw inputs in the landing zone."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from tickerloom.functions.dates import date_literal, month_start


@dataclass(frozen=True)
class DatePartitioning:
    """Partitions rows into periods by the day or month of the SQL expression ``dated_by``.

    A period is identified by its first day.
    """

    dated_by: str
    monthly: bool

    @property
    def period(self) -> str:
        return month_start(self.dated_by) if self.monthly else self.dated_by

    def period_of(self, day: date) -> date:
        return day.replace(day=1) if self.monthly else day

    def is_in(self, periods: Collection[date]) -> str:
        """Return a SQL predicate for rows in the given periods. The range check lets Parquet scans skip row groups."""
        days = [date_literal(period) for period in sorted(periods)]
        return f"({self.dated_by} BETWEEN {days[0]} AND last_day({days[-1]}) AND {self.period} IN ({', '.join(days)}))"


@dataclass(frozen=True)
class ModuloPartitioning:
    """Partitions rows with no date in their key by the SQL expression ``numbered_by`` modulo ``count``."""

    numbered_by: str
    count: int

    @property
    def period(self) -> str:
        return f"pmod(coalesce({self.numbered_by}, 0), {self.count})"

    def is_in(self, periods: Collection[int]) -> str:
        return f"({self.period} IN ({', '.join(map(str, sorted(periods)))}))"


def partition_by_day(date_expr: str) -> DatePartitioning:
    return DatePartitioning(date_expr, monthly=False)


def partition_by_month(date_expr: str) -> DatePartitioning:
    return DatePartitioning(date_expr, monthly=True)


@dataclass(frozen=True)
class Table:
    """A table's name, schema, key and partitioning.

    Writes replace entire periods, so the partitioning scheme ``filing`` must map equal keys to the same period.
    With ``by_symbol``, each period is bucketed by symbol and buckets are replaced independently.
    With neither, the table is unpartitioned. Set ``takes_patches`` for tables updated more often than they are
    fully scanned: sparse updates are then stored as patches (merge-on-read) instead of rewriting large partitions.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    filing: DatePartitioning | ModuloPartitioning | None = None
    format: str = "parquet"
    by_symbol: bool = False
    takes_patches: bool = False

    @staticmethod
    def from_dict(data: dict) -> "Table":
        """Deserialize a table from the output of ``dataclasses.asdict``."""
        partitioning = data["filing"] and (
            DatePartitioning if "dated_by" in data["filing"] else ModuloPartitioning
        )(**data["filing"])
        return Table(**data | {"key": tuple(data["key"]), "filing": partitioning})

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(maxsplit=1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def stretch(self) -> str | None:
        """The SQL key of a range (one symbol's rows in one period), or ``None`` unless partitioned by both."""
        return (
            f"symbol, {self.filing.period}" if self.by_symbol and self.filing else None
        )


def double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


OHLCV_DDL = double_columns_ddl("open", "high", "low", "close", "volume")

SYMBOLS = Table(
    "dim_symbol",
    "symbol string, name string, sector string, last_synced_at timestamp, last_fundamentals_at timestamp",
    key=("symbol",),
)
FUNDAMENTALS = Table(
    "dim_fundamentals", "symbol string, payload string", key=("symbol",), by_symbol=True
)
DAILY_BARS = Table(
    "fact_daily_ohlcv",
    f"symbol string, date date, {OHLCV_DDL}",
    key=("symbol", "date"),
    filing=partition_by_month("date"),
    by_symbol=True,
)
PLANS = Table(
    "fact_weekly_plan",
    "symbol string, week_start date, thesis string, entry_min double, entry_max double, stop_loss double, "
    "target_1 double, target_2 double, position_sz bigint, notes string",
    key=("symbol", "week_start"),
    filing=partition_by_month("week_start"),
)
TRADES = Table(
    "trade_log",
    "id bigint, symbol string, ts_open timestamp, ts_close timestamp, entry_price double, exit_price double, "
    "qty bigint",
    key=("id",),
    filing=ModuloPartitioning("id DIV 1000000", 1024),
)
RISK_WEIGHTS = Table(
    "model_config_risk_weights",
    "effective_from date, w_rsi double, w_atr double, w_beta double, w_der double, note string, "
    "created_at timestamp",
    key=("effective_from",),
)
NORM_BOUNDS = Table(
    "model_config_norm_params",
    "effective_from date, rsi_low double, rsi_high double, atrp_low double, atrp_high double, "
    "beta_low double, beta_high double, der_low double, der_high double, note string, created_at timestamp",
    key=("effective_from",),
)

INDICATORS = Table(
    "fact_tech_indicators",
    "symbol string, date date, rsi_14 double, atr_14 double, sma_20 double, sma_50 double, ema_12 double, "
    "ema_26 double, macd double, macd_sig double, bb_mid double, bb_up double, bb_dn double, beta_1y double",
    key=("symbol", "date"),
    filing=partition_by_month("date"),
    by_symbol=True,
    takes_patches=True,
)
RISK_SCORES = Table(
    "fact_weekly_risk",
    "symbol string, week_start date, rsi_norm double, atrp_norm double, beta_norm double, der_norm double, "
    "score double, bucket string",
    key=("symbol", "week_start"),
    filing=partition_by_day("week_start"),
)
REWARD_SCORES = Table(
    "fact_weekly_reward",
    "symbol string, week_start date, mom_norm double, trend_norm double, bb_norm double, vol_norm double, "
    "sector_norm double, reward_score double",
    key=("symbol", "week_start"),
    filing=partition_by_day("week_start"),
)
BREADTH = Table(
    "fact_breadth_daily",
    "date date, adv bigint, dec bigint, no_change bigint, adv_dec_ratio double, pct_above_ma20 double, "
    "pct_above_ma50 double, created_at timestamp",
    key=("date",),
)
ROTATION = Table(
    "fact_sector_rotation_weekly",
    "week_start date, sector string, pct_above_ma20 double, pct_above_ma50 double, momentum_1w double, "
    "momentum_4w double",
    key=("week_start", "sector"),
)

# Source-of-truth tables, and derived tables that the jobs can recompute from them.
STORED_TABLES = (
    SYMBOLS,
    FUNDAMENTALS,
    DAILY_BARS,
    PLANS,
    TRADES,
    RISK_WEIGHTS,
    NORM_BOUNDS,
)
DERIVED_TABLES = (INDICATORS, RISK_SCORES, REWARD_SCORES, BREADTH, ROTATION)

INTRADAY_BARS = Table(
    "intraday_bars",
    f"msg_id bigint, symbol string, ts timestamp, received_at timestamp, {OHLCV_DDL}",
    key=("symbol", "ts"),
)

_LANDING_DDL = "fetch_date date, fetched_at timestamp, body string"
RAW_PRICES = Table(
    "raw_prices",
    f"response_id bigint, kind string, symbol string, {_LANDING_DDL}",
    ("response_id",),
)
RAW_LISTINGS = Table(
    "raw_listings", f"response_id bigint, {_LANDING_DDL}", ("response_id",)
)
RAW_FUNDAMENTALS = Table(
    "raw_fundamentals",
    f"response_id bigint, symbol string, {_LANDING_DDL}",
    ("response_id",),
)
RAW_REPLIES = Table(
    "raw_replies", f"response_id bigint, kind string, {_LANDING_DDL}", ("response_id",)
)
