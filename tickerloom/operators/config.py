"""Effective-dated configuration: risk weights and normalization bounds for the risk features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import date_literal

# Default risk model parameters.
DEFAULT_WEIGHTS = {"w_rsi": 0.3, "w_atr": 0.3, "w_beta": 0.2, "w_der": 0.2}
DEFAULT_BOUNDS = {
    "rsi": (30.0, 70.0),
    "atrp": (1.5, 10.0),
    "beta": (0.6, 1.4),
    "der": (0.3, 1.5),
}

WEIGHT_COLUMNS = tuple(DEFAULT_WEIGHTS)
RISK_FEATURES = tuple(DEFAULT_BOUNDS)
BOUND_COLUMNS = tuple(
    f"{feature}_{suffix}" for feature in RISK_FEATURES for suffix in ("low", "high")
)


def get_active_config(config: DataFrame, as_of: date) -> DataFrame:
    """Return the config row in effect on ``as_of``, if any."""
    candidates = config.filter(f"effective_from <= {date_literal(as_of)}")
    return candidates.orderBy(desc("effective_from")).limit(1)


def pin_config(config: DataFrame, as_of: date) -> DataFrame:
    """Return the config row in effect on ``as_of``, backdated so that it applies to all dates."""
    return derive_columns(
        get_active_config(config, as_of), effective_from=date_literal(date.min)
    )


def _year_bucket_expr(date_col: str) -> str:
    """Return SQL for a date's year, clamped to limit how many buckets an open-ended range explodes into."""
    return f"least(greatest(year({date_col}), 1980), 2080)"


def with_effective_config(
    df: DataFrame, config: DataFrame, value_exprs: tuple[str, ...], how: str = "inner"
) -> DataFrame:
    """Add ``value_exprs`` from the config row in effect on each row's ``date``.

    Each validity range is exploded into year buckets, which turns the range join into a hash
    join. A config table has at most one row per date, so it is safe to broadcast.
    """
    version_expr = f"struct(effective_from AS _first_day, {', '.join(value_exprs)})"
    sorted_versions = config.coalesce(1).selectExpr(
        f"sort_array(collect_list({version_expr})) AS versions"
    )
    validity_ranges = sorted_versions.selectExpr(
        "versions", "posexplode(versions) AS (n, version)"
    ).selectExpr(
        "version.*",
        f"coalesce(get(versions, n + 1)._first_day - 1, {date_literal(date.max)}) AS _last_day",
    )
    config_by_year = derive_columns(
        validity_ranges,
        _year=f"explode(sequence({_year_bucket_expr('_first_day')}, {_year_bucket_expr('_last_day')}))",
    )
    join_condition = expr(
        f"{_year_bucket_expr('date')} = _year AND date BETWEEN _first_day AND _last_day"
    )
    return df.join(broadcast(config_by_year), join_condition, how).drop(
        "_year", "_first_day", "_last_day"
    )


def get_config_by_date(
    bars: DataFrame, weights: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Return each trading date with its bar count and the weights and bounds in effect, if any."""
    trading_days = aggregate_by(bars, ["date"], n_bars="count(*)")
    trading_days = with_effective_config(
        trading_days,
        weights,
        ("effective_from AS weights_from", *WEIGHT_COLUMNS),
        "left",
    )
    return with_effective_config(
        trading_days, bounds, ("effective_from AS bounds_from", *BOUND_COLUMNS), "left"
    )
