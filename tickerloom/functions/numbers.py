"""SQL expressions for safe arithmetic on dirty price data and for number formatting in reports."""

# Scores are rounded before they are bucketed or ranked, so that floating-point noise cannot move
# a value across a threshold or break a true tie.
SCORE_DECIMALS = 10

# Enough optional digits to print any double in full.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def clamp_to_unit(value: str) -> str:
    """Clamp the value to [0, 1], treating null as 0."""
    return f"least(greatest({value}, 0D), 1D)"


def round_score(value: str) -> str:
    return f"round({value}, {SCORE_DECIMALS})"


def relative_change(value: str, base: str) -> str:
    """Compute ``value / base - 1``; null if ``base`` is zero."""
    return f"(try_divide({value}, {base}) - 1)"


def price_return(price: str, base: str) -> str:
    """Compute ``price / base - 1``; null unless both are positive."""
    return f"CASE WHEN {price} > 0 AND {base} > 0 THEN {price} / {base} - 1 END"


def is_above_average(price: str, average: str) -> str:
    """Check that ``price`` is strictly above ``average``, tolerating rounding error from averaging equal prices."""
    return f"({price} - {average} > 1e-13 * abs({average}))"


def correlation(x: str, y: str, min_samples: int) -> str:
    """Build a Pearson correlation aggregate.

    The result is exactly 0 if ``y`` has fewer than ``min_samples`` non-null values or either input is constant.
    Constant inputs are detected by comparing min and max, because their variance can be slightly above zero
    after partial aggregates are merged, which would make the ratio arbitrary.
    """
    return f"""
        CASE WHEN count({y}) >= {min_samples} AND min({x}) < max({x}) AND min({y}) < max({y})
             THEN coalesce(try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), 0D)
             ELSE 0D END"""


def format_two_decimals(value: str) -> str:
    """Format with exactly two decimal places, rounding half away from zero; null becomes '0.00'."""
    return f"format_number(round(round(coalesce({value}, 0D), 6), 2), '0.00')"


def format_plain_decimal(value: str) -> str:
    """Format as the shortest decimal with no exponent or trailing zeros (e.g. 1250, 97.5); null becomes 'null'."""
    return f"coalesce(format_number({value} + 0D, '{_FULL_PRECISION_FORMAT}'), 'null')"
