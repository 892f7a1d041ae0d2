"""Exact decimal arithmetic with HALF_UP rounding (ties round away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantlytics.functions.columns import ColumnOrName, as_column

SUM_DECIMAL_TYPE = "decimal(38,4)"
"""Result type for sums of amounts or minutes."""


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum amounts or minutes exactly, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value)).cast(SUM_DECIMAL_TYPE)


def round_to_decimal(value: ColumnOrName, scale: int, precision: int = 18) -> Column:
    """Round the value and cast it to ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def as_money(amount: ColumnOrName) -> Column:
    """Round a monetary amount to two decimal places for reporting."""
    return round_to_decimal(amount, 2, precision=28)


def divide_and_round(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    """Divide high-precision decimals without double rounding; a zero divisor yields null.

    Spark keeps only six decimal places of such a quotient, so 0.0049996 would round to 0.005000 and
    then to 0.01. Subtracting the remainder first truncates it to ``scale + 1`` places instead.
    """
    multiplier = 10 ** (scale + 1)
    scaled_dividend = as_column(dividend) * multiplier
    truncated = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, as_column(divisor)), divisor
    )
    return F.round(truncated / multiplier, scale)
