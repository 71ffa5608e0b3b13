"""Exact money arithmetic.

Amounts are summed as pence in a 64-bit integer, which is exact and several times cheaper per row
than a wide decimal. Totals are converted to decimal pounds, and rounding is half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, try_divide

MONEY = "decimal(20,2)"
WIDE_MONEY = "decimal(26,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def decimal_literal(number: float) -> Column:
    """Create a decimal literal, so that a threshold like 0.14 is exact, not the nearest double."""
    return lit(Decimal(str(number)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def to_pence(amount: Column | str) -> Column:
    """Convert pounds to integer pence; exact for two-decimal amounts of up to fifteen digits."""
    return rint(_to_column(amount).cast("double") * 100).cast("long")


def to_pounds(pence: Column | str) -> Column:
    """Convert integer pence to decimal pounds."""
    return (_to_column(pence) * decimal_literal(0.01)).cast(MONEY)


def line_pence() -> Column:
    """Return quantity times unit price in pence, with no adjustment for discounts, tax or returns."""
    return col("quantity") * to_pence("unit_price")


def net_sales() -> Column:
    """Sum the sales line values in pounds; return null if all values are null."""
    return to_pounds(F.sum(line_pence()))


def money_sum(amount: Column | str) -> Column:
    """Sum a money column in pounds; return null if all values are null."""
    return to_pounds(F.sum(to_pence(amount)))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(
    numerator: Column | str, denominator: Column | str, decimal_type: str = MONEY
) -> Column:
    """Divide with enough precision to round or compare exactly; null if ``denominator`` is 0.

    The result has 18 decimal places, or 12 if ``decimal_type`` is ``WIDE_MONEY``.
    """
    return try_divide(
        _to_column(numerator).cast(decimal_type),
        _to_column(denominator).cast(decimal_type),
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``ratio`` as an unrounded percentage."""
    return ratio(_to_column(numerator) * 100, denominator)
