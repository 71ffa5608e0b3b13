"""Means, standard deviations and z-scores of monetary amounts, from exact integer moments.

In floating point a constant series gets a tiny standard deviation and hence a huge z-score, and a
z-score of exactly 1.995 can round either way. Both could decide whether a store is investigated,
so sums use integer pence and stay exact until the final step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, signum, sqrt, struct, try_divide, try_mod

from storelens.functions.money import (
    decimal_literal,
    zero_if_null,
    to_pence,
    to_pounds,
    ratio,
    integer_divide,
)

_INTEGER_DECIMAL = "decimal(38,0)"


def moments_over(
    amount: Column | str, window: WindowSpec, without: WindowSpec | None = None
) -> Column:
    """Return a struct of the count, sum and sum of squares of the non-null amounts in a window.

    ``without`` is a subframe of the window to subtract. Spark recomputes a sliding frame for every
    row but updates an expanding frame incrementally, so subtracting one expanding frame from
    another is cheaper.
    """

    def apply_window(aggregate: Column) -> Column:
        total = aggregate.over(window)
        return (
            total if without is None else total - zero_if_null(aggregate.over(without))
        )

    pence = to_pence(amount)
    return struct(
        apply_window(F.count(pence)).alias("count"),
        apply_window(F.sum(pence)).alias("total"),
        apply_window(F.sum(pence.cast(_INTEGER_DECIMAL) * pence)).alias("squares"),
    )


@dataclass(frozen=True)
class Baseline:
    """Sample or population statistics derived from a ``moments_over`` column."""

    moments: Column
    sample: bool

    @property
    def count(self) -> Column:
        """The number of non-null amounts."""
        return self.moments["count"]

    @property
    def mean(self) -> Column:
        """The mean in decimal pounds."""
        return ratio(to_pounds(self.moments["total"]), self.count)

    @property
    def stddev(self) -> Column:
        """The standard deviation in pounds; exactly 0 if all amounts are equal."""
        return (
            sqrt(try_divide(self._scatter.cast("double"), self.count * self._freedom))
            / 100
        )

    def z_score(self, amount: Column | str) -> Column:
        """Return the z-score of an amount, or null if the baseline has zero variance."""
        return try_divide(
            self._excess(amount).cast("double"), self.stddev * self.count * 100
        )

    def rounded_z_score(self, amount: Column | str) -> Column:
        """Return ``z_score`` rounded to two decimal places, half away from zero, exact on ties.

        The square of z is a ratio of integers, so floor(200 * |z|) can be computed as an integer
        square root.
        """
        scaled_deviation = self._excess(amount)
        dividend = scaled_deviation * scaled_deviation * self._freedom * 200**2
        divisor = self._scatter * self.count
        scaled_z_squared = try_divide(dividend - try_mod(dividend, divisor), divisor)
        hundredths = integer_divide(floor(sqrt(scaled_z_squared)) + 1, 2)
        return (
            signum(scaled_deviation).cast("long") * hundredths * decimal_literal(0.01)
        )

    @property
    def _freedom(self) -> Column:
        return self.count - int(self.sample)

    @property
    def _scatter(self) -> Column:
        """The sum of squared deviations, multiplied by the count."""
        total = self.moments["total"]
        return (
            self.moments["squares"] * self.count - total.cast(_INTEGER_DECIMAL) * total
        )

    def _excess(self, amount: Column | str) -> Column:
        """Return the amount's deviation from the mean, multiplied by the count."""
        return (
            to_pence(amount).cast(_INTEGER_DECIMAL) * self.count - self.moments["total"]
        )
