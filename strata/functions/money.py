"""Exact money arithmetic.

Amounts are stored as doubles but summed as decimals, so that totals and their half-up rounding
do not depend on the order in which partial sums are combined across partitions.  A double
converts to a decimal through its shortest decimal representation, so 153.79 becomes exactly
153.790000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"


def exact(c: Column) -> Column:
    """The amount as an exact decimal."""
    return c.cast(MONEY)


def exact_sum(c: Column) -> Column:
    """Exact decimal sum of an amount column; NULL when there are no rows."""
    return F.sum(exact(c))


def round2(c: Column) -> Column:
    """Round an exact decimal half up to 2 places and return a double."""
    return F.round(c, 2).cast("double")


def ratio2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to 2 places; 0.0 for a zero or NULL divisor."""
    return F.coalesce(round2(F.try_divide(numerator, denominator.cast("decimal(20,0)"))), F.lit(0.0))


def money_or_zero(c: Column) -> Column:
    """A rounded exact sum, 0.0 when the sum is NULL (no rows)."""
    return F.coalesce(round2(c), F.lit(0.0))
