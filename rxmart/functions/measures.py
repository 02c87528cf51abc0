"""Expressions over sales measures: quarters, exact money sums and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Money is carried as whole cents (a long) through every partial sum, so totals
# are exact and do not depend on partitioning; a total becomes a double only in
# the output, as cents / 100, the double nearest to the exact two-decimal sum.


def exact_dollars(c: Column | str) -> Column:
    """A two-decimal money value as exact whole cents (rounded half-up)."""
    return F.round(_col(c) * F.lit(100)).cast("long")


def sum_dollars(c: Column | str) -> Column:
    """Exact sum of money values in cents (NULL when every value is NULL)."""
    return F.sum(exact_dollars(c))


def dollars_to_double(cents: Column | str) -> Column:
    """An exact cents total as dollars in double."""
    return _col(cents) / F.lit(100.0)


def month_to_quarter(c: Column | str) -> Column:
    """'Q1' for months 1-3 up to 'Q4' for 10-12; NULL otherwise."""
    m = _col(c)
    return (F.when(m.between(1, 3), F.lit("Q1"))
            .when(m.between(4, 6), F.lit("Q2"))
            .when(m.between(7, 9), F.lit("Q3"))
            .when(m.between(10, 12), F.lit("Q4")))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Share of ``part`` in ``total`` as a percentage rounded half-up to two places.

    The division runs first, in double, then the result is scaled by 100
    (23 of 160 gives 14.37). NULL when either side is NULL or the total is 0.
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.round(ratio * F.lit(100.0), 2)
