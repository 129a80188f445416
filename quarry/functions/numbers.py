"""Numeric column helpers: strict parsing of numbers held as text, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An optionally signed run of decimal digits, nothing else (no spaces, no point).
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnOrName) -> Column:
    """Text holding a whole number as ``bigint``; any other text (or overflow) is NULL.

    Text counts must be compared as numbers: as text, ``'999'`` sorts above
    ``'1000'``.
    """
    c = col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def is_bad_whole_number(c: ColumnOrName) -> Column:
    """True where text is present but is not a whole number."""
    c = col(c)
    return c.isNotNull() & whole_number(c).isNull()


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` in double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Row-level percentage ``numerator / denominator * 100``; NULL on a zero divisor."""
    return ratio(numerator, denominator) * F.lit(100.0)


def per_thousand(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator * 1000 / denominator`` in double, NULL on a zero divisor."""
    return F.try_divide(col(numerator).cast("double") * F.lit(1000.0), col(denominator).cast("double"))


def truncate_to_long(c: ColumnOrName) -> Column:
    """A floating value as ``bigint``, truncated toward zero (NULL and NaN stay NULL)."""
    c = col(c)
    return F.when(~F.isnan(c), c.try_cast("bigint"))


def exact_sum(c: ColumnOrName, scale: int = 10) -> Column:
    """Sum of a double column accumulated as a decimal, returned as double.

    Floating-point addition depends on the order rows arrive in, which
    differs from run to run on a cluster; a decimal accumulator makes money
    totals exact to ``scale`` places and identical on every run.
    """
    return F.sum(col(c).cast(f"decimal(38,{scale})")).cast("double")
