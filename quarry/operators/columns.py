"""Columns computed once per row.

Catalyst pushes filters below projections by substituting the projected
expressions, so a filter on a costly derived column (a parsed JSON body, a
parsed date) evaluates the costly expression again.  A value that comes out
of a generator is a column in its own right, and filters on it stay above
the generator: computing costly values through a one-element ``inline``
makes every row compute them exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, exprs: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``df``'s columns (or ``keep``) plus each of ``exprs``, evaluated exactly once per row."""
    once = F.inline(F.array(F.struct(*[e.alias(name) for name, e in exprs.items()])))
    return df.select(*(keep if keep is not None else df.columns), once)
