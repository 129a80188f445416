"""Cleaning operators: blank rows, copies, gap filling, null profiles.

Every operator here is written so that a single hot key (a group of copies
holding a large share of the table) never lands in one task as a whole:
copies are collapsed with aggregates, which Spark combines map-side before
the shuffle, instead of numbering them with a window over the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def all_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def drop_blank_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose ``cols`` are all NULL (``dropna(how='all')`` on those columns)."""
    return df.filter(~all_null(cols))


def rows_with_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where at least one of ``cols`` is NULL; empty text is not NULL."""
    return df.filter(any_null(cols))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.na.drop(how="any")


def keep_first_copy(df: DataFrame, value_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Rows equal in ``value_cols`` (NULLs equal) keep only the first by ``order_cols``.

    The kept row is fully described by its values and the smallest order key,
    so one aggregate gives the answer: ``min(struct(order_cols))`` per group.
    The aggregate is partial, so a group of a million copies is reduced on
    the map side and never shuffled whole.
    """
    first = F.min(F.struct(*order_cols)).alias("_first")
    other = [c for c in df.columns if c not in value_cols and c not in order_cols]
    if other:
        raise ValueError(f"columns neither values nor order: {other}")
    out = df.groupBy(*value_cols).agg(first)
    return out.select(*[F.col(f"_first.{c}").alias(c) for c in order_cols], *value_cols).select(*df.columns)


def keep_lowest_per_key(df: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Among rows equal in ``key_cols`` (NULLs equal) keep the one with the lowest ``id_col``.

    ``id_col`` must be unique.  The lowest ids are found with a partial
    aggregate, then the rows are kept with a semi join on the unique id, so
    neither step concentrates a hot key in one task.
    """
    firsts = df.groupBy(*key_cols).agg(F.min(id_col).alias(id_col)).select(id_col)
    return df.join(firsts, on=id_col, how="left_semi")


def fill_from_siblings(df: DataFrame, key_col: str, id_col: str, value_col: str) -> tuple[DataFrame, Column]:
    """Fill NULL ``value_col`` from the other rows of the same ``key_col``.

    The donor is the non-null value of the sibling with the lowest ``id_col``
    (a row with a NULL value is never its own donor).  Donors are one
    aggregate per key; only rows that need a value are joined to them, the
    rest pass through without a shuffle.  Returns the filled frame and a
    boolean column expression naming rows that were filled (``_filled``).
    """
    donors = (
        df.filter(F.col(value_col).isNotNull() & F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min_by(value_col, id_col).alias("_donor"))
    )
    present = df.filter(F.col(value_col).isNotNull()).withColumn("_filled", F.lit(False))
    missing = (
        df.filter(F.col(value_col).isNull())
        .join(donors, on=key_col, how="left")
        .withColumn(value_col, F.col("_donor"))
        .withColumn("_filled", F.col("_donor").isNotNull())
        .drop("_donor")
    )
    filled = present.unionByName(missing.select(*present.columns))
    return filled, F.col("_filled")


def recode(c: str, mapping: dict[str, str]) -> Column:
    """Replace listed values; anything else (NULL included) passes through unchanged."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(F.col(c) == old, F.lit(new)) if expr is None else expr.when(F.col(c) == old, F.lit(new)))
    return expr.otherwise(F.col(c)) if expr is not None else F.col(c)


def null_profile(df: DataFrame, nan_counts_as_null: bool = True) -> DataFrame:
    """Missing-value count per column in one pass: ``(column_name, null_count)``.

    All counts come from a single aggregate over the table (one scan), and
    are then unpivoted to one row per column in input column order.
    """
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if nan_counts_as_null and isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(field.name))
    counts = df.agg(*exprs)
    stack = F.inline(
        F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("null_count"))
            for i, name in enumerate(df.columns)
        ])
    )
    return counts.select(stack).select("column_name", "null_count", "position")
