"""Window-style operators that stay bounded per task.

``running_sum`` splits each series into coarse buckets of its order column
(months of a daily panel, for example): the cumulative sum is taken inside
each (series, bucket) window, and the totals of earlier buckets, a table
with one row per series and bucket, are added back.  A single long series
therefore spreads over as many tasks as it has buckets.

``latest_per_key`` picks the newest version of each key with a ``max`` over
a struct, an aggregate Spark combines map-side, instead of a window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Cumulative sum of ``value_col`` per series, ordered by ``order_col``.

    The frame is RANGE-based: rows with equal ``order_col`` share a total.
    The total is NULL until the first non-null value and then carries across
    NULL rows.  ``bucket`` must be a non-decreasing function of
    ``order_col``; when given, the work is split per (series, bucket).
    """
    if bucket is None:
        w = Window.partitionBy(*partition_cols).orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out_col, F.sum(value_col).over(w))

    b = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*partition_cols, "_bucket").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, 0
    )
    b = b.withColumn("_within", F.sum(value_col).over(inside))
    totals = b.groupBy(*partition_cols, "_bucket").agg(F.sum(value_col).alias("_bucket_total"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in partition_cols],
        F.col("_bucket").alias("_o_bucket"),
        F.sum("_bucket_total").over(earlier).alias("_before"),
    )
    cond = reduce(
        lambda x, y: x & y,
        [b[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_cols] + [b["_bucket"] == offsets["_o_bucket"]],
    )
    joined = b.join(offsets, on=cond, how="left")
    total = F.when(
        F.col("_within").isNull() & F.col("_before").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0)))
    return joined.withColumn(out_col, total.cast(df.schema[value_col].dataType)).select(*df.columns, out_col)


def month_bucket(c: str) -> Column:
    """Months since year 0 of a timestamp: a coarse, order-preserving bucket for daily series."""
    return F.year(c) * 12 + F.month(c)


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order_cols`` (NULL lowest), all fields kept.

    Remaining ties are broken by the other columns, so the result does not
    depend on input order and re-applying it changes nothing.
    """
    rest = [c for c in df.columns if c not in key_cols and c not in order_cols]
    best = F.max(F.struct(*order_cols, *rest)).alias("_best")
    out = df.groupBy(*key_cols).agg(best)
    return out.select(*key_cols, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest]).select(*df.columns)
