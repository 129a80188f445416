"""Ranks and positions over whole tables without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one
task.  Here ranks are computed the way a sorted distributed scan would:

1. range-partition the rows by (group, order) so each partition holds a
   contiguous slice of the order and partition ids follow it;
2. number rows inside each slice with a window partitioned by the slice;
3. add, per group, the sizes of the earlier slices (a tiny table with at
   most one row per slice and group).

Ranking by value first collapses equal values with a partial aggregate, so a
value held by a third of all rows is one row when ranked and is joined back
to its rows through the skew-aware join of adaptive execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _slices(spark_df: DataFrame) -> int:
    return int(spark_df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    weight_col: str | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``_position`` (1-based, in ``order`` within each group) and ``_weight_before``.

    ``_weight_before`` is the sum of ``weight_col`` (1 per row when absent) of
    the rows strictly before this one in its group.  Rows must be distinct in
    (group, order) for positions to be well defined.
    """
    n = num_slices or _slices(df)
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    # Range bounds come from a random sample, so the rows and the slice sizes must read one and the same partitioning.
    ranged = cut_lineage(
        df.withColumn("_w", weight)
        .repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group_cols], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    within = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(within)).withColumn(
        "_local_before",
        F.coalesce(F.sum("_w").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    sizes = local.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_w").alias("_weight")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.col("_slice").alias("_g_slice"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_weight").over(earlier), F.lit(0)).alias("_weight_offset"),
    )
    cond = local["_slice"] == offsets["_g_slice"]
    for c in group_cols:
        cond = cond & local[c].eqNullSafe(offsets[f"_g_{c}"])
    joined = local.join(offsets, on=cond, how="inner")
    return joined.select(
        *df.columns,
        (F.col("_local") + F.col("_row_offset")).alias("_position"),
        (F.col("_local_before") + F.col("_weight_offset")).alias("_weight_before"),
    )


def competition_rank(
    df: DataFrame,
    value_col: str,
    out_col: str,
    descending: bool = True,
    nulls_last: bool = True,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """``out_col`` = 1 + number of rows (of the same group) with a strictly better value.

    Equal values share a rank; NULL values sort last (or first) and share one
    rank like any other value.
    """
    group_cols = group_cols or []
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    c = F.col(value_col)
    order = c.desc_nulls_last() if descending and nulls_last else (
        c.desc_nulls_first() if descending else (c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    )
    ranked = ordered_positions(counts, group_cols, [order], weight_col="_n").select(
        *group_cols, value_col, (F.col("_weight_before") + 1).cast("int").alias(out_col)
    )
    keys = [*group_cols, value_col]
    r = ranked.select(*[F.col(k).alias(f"_k_{k}") for k in keys], out_col)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(r[f"_k_{k}"]) for k in keys])
    return df.join(r, on=cond, how="left").drop(*[f"_k_{k}" for k in keys])


def number_within_groups(df: DataFrame, group_cols: list[str], order_col: str, out_col: str) -> DataFrame:
    """``row_number`` of each row within its group by a unique ``order_col`` (NULL keys group together)."""
    return ordered_positions(df, group_cols, [F.col(order_col).asc()]).withColumnRenamed(
        "_position", out_col
    ).drop("_weight_before").withColumn(out_col, F.col(out_col).cast("int"))
