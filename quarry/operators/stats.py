"""Statistics as aggregates: correlations, least-squares fits, bands, histograms, quartiles, densities.

Where the analyses draw a chart, these operators compute the numbers behind
it.  Moments are taken with Spark's ``regr_*`` aggregates, which are
numerically stable (they merge central moments rather than raw power sums)
and only use rows where both values are present.  A constant column gives a
NULL correlation instead of an error, through ``try_divide``.  The correlations
of all columns of a table come from one matrix of sums per task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_positions


def _c(name: str) -> Column:
    return F.col(f"`{name}`").cast("double")


def _moments(x: str, y: str, tag: str) -> list[Column]:
    """Aggregates over rows where both ``x`` and ``y`` are present."""
    return [
        F.regr_count(_c(y), _c(x)).alias(f"{tag}_n"),
        F.regr_sxx(_c(y), _c(x)).alias(f"{tag}_sxx"),
        F.regr_syy(_c(y), _c(x)).alias(f"{tag}_syy"),
        F.regr_sxy(_c(y), _c(x)).alias(f"{tag}_sxy"),
        F.regr_avgx(_c(y), _c(x)).alias(f"{tag}_mx"),
        F.regr_avgy(_c(y), _c(x)).alias(f"{tag}_my"),
    ]


def _pearson(tag: str) -> Column:
    n, sxx, syy, sxy = (F.col(f"{tag}_{k}") for k in ("n", "sxx", "syy", "sxy"))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), r)


def pearson_pairs(
    df: DataFrame,
    pairs: list[tuple[str, str]],
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Pearson r and pair count for each ``(x, y)`` pair, per group, in one pass.

    Each row is unpivoted into one ``(col_a, col_b, x, y)`` row per pair and
    the moments are aggregated per (group, pair).  The aggregate is partial,
    so every task sends at most one row per (group, pair) to the shuffle;
    compared with one wide aggregate of 6 × pairs expressions, the
    generated code stays small and fast.  Returns
    ``(*group_cols, col_a, col_b, r, n)``; r is NULL when fewer than two rows
    have both values or either value is constant over them.
    """
    group_cols = group_cols or []
    long = df.select(
        *group_cols,
        F.inline(F.array(*[
            F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), _c(x).alias("_x"), _c(y).alias("_y"))
            for x, y in pairs
        ])),
    )
    moments = long.groupBy(*group_cols, "col_a", "col_b").agg(
        F.regr_count("_y", "_x").alias("m_n"),
        F.regr_sxx("_y", "_x").alias("m_sxx"),
        F.regr_syy("_y", "_x").alias("m_syy"),
        F.regr_sxy("_y", "_x").alias("m_sxy"),
    )
    return moments.select(*group_cols, "col_a", "col_b", _pearson("m").alias("r"), F.col("m_n").cast("long").alias("n"))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every pair ``col_a <= col_b`` of ``cols`` by name, and ``n``, the rows where both are present.

    Each task adds its rows up in one matrix, which Spark merges: products of values, of values with the other
    column's presence, and so on.  So a row is never multiplied by the number of pairs, and what reaches the driver
    has nine numbers per pair, whatever the table.  Values are taken from their column's mean, which keeps the
    sums small.  r is NULL for fewer than two rows or a column that is constant over them.
    """
    cols = sorted(cols)
    means = df.agg(*[F.avg(_c(c)) for c in cols]).first()
    shifted = [_c(c) - F.lit(m or 0.0) for c, m in zip(cols, means, strict=True)]
    values = [F.coalesce(x, F.lit(0.0)) for x in shifted]
    present = [x.isNotNull().cast("double") for x in shifted]
    k = len(cols)
    # A row of zeros adds nothing to the sums, but a matrix without rows has none.
    rows = df.select(F.array(*values, *[x * x for x in values], *present).alias("row"))
    rows = rows.union(df.sparkSession.range(1).select(F.array_repeat(F.lit(0.0), 3 * k)))
    rows = rows.select(array_to_vector("row").alias("row"))
    sums = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "row"), numCols=3 * k).computeGramianMatrix().toArray()
    x, square, there = (slice(n * k, n * k + k) for n in range(3))
    n = sums[there, there]
    with np.errstate(all="ignore"):
        sxx = sums[square, there] - sums[x, there] ** 2 / n
        sxy = sums[x, x] - sums[x, there] * sums[x, there].T / n
        # What rounding leaves of a constant column's squares is no variation.
        varies = (n >= 2) & (sxx > 1e-12 * sums[square, there])
        r = np.where(varies & varies.T, sxy / np.sqrt(sxx * sxx.T), np.nan)
    found = [
        (a, b, None if np.isnan(r[i, j]) else 1.0 if i == j else float(r[i, j]), round(n[i, j]))
        for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j
    ]
    return df.sparkSession.createDataFrame(found, "col_a string, col_b string, r double, n long")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every ordered pair of ``cols`` (diagonal included) with Pearson r, in long form."""
    upper = correlations(df, cols).drop("n")
    lower = upper.filter(F.col("col_a") != F.col("col_b")).select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def ranked_pairs(matrix: DataFrame) -> DataFrame:
    """Each distinct pair once (``col_a < col_b``) with r and |r|, strongest first."""
    return (
        matrix.filter(F.col("col_a") < F.col("col_b"))
        .withColumn("abs_r", F.abs("r"))
        .orderBy(F.col("abs_r").desc_nulls_last(), "col_a", "col_b")
    )


def linear_fit(df: DataFrame, x: str, y: str, group_cols: list[str] | None = None) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` with r², n, mean x, Sxx, SSE and x range.

    Only rows where both values are present count.  Slope, intercept and r²
    are NULL when x is constant or n < 2 (r² also when y is constant).
    """
    group_cols = group_cols or []
    both = F.col(f"`{x}`").isNotNull() & F.col(f"`{y}`").isNotNull()
    aggs = _moments(x, y, "f") + [
        F.min(F.when(both, _c(x))).alias("x_min"),
        F.max(F.when(both, _c(x))).alias("x_max"),
    ]
    g = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    n, sxx, syy, sxy, mx, my = (F.col(f"f_{k}") for k in ("n", "sxx", "syy", "sxy", "mx", "my"))
    ok = (n >= 2) & (sxx > 0)
    slope = F.when(ok, F.try_divide(sxy, sxx))
    r = _pearson("f")
    return g.select(
        *group_cols,
        slope.alias("slope"),
        F.when(ok, my - slope * mx).alias("intercept"),
        (r * r).alias("r2"),
        n.cast("long").alias("n"),
        mx.alias("mean_x"),
        sxx.alias("sxx"),
        # Residual sum of squares of the fitted line: Syy - Sxy² / Sxx.
        F.when(ok, syy - F.try_divide(sxy * sxy, sxx)).alias("sse"),
        "x_min",
        "x_max",
    )


def fit_band(df: DataFrame, x: str, y: str, points: int = 100, z: float = 1.96) -> DataFrame:
    """A confidence band ``fit ∓ z·s·sqrt(1/n + (x−x̄)²/Sxx)`` on ``points`` evenly spaced x values.

    ``s² = SSE/(n − 2)``; the x values span the fitted rows' range.  Returns
    ``(point_index, x, fit, lower, upper)``; empty when n < 3 or the slope is
    undefined.  Everything comes from one aggregate row expanded to the grid.
    """
    fit = linear_fit(df, x, y).filter((F.col("n") >= 3) & F.col("slope").isNotNull())
    steps = max(points - 1, 1)
    grid = fit.select("*", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index", "_k")).drop("_k")
    xk = F.col("x_min") + F.col("point_index") * (F.col("x_max") - F.col("x_min")) / F.lit(float(steps))
    s = F.sqrt(F.col("sse") / (F.col("n") - 2))
    half = F.lit(z) * s * F.sqrt(F.lit(1.0) / F.col("n") + F.pow(F.col("_x") - F.col("mean_x"), 2) / F.col("sxx"))
    return (
        grid.withColumn("_x", xk)
        .withColumn("_fit", F.col("intercept") + F.col("slope") * F.col("_x"))
        .select(
            F.col("point_index").cast("int").alias("point_index"),
            F.col("_x").alias("x"),
            F.col("_fit").alias("fit"),
            (F.col("_fit") - half).alias("lower"),
            (F.col("_fit") + half).alias("upper"),
        )
    )


def shared_bins(df: DataFrame, value_col: str, width: float, group_col: str) -> DataFrame:
    """Counts per group in bins of ``width`` that all groups share.

    Bins start at the overall minimum; the last bin is closed, so the maximum
    falls in it.  Returns ``(group_col, bin_start, bin_end, count)`` for
    bins holding at least one value.
    """
    kept = df.filter(F.col(value_col).isNotNull())
    lo = kept.agg(F.min(value_col)).scalar()
    hi = kept.agg(F.max(value_col)).scalar()
    last = F.greatest(F.lit(1), F.ceil((hi - lo) / F.lit(float(width)))) - 1
    b = F.least(F.floor((F.col(value_col) - lo) / F.lit(float(width))), last).cast("long")
    counted = kept.groupBy(group_col, b.alias("_bin")).agg(F.count(F.lit(1)).alias("video_count"))
    start = lo + F.col("_bin") * F.lit(float(width))
    return counted.select(
        group_col,
        start.cast("double").alias("bin_start"),
        (start + F.lit(float(width))).cast("double").alias("bin_end"),
        "video_count",
    )


def _value_counts(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """How often each group holds each value: ``_g``, ``_v`` (double) and ``_times``; missing values are left out."""
    kept = df.filter(F.col(value_col).isNotNull())
    return kept.groupBy(F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_times")
    )


def _same_group() -> Column:
    return F.col("_g").eqNullSafe(F.col("_group"))


def quartiles(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Exact quartiles (linear interpolation) and 1.5·IQR whiskers per group; a NULL group is one too.

    Quantile p of n sorted values sits at h = (n − 1)p from 0 and interpolates
    between the values at floor(h) and ceil(h).  Equal values are counted
    first and ranked as one row, so neither a group nor a value that
    holds a third of all rows has to fit one task.
    """
    ranked = ordered_positions(_value_counts(df, value_col, group_col), ["_g"], [F.col("_v").asc()], weight_col="_times")
    sizes = ranked.groupBy(F.col("_g").alias("_group")).agg(
        F.sum("_times").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max")
    )

    def quantile(p: float) -> Column:
        h = F.lit(p) * (F.col("n") - 1)
        low, high = (F.max(F.when(F.col("_weight_before") <= place, F.col("_v"))) for place in (F.floor(h), F.ceil(h)))
        return low + (h - F.floor(h)) * (high - low)

    found = ranked.join(sizes, _same_group()).groupBy("_group", "n", "min", "max").agg(
        quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")
    )
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    columns = ["n", "min", "q1", "median", "q3", "max"]
    return ranked.join(found, _same_group()).groupBy(F.col("_group").alias(group_col), *columns).agg(
        F.min(F.when(F.col("_v") >= F.col("q1") - reach, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("q3") + reach, F.col("_v"))).alias("whisker_high"),
    )


def approx_quartiles(df: DataFrame, value_col: str, group_col: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch: rank error at most ``1/accuracy`` of n.

    Memory per group is bounded by the sketch size, not the group size.
    """
    v = F.col(value_col).cast("double")
    kept = df.filter(F.col(value_col).isNotNull())
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return kept.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), qs.alias("_q"), F.max(v).alias("max")
    ).select(
        group_col, "n", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    )


def gaussian_density(df: DataFrame, value_col: str, group_col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced values; a NULL group is one too.

    Bandwidth ``h = s·n^(-1/5)`` (sample standard deviation s); the grid
    spans ``[min − 2h, max + 2h]``.  Groups with n < 2 or no spread are
    omitted.  Each distinct value is joined to its group's grid (``points`` rows per
    value) and the kernel terms, weighted by how often the value occurs, are summed per grid
    point, so work is split across tasks by value rather than gathered per group.
    """
    v = F.col(value_col).cast("double")
    params = df.filter(F.col(value_col).isNotNull()).groupBy(F.col(group_col).alias("_group")).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_lo"), F.max(v).alias("_hi")
    ).filter((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    low, high = F.col("_lo") - 2 * F.col("_h"), F.col("_hi") + 2 * F.col("_h")
    grid = params.withColumn("_h", h).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")
    ).select("_group", "_n", "_h", "point_index", (low + F.col("point_index") * (high - low) / F.lit(float(max(points - 1, 1)))).alias("view_value"))
    kernel = F.exp(-0.5 * F.pow((F.col("view_value") - F.col("_v")) / F.col("_h"), 2))
    terms = _value_counts(df, value_col, group_col).join(grid, _same_group())
    summed = terms.groupBy("_group", "point_index", "view_value", "_n", "_h").agg(F.sum(F.col("_times") * kernel).alias("_sum"))
    return summed.select(
        F.col("_group").alias(group_col),
        "point_index",
        "view_value",
        (F.lit(1.0 / math.sqrt(2 * math.pi)) * F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def grid_counts(points: DataFrame, plot: list[str], group: str, cells: int = 100) -> DataFrame:
    """Counts of ``points`` (``x``, ``y``: double) on a grid of ``cells`` by ``cells`` per plot, shared by its groups.

    A grid spans all points of its plot.  A point without one of the values is left out; the largest
    value falls in the last cell, and a measure with one value has cell 0 only.
    """
    points = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    spans = points.groupBy(*plot).agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("x", "y") for f in (F.min, F.max)])

    def cell(c: str) -> Column:
        width = F.col(f"{c}_max") - F.col(f"{c}_min")
        place = F.floor(F.lit(float(cells)) * (F.col(c) - F.col(f"{c}_min")) / F.nullif(width, F.lit(0.0)))
        return F.coalesce(F.least(place, F.lit(cells - 1)), F.lit(0)).cast("int").alias(f"{c}_cell")

    def start(c: str) -> Column:
        width = F.col(f"{c}_max") - F.col(f"{c}_min")
        return (F.col(f"{c}_min") + F.col(f"{c}_cell") * width / F.lit(float(cells))).alias(f"{c}_start")

    placed = points.join(spans, plot).select(*plot, group, cell("x"), cell("y"))
    counts = placed.groupBy(*plot, group, "x_cell", "y_cell").agg(F.count(F.lit(1)).alias("point_count"))
    return counts.join(spans, plot).select(*plot, group, "x_cell", "y_cell", start("x"), start("y"), "point_count")


def counts_over_domain(counts: DataFrame, key_col: str, count_col: str, domain: list[str], position_col: str) -> DataFrame:
    """Align counts to a fixed ordered list of keys; keys without a count get NULL."""
    spark = counts.sparkSession
    dom = spark.createDataFrame([(k, i + 1) for i, k in enumerate(domain)], f"{key_col} string, {position_col} int")
    # The domain is a fixed, short list (its size is the parameter), so it is broadcast.
    return F.broadcast(dom).join(counts, key_col, "left").select(key_col, position_col, count_col)
