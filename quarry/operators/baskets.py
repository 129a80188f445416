"""Baskets: products bought together on one order, in line order.

A basket is the lines of one order sorted by a line-order key (file name,
then line number).  Combinations are counted *in basket order*: a pair is
two lines i < j, so (A, B) and (B, A) count apart and a product on two lines
pairs with itself.

Pairs and triples are found with self-joins of the lines on the order id,
keeping line-order key a < b (< c).  Every joined row is one contribution,
and contributions are counted with a partial aggregate right after the
join, so no basket is ever gathered into an array to enumerate its
combinations.  A very long order lands in one join partition, which the
skew handling of adaptive execution splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _before(a: DataFrame, b: DataFrame, order_cols: list[str], pa: str, pb: str) -> Column:
    """Line-order key of side ``pa`` strictly before that of side ``pb`` (lexicographic)."""
    return F.struct(*[a[f"{pa}{c}"] for c in order_cols]) < F.struct(*[b[f"{pb}{c}"] for c in order_cols])


def _side(lines: DataFrame, basket_col: str, item_col: str, order_cols: list[str], prefix: str) -> DataFrame:
    return lines.select(
        F.col(basket_col).alias(f"{prefix}basket"),
        F.col(item_col).alias(f"{prefix}item"),
        *[F.col(c).alias(f"{prefix}{c}") for c in order_cols],
    )


def basket_lines(lines: DataFrame, basket_col: str, min_lines: int = 2, max_lines: int | None = None) -> DataFrame:
    """Lines of baskets with at least ``min_lines`` lines, with ``line_count``; NULL baskets never qualify.

    ``max_lines`` leaves out longer baskets, such as wholesale orders, whose combinations would outnumber all others.

    Sizes come from a partial aggregate joined back on the basket id, not a
    window over the basket, so a huge basket is never buffered in one task.
    """
    keyed = lines.filter(F.col(basket_col).isNotNull())
    sizes = keyed.groupBy(basket_col).agg(F.count(F.lit(1)).alias("line_count")).filter(
        F.col("line_count") >= min_lines
    )
    if max_lines is not None:
        sizes = sizes.filter(F.col("line_count") <= max_lines)
    return keyed.join(sizes, on=basket_col, how="inner")


def baskets(lines: DataFrame, basket_col: str, item_col: str, order_cols: list[str]) -> DataFrame:
    """One row per basket: ``items`` in line order (repeats kept), ``n_lines``, and ``lines`` with ``order_cols`` and item of each line."""
    entries = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.col(item_col))))
    return lines.groupBy(basket_col).agg(entries.alias("_entries")).select(
        basket_col,
        F.transform("_entries", lambda e: e[item_col]).alias("items"),
        F.size("_entries").cast("int").alias("n_lines"),
        F.col("_entries").alias("lines"),
    )


def ordered_pair_counts(lines: DataFrame, basket_col: str, item_col: str, order_cols: list[str]) -> DataFrame:
    """``(first_item, second_item, pair_count)`` over all line pairs i < j of every basket."""
    a = _side(lines, basket_col, item_col, order_cols, "a_")
    b = _side(lines, basket_col, item_col, order_cols, "b_")
    joined = a.join(b, (a["a_basket"] == b["b_basket"]) & _before(a, b, order_cols, "a_", "b_"))
    return joined.groupBy(F.col("a_item").alias("first_item"), F.col("b_item").alias("second_item")).agg(
        F.count(F.lit(1)).alias("pair_count")
    )


def ordered_triple_counts(lines: DataFrame, basket_col: str, item_col: str, order_cols: list[str]) -> DataFrame:
    """``(first_item, second_item, third_item, triple_count)`` over all line triples i < j < k."""
    a = _side(lines, basket_col, item_col, order_cols, "a_")
    b = _side(lines, basket_col, item_col, order_cols, "b_")
    c = _side(lines, basket_col, item_col, order_cols, "c_")
    ab = a.join(b, (a["a_basket"] == b["b_basket"]) & _before(a, b, order_cols, "a_", "b_"))
    abc = ab.join(c, (ab["b_basket"] == c["c_basket"]) & _before(ab, c, order_cols, "b_", "c_"))
    return abc.groupBy(
        F.col("a_item").alias("first_item"), F.col("b_item").alias("second_item"), F.col("c_item").alias("third_item")
    ).agg(F.count(F.lit(1)).alias("triple_count"))


def unordered_pair_counts(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """``(item_a, item_b, basket_count)``: baskets holding both of two distinct items, ``item_a < item_b``.

    Each basket is first reduced to its distinct items, so line order and
    repeats do not matter.
    """
    items = lines.select(F.col(basket_col).alias("_basket"), F.col(item_col).alias("_item")).filter(
        F.col("_item").isNotNull()
    ).distinct()
    a = items.select(F.col("_basket").alias("a_basket"), F.col("_item").alias("item_a"))
    b = items.select(F.col("_basket").alias("b_basket"), F.col("_item").alias("item_b"))
    joined = a.join(b, (a["a_basket"] == b["b_basket"]) & (a["item_a"] < b["item_b"]))
    return joined.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("basket_count"))
