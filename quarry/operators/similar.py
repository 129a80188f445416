"""Texts within a few edits of each other, found by the rare pieces they must share.

An edit changes at most as many runs of ``size`` characters as the run is long.  So two texts within ``edits``
edits miss at most ``edits * size`` of each other's runs, and of the ``edits * size + 1`` rarest runs
of each, one at least is shared.  Only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands in for the rare runs that a very short text lacks.
SHORT = ""


def rare_runs(texts: DataFrame, column: str, edits: int, size: int) -> DataFrame:
    """``(column, runs, bits)``: the runs of each distinct text of ``column`` by which texts within ``edits`` edits are found.

    Each run of a text, rare or not, sets one of 64 ``bits``, so an edit changes ``2 * size`` of them at most.
    """
    padding = "\u0000" * (size - 1)
    padded = F.concat(F.lit(padding), F.col(column), F.lit(padding))
    starts = F.sequence(F.lit(1), F.length(column) + size - 1)
    runs = texts.select(column).distinct().select(
        column, F.explode(F.array_distinct(F.transform(starts, lambda k: F.substring(padded, k, F.lit(size))))).alias("run")
    )
    rarity = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("run"), F.lit(64)))
    ordered = runs.join(rarity, "run").groupBy(column).agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("all"), F.bit_or(bit).alias("bits"))
    needed = edits * size
    rarest = F.slice(F.col("all.run"), 1, needed + 1)
    return ordered.select(column, F.when(F.size("all") > needed, rarest).otherwise(F.array_append(rarest, F.lit(SHORT))).alias("runs"), "bits")


def similar_pairs(rows: DataFrame, columns: list[str], edits: int, size: int = 3, near: tuple[str, int] | None = None) -> DataFrame:
    """Pairs ``(a, b)`` of ids, ``a < b``, of ``rows`` (``id`` and ``columns``) whose texts are within ``edits`` edits in each column.

    A pair is compared if it shares a rare run in every column, so a text that many rows have in one
    column doesn't bring them together.  ``near`` names a column of whole numbers and by how much they may differ;
    rows further apart never meet.
    """
    keyed = rows
    for k, column in enumerate(columns):
        keyed = keyed.join(rare_runs(rows, column, edits, size).withColumnsRenamed({"runs": f"runs{k}", "bits": f"bits{k}"}), column)
    place, reach = (F.col(near[0]), near[1]) if near else (F.lit(0), 0)
    # Of two numbers within reach, the larger also stands in the stretch that holds the smaller one.
    stretch = lambda value: F.floor(value / (8 * (reach + 1)))
    keyed = keyed.withColumns({"place": place, "stretch": F.array_distinct(F.array(stretch(place), stretch(place - reach)))})
    met = ["stretch", *[f"runs{k}" for k in range(len(columns))]]
    for name in met:
        keyed = keyed.withColumn(name, F.explode(name))
    seen = F.struct("id", "place", *[f"bits{k}" for k in range(len(columns))])
    keys = keyed.select(F.xxhash64(*met).alias("key"), seen.alias("row"))
    a, b = F.col("a"), F.col("b")
    alike = (a["id"] < b["id"]) & (F.abs(a["place"] - b["place"]) <= reach)
    for k in range(len(columns)):
        alike &= F.bit_count(a[f"bits{k}"].bitwiseXOR(b[f"bits{k}"])) <= 2 * size * edits
    # Each row has stood for one until here and stands for dozens now, so sizes known by then mislead: no side is to be broadcast.
    keys = keys.hint("merge")
    pairs = keys.toDF("key", "a").join(keys.toDF("key", "b"), "key").filter(alike).select("a.id", "b.id").toDF("a", "b").distinct()
    texts = F.struct(*columns)
    compared = pairs.join(rows.select(F.col("id").alias("a"), texts.alias("x")), "a").join(rows.select(F.col("id").alias("b"), texts.alias("y")), "b")
    for column in columns:
        compared = compared.filter(F.levenshtein(f"x.{column}", f"y.{column}", edits) >= 0)
    return compared.select("a", "b")
