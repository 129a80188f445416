"""Items that follow each other from step to step, counted by how many sequences have them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage


def frequent_runs(steps: DataFrame, least: int) -> DataFrame:
    """``(items, owner_count)``: every run of two or more items that at least ``least`` owners have.

    ``steps`` has ``owner``, ``step`` (whole numbers that follow each other) and ``item``; a step may hold several items.  An owner has
    a run if steps that directly follow each other hold its items in turn.  Runs grow by one item a round, and only where both
    the run less its last item and the run less its first are frequent, so rare ones are never extended.

    Places hold numbers of runs instead of their items.  ``left`` is the run less its last item and ``right`` the run less its first.
    """
    steps = cut_lineage(steps.select("owner", "step", "item").distinct())
    names = cut_lineage(steps.select("item").distinct().select(F.monotonically_increasing_id().alias("run"), F.array("item").alias("items")))
    numbered = steps.join(names, F.array("item") == F.col("items")).select("owner", "step", "run")
    places = cut_lineage(numbered).withColumns({"left": F.lit(-1).cast("long"), "right": F.lit(-1).cast("long")})
    found: list[DataFrame] = []
    while True:
        before = places.select("owner", (F.col("step") + 1).alias("step"), F.col("right").alias("shared"), F.col("run").alias("left"))
        after = places.select("owner", "step", F.col("left").alias("shared"), F.col("run").alias("right"))
        longer = cut_lineage(before.join(after, ["owner", "step", "shared"]).drop("shared"))
        counts = longer.select("owner", "left", "right").distinct().groupBy("left", "right").agg(F.count(F.lit(1)).alias("owner_count"))
        frequent = counts.filter(F.col("owner_count") >= least).withColumn("run", F.monotonically_increasing_id())
        first, last = names.toDF("left", "items"), names.select(F.col("run").alias("right"), F.element_at("items", -1).alias("last"))
        frequent = frequent.join(first, "left").join(last, "right").withColumn("items", F.array_append("items", F.col("last"))).drop("last")
        frequent = cut_lineage(frequent)
        if found and frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(frequent.select("items", "owner_count"))
        names = frequent.select("run", "items")
        places = longer.join(frequent.select("left", "right", "run"), ["left", "right"])
