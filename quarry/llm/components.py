"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``links`` (``a``, ``b``: long).

    Alternates two steps until only stars are left: every id passes the smallest
    id next to it to its larger neighbours, then to its smaller ones.  The
    links shrink to stars around the smallest ids in a few rounds, each a pair of
    aggregates and joins whose hot keys Spark can split.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    done = links.isEmpty()
    while not done:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        own = F.struct(F.col("a"), F.col("m").alias("b"))
        smaller = larger.join(least, "a").select(F.inline(F.array(own, F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = stored(smaller.filter("a <> b").distinct())
        # Stars have been reached when every id has one link down and nothing hangs below it.
        ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("down")), F.struct(F.col("b").alias("id"), F.lit(0).alias("down")))))
        done = ends.groupBy("id").agg(F.sum("down").alias("n"), F.min("down").alias("low")).filter("n > 1 OR (n = 1 AND low = 0)").isEmpty()
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())
