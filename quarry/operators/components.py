"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``links`` (``a``, ``b``: long).

    In each round every id is linked with the smallest id next to it, and so are the larger ones beside it, until
    each component is a star around its smallest id.  The number of rounds grows with the logarithm of a component's size.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = cut_lineage(links)
        # An id with several links down, or with links both up and down, is not yet part of a star.
        ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("down")), F.struct(F.col("b").alias("id"), F.lit(0).alias("down")))))
        if ends.groupBy("id").agg(F.sum("down").alias("n"), F.min("down").alias("low")).filter("n > 1 OR (n = 1 AND low = 0)").isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        own, other = F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        links = up.join(least, "a").select(F.inline(F.array(own, other))).filter("a <> b").distinct()
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())
