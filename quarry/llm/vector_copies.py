"""Near-duplicate embeddings by random-hyperplane hashing.

Vectors at a small angle mostly lie on the same side of a random hyperplane.
The signs towards several hyperplanes are a vector's key in one table; in
enough tables a pair above the threshold shares a key almost surely.  Vectors
with equal keys are compared exactly, in blocks of bounded size, so a large
group of near copies is split over tasks and its pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored


def tables_needed(threshold: float, bits: int, missed: float) -> int:
    """Tables after which a pair at the threshold has shared no key with at most the given probability."""
    same_side = 1 - math.acos(threshold) / math.pi
    return math.ceil(math.log(missed) / math.log(1 - same_side**bits))


def bits_for(vectors: int) -> int:
    """Bits of a key that leave about 100 unrelated vectors in a bucket, however many ``vectors`` there are.

    So many are compared as fast as a few, and every bit less spares tables.
    """
    return min(max(1, math.ceil(math.log2(max(vectors, 1) / 128))), 40)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _block_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    least, left = np.arange(len(linked)), linked.any(axis=1)
    for first in np.flatnonzero(left):
        reached = np.array([first]) if left[first] else np.zeros(0, dtype=np.int64)
        while len(reached):
            least[reached], left[reached] = first, False
            reached = np.flatnonzero(linked[reached].any(axis=0) & left)
    return least


def _not_met(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The links between rows that share none of their ``keys``, given as one row of keys for each table."""
    apart = linked.copy()
    for table in keys:
        _, rank = np.unique(table, return_inverse=True)  # small numbers are compared faster
        rank = rank.astype(np.int32)
        apart &= rank[:, None] != rank
    return apart


def link_vectors(vectors: DataFrame, threshold: float = 0.98, bits: int | None = None, missed: float = 1e-5, block: int = 512) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``.  A null label, and
    a vector that is null, zero or holds a null or non-finite component, link with nothing.
    Equal vectors are compared once and counted each.  ``vec_id`` names a row;
    rows that repeat one are copies of the same vector, linked and counted like any others.  Vectors of different length never
    link.  Other columns play no part.  A key has ``bits`` bits, by default as many as the largest label needs.
    """
    whole = F.transform("embedding", lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))))
    bad = F.exists("e", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "label", whole.alias("e"))
    sound = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("e", lambda x: x != 0) & ~bad)
    equal = stored(
        sound.groupBy("label", "e").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )

    bits = bits or bits_for(equal.groupBy("label").count().agg(F.max("count")).first()[0] or 0)
    tables = tables_needed(threshold, bits, missed)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            e = batch.column(1)
            sizes = np.asarray(e.value_lengths())
            keys = np.zeros((len(e), tables), dtype=np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                planes = np.random.default_rng(int(size)).standard_normal((size, tables * bits))
                x = _matrix(e.take(pa.array(own)))
                sides = (x / np.abs(x).max(axis=1, keepdims=True)) @ planes > 0
                keys[own] = sides.reshape(len(own), tables, bits) @ (1 << np.arange(bits)) + (int(size) << bits)
            listed = pa.ListArray.from_arrays(np.arange(len(e) + 1, dtype=np.int32) * tables, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], [*batch.schema.names, "keys"])

    keyed = stored(
        equal.select("id", "e", "label", "copies").mapInArrow(
            signed, f"id long, e array<double>, label {vectors.schema['label'].dataType.simpleString()}, copies long, keys array<long>"
        )
    )
    bucket = ["label", "table", "key"]
    placed = keyed.select("id", "label", F.posexplode("keys").alias("table", "key"))
    # Buckets of more than one vector, cut into blocks; each pair of blocks is one group of rows.
    sizes = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    grouped = (
        placed.join(sizes, bucket)
        .withColumn("own", own)
        .select("id", *bucket, "own", F.inline(pairs))
        .join(keyed.select("id", "e", "copies", "keys"), "id")
    )

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        table, i, j = key[1].as_py(), key[3].as_py(), key[4].as_py()
        group = group.combine_chunks()
        ids, own, copies = (group[c].to_numpy() for c in ("id", "own", "copies"))
        x, keys = (_matrix(group[c].combine_chunks()) for c in ("e", "keys"))
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= own[:, None] != own[None, :]
        first = _not_met(linked, keys.T[:table])  # a pair counts in the first table in which it shares a key
        least = _block_components(linked)
        return pa.table({"id": ids, "n": first @ copies, "other": ids[least]})

    found = stored(
        grouped.groupBy(*bucket, "i", "j").applyInArrow(compare, "id long, n long, other long").filter("n > 0 OR other <> id")
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n").alias("n")).join(components, "id", "full")
    classes = equal.join(counted, "id", "left").select(
        "label", "e", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return (
        rows.join(classes, ["label", "e"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def run_vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the near copies among all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
