"""Exact copies of documents, found by the digest of their text without blanks.

A text that a large share of all documents repeat would fill one task of an
ordinary shuffle.  Misra-Gries counters find such digests first; the few
winners among their copies are broadcast and mark the copies where they are
read.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import documents, stored

BLANKS = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without blanks, tabs and line breaks; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


def frequent_digests(rows: DataFrame, counters: int = 2000) -> DataFrame:
    """Digests held by more than ``2 / (counters + 1)`` of all rows, among at most ``counters + 1`` digests.

    Every task keeps ``counters`` Misra-Gries counters, which undercount a
    digest by at most ``rows / (counters + 1)`` over all tasks together.  The
    summed counts never exceed the number of rows, so no more than
    ``counters + 1`` digests can reach the threshold: the result is safe to broadcast.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            if len(counts) > counters:
                held = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
                less = int(np.partition(held, -counters - 1)[-counters - 1])
                counts = Counter({digest: n - less for digest, n in counts.items() if n > less})
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"]
        )

    least = rows.count() / (counters + 1)
    counted = rows.select("digest").mapInArrow(count, "digest binary, n long")
    return counted.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("digest")


def mark_copies(docs: DataFrame, counters: int = 2000) -> DataFrame:
    """One row per document row: which copy of its text stays, and how many copies there are.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Of equal texts the one with the most characters as
    written stays, then the smallest id; a null id comes last.  Null and empty texts
    are copies of each other.  A repeated row counts as one more copy, and is
    kept when its id is.  Other columns of ``docs`` play no part.
    """
    rows = stored(
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("length"),
            text_digest(F.col("text")).alias("digest"),
        )
    )
    first = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))["id"]
    group = [first.alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    frequent = F.broadcast(frequent_digests(rows, counters))
    winners = stored(rows.join(frequent, "digest", "left_semi").groupBy("digest").agg(*group))
    rest = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    marked = rows.join(F.broadcast(winners), "digest").unionByName(
        rest.join(rest.groupBy("digest").agg(*group), "digest")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return mark_copies(documents(spark, data_dir))
