"""Mix sources to target weights.

The words of a source's documents, in a pseudorandom order, form blocks of
fixed length.  How many blocks a source gives to each output shard is drawn
from a multinomial distribution.  A source's draws are numbered, and a pseudorandom
permutation of its block numbers says which block each one takes, so blocks
repeat only after all have been taken.  A join by block number brings the draws to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import documents, stored
from quarry.llm.words import mixed
from quarry.operators.columns import with_computed_once
from quarry.operators.ranking import ordered_positions

WEIGHTS = (5, 2, 1)
#: A source gives its words this often at most.
REPEATS = 3

_WORD = r"[^\x20\x09-\x0D]+"


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each place: a Feistel network over the next power of 4."""
    half = np.uint64(max(1, -(-int(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    found = places.astype(np.uint64)
    outside = np.ones(len(found), dtype=bool)
    while outside.any():
        left, right = found[outside] >> half, found[outside] & mask
        for turn in range(4):
            left, right = right, left ^ (mixed(right + np.uint64((key * 4 + turn + 1) * 0x9E3779B1 % 2**64)) & mask)
        found[outside] = (left << half) | right
        outside = found >= size
    return found.astype(np.int64)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, its number by name, ``source_size`` and ``target``, the words it should give.

    The sources share the sum of all sizes by weight; the weights repeat over the
    sources in the order of their names, null last.  No target exceeds ``REPEATS`` times the source's size;
    what others leave is shared by weight again.
    """
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = ordered_positions(summed, [], [F.asc_nulls_last("source")])
    listed = F.array(*map(F.lit, weights))
    table = stored(
        numbered.select(
            "source", F.col("_position").alias("number"), "source_size", F.get(listed, ((F.col("_position") - 1) % len(weights)).cast("int")).alias("weight")
        )
    )
    cap = REPEATS * F.col("source_size")
    level, free = 0.0, None
    while True:  # each round caps at least one source more
        capped = F.col("weight") * level > cap
        row = table.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(capped, cap)).alias("given"), F.sum(F.when(~capped, F.col("weight"))).alias("free")
        ).first()
        if not row["free"] or row["free"] == free:
            break
        free = row["free"]
        level = (row["words"] - (row["given"] or 0)) / free
    return table.select("source", "number", "source_size", F.least(F.col("weight") * level, cap.cast("double")).alias("target"))


def draw_blocks(sources: DataFrame, block: int, shard: int) -> DataFrame:
    """The draws of all sources: ``number``, ``block``, ``shard``, ``slot`` and ``words``, taken from the block's start.

    A source takes all its blocks as often as its target allows, then others until the last is cut where the target is reached.
    """
    size, goal = F.col("source_size"), F.floor(F.col("target") + 0.5)
    turns, rest = F.floor(goal / size), goal % size
    counted = sources.filter("target > 0 AND source_size > 0").select(
        "number",
        size.alias("size"),
        turns.alias("turns"),
        rest.alias("rest"),
        (turns * F.ceil(size / block) + F.ceil(rest / block)).alias("draws"),
    )
    shards = max(1, -(-(counted.agg(F.sum("draws")).first()[0] or 0) // shard))
    given = ["number", "size", "turns", "rest"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            drawn = np.random.default_rng(row["number"]).multinomial(row["draws"], np.full(shards, 1 / shards))
            own = np.flatnonzero(drawn)
            first = np.cumsum(drawn) - drawn
            columns = [*(np.full(len(own), row[c]) for c in given), own, drawn[own], first[own]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*given, "shard", "n", "first"])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            slot = row["first"] + np.arange(row["n"])
            whole, blocks = row["size"] // block, -(-row["size"] // block)
            turn, place = slot // blocks, slot % blocks
            at = place.copy()  # the short last block is always the last one taken
            for t in np.unique(turn):
                own = (turn == t) & (place < whole)
                at[own] = permuted(place[own], whole, row["number"] * (REPEATS + 1) + int(t))
            left = np.where(turn == row["turns"], row["rest"] - place * block, block)
            words = np.minimum(np.minimum(block, row["size"] - at * block), left)
            columns = [np.full(len(slot), row["number"]), at, np.full(len(slot), row["shard"]), slot, words]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "block", "shard", "slot", "words"])

    counts = counted.mapInArrow(spread, ", ".join(f"{c} long" for c in [*given, "shard", "n", "first"]))
    return counts.repartition("number", "shard").mapInArrow(take, "number long, block long, shard long, slot long, words long")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _placed(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``row``, ``number``, ``doc_id``, ``text_hash``, ``size``) with ``at``, where a document's words start among its source's.

    Documents without an id are ordered by their text.  Running sums are taken inside 1024 buckets of a source and then over the buckets, so a large source is split.
    """
    order = F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(F.xxhash64("doc_id"))
    rows = sizes.withColumn("bucket", F.shiftright(order, 54))
    before = Window.partitionBy("number", "bucket").orderBy(order, "doc_id", "text_hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    totals = totals.select("number", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    inside = rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return inside.join(totals, ["number", "bucket"]).withColumn("at", F.col("ahead") + F.col("inside")).drop("bucket", "ahead", "inside")


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each ``row``, its ``size`` in words and a hash of its text."""
    hashed = F.xxhash64("text").alias("text_hash")
    return docs.select("row", "doc_id", "source", word_count(F.col("text")).alias("size"), hashed)


def _planned(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = 1024, shard: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The two tables of :func:`mix` for measured documents, each a ``row`` of its own."""
    sources = source_targets(sizes, weights)
    known = stored(sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source", "weight"))
    covered = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))
    parts = _placed(known.filter("size > 0").select("row", "number", "doc_id", "text_hash", "size")).select("*", F.explode(covered).alias("block"))
    start = F.greatest("at", F.col("block") * block)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * block + F.col("words"))
    # Written first: Spark can't tell from a source's row how many draws come of it, and would broadcast them all.
    draws = stored(draw_blocks(sources, block, shard))
    drawn = parts.join(draws, ["number", "block"]).select(
        "shard", "slot", "row", "doc_id", (start - F.col("at")).alias("first_word"), (end - start).alias("n_words")
    )
    return known.select("row", "doc_id", "size", "source_size", "target"), drawn.filter("n_words > 0")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = 1024, shard: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of as many words as ``docs`` has, its sources at the given weights.

    Returns two tables.  The first has for each document its ``row``, ``doc_id``, ``size`` in words, ``source_size`` and ``target``.
    The second is the mix: ``shard``, ``slot``, ``row``, ``doc_id``, ``first_word`` and ``n_words``, each row a stretch of a
    document's words (numbered from 0).  ``row`` is a number that joins the two, also for documents without an id.
    A source's stretches add up to its target, rounded.
    ``block`` is the length of a block in words, ``shard`` the mean number of blocks in an output shard.
    The same documents give the same mix.  A null or empty text has no words.  Rows that repeat an id
    count as one document, the longest; each row without an id is a document; other columns play no part.
    """
    rows = _measured(docs.withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("own", F.when(F.col("doc_id").isNull(), F.col("row")))
    longest = F.max(F.struct("size", "source", "text_hash", "row"))
    return _planned(stored(rows.groupBy("doc_id", "own").agg(longest.alias("d")).select("doc_id", "d.*")), weights, block, shard)


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix as documents: every stretch is a row with the columns of ``docs`` and its own ``text`` and ``n_chars``.

    Each row of ``docs`` is a document of its own, also if it repeats an id or has none.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    _, drawn = _planned(stored(_measured(rows.select(F.col("_row").alias("row"), "doc_id", "source", "text"))), **how)
    wanted = drawn.groupBy(F.col("row").alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot", "first_word", "n_words"))).alias("_drawn")
    )
    words = with_computed_once(rows.join(wanted, "_row"), {"_words": F.regexp_extract_all("text", F.lit(_WORD + r"[\x20\x09-\x0D]*"), F.lit(0))})
    part = lambda d: F.array_join(F.slice("_words", (d["first_word"] + 1).cast("int"), d["n_words"].cast("int")), "")
    parts = words.withColumn("_text", F.explode(F.transform("_drawn", part)))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return parts.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents and report how many words of each the mix takes."""
    sizes, drawn = mix(documents(spark, data_dir))
    taken = drawn.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).drop("row")
