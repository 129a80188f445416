"""Near copies of documents by SetSketch registers over word runs.

A register keeps the minimum of a random hash over a document's runs of words,
rounded down to powers of a base just above 1.  Registers of parts merge by
their minimum, and two documents agree in a register about as often as their sets
overlap.  Documents that agree in all registers of a band are candidates.  The
registers of a pair tell its similarity by maximum likelihood, and what
may reach the threshold is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import documents, stored
from quarry.llm.words import blank_separated, mixed, runs, text_bytes, word_hashes

#: Bands and registers in each: a pair with similarity 0.8 shares no band in less than one of a million cases.
BANDS, ROWS = 48, 6
#: Base and rate of the registers' exponential scale.
BASE, RATE = 1.001, 20.0
#: Buckets of up to so many documents are compared pair by pair.
SMALL = 4


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes: for each register the scale step of its smallest hash."""
    rng = np.random.default_rng(11)
    odd = rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flips = rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max)
    for start in range(0, len(short), 1024):
        least = np.minimum(least, ((short[start : start + 1024, None] ^ flips) * odd).min(axis=0))
    spread = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches (one pair a row) of sets of known size."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def step(x: np.ndarray) -> np.ndarray:  # how often one side's register is larger
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def fit(j: np.ndarray) -> np.ndarray:
        up, down = step(share_a - share_b * j), step(share_b - share_a * j)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))

    low, high = np.zeros(len(a)), np.minimum(share_a / share_b, share_b / share_a)
    for _ in range(30):  # the likelihood has one peak
        left, right = low + (high - low) / 3, high - (high - low) / 3
        better = fit(left) < fit(right)
        low, high = np.where(better, left, low), np.where(better, high, right)
    return (low + high) / 2


def _sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    words, first = word_hashes(*text_bytes(column), blank_separated())
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield runs(words[a:b], length)


def _sketched(docs: DataFrame, length: int) -> DataFrame:
    """For each row the size of its set, a digest of the set, and its registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for s in _sets(batch.column(1), length):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                sketches.append(registers(s).tobytes() if len(s) else None)
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "size", "digest", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {id_type}, size long, digest binary, sketch binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(len(column), BANDS * ROWS)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = _matrix(batch.column(1)).astype(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
        for k in range(ROWS):
            keys = mixed(keys * np.uint64(65537) + bands[:, :, k] + np.uint64(1))
        ids = np.repeat(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])


def _likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _matrix(batch.column("sketch_a")), _matrix(batch.column("sketch_b"))
                found = likely_similarity(a, b, batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(found >= least))

    return run


def _of(table: DataFrame, side: str) -> DataFrame:
    """``table`` with ``id`` renamed to ``side`` and the side's name after its other columns."""
    return table.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in table.columns if c != "id"])


def _linking(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets overlap by ``percent`` of their union or more."""
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    sets = pairs.join(_of(full, "a"), "a").join(_of(full, "b"), "b")
    return sets.filter(100 * both >= percent * (F.size("runs_a") + F.size("runs_b") - both)).select("a", "b")


def _around_centres(members: DataFrame, full: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of ``members`` (``centre``, ``id``, ``group``) to their centre, and pairs of two groups around one centre that may link.

    A member is described by the runs in which it differs from its centre.  Two members at the threshold differ
    from each other by a known number of runs at most, so they must differ from the centre in so many common runs.
    With the rare runs first, one of these lies in the first part of both lists: only members that meet
    there are paired, and no link is missed.
    """
    sets = members.join(full.select("id", F.col("runs").alias("theirs")), "id")
    sets = sets.join(full.select(F.col("id").alias("centre"), F.col("runs").alias("own")), "centre")
    differing = F.concat(F.array_except("theirs", "own"), F.array_except("own", "theirs"))
    differing = stored(
        sets.select("centre", "id", "group", F.size("theirs").alias("n"), F.size("own").alias("n_own"), differing.alias("runs"))
        .withColumn("d", F.size("runs"))
    )
    more, less = 100 + percent, 100 - percent
    linked = more * F.col("d") <= less * (F.col("n") + F.col("n_own"))
    direct = differing.filter(linked).select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b"))

    parts = differing.select("centre", "id", "group", "n", "n_own", "d", linked.alias("linked"), F.explode("runs").alias("run"))
    common = parts.groupBy("centre", "run").agg(
        F.count(F.lit(1)).alias("times"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    # ``left`` counts the run and those after it.  Runs of one member only pair nothing; they come first and need no place.
    rare_last = Window.partitionBy("centre", "id").orderBy(F.desc("times"), F.desc("run"))
    parts = parts.join(common.filter("times > 1"), ["centre", "run"]).withColumn("left", F.row_number().over(rare_last))
    parts = stored(parts.filter("low <> high").drop("times", "low", "high"))

    # Of two members in different groups one at least isn't linked with the centre; it stands on the first side.
    one = parts.filter(~F.col("linked") & (2 * more * F.col("left") >= more * F.col("d") - less * (F.col("n") + F.col("n_own"))))
    other = parts.filter(2 * more * F.col("left") >= more * F.col("d") + less * (F.col("n_own") - F.col("n")))
    x, y = one.alias("x"), other.alias("y")
    needed = more * (F.col("x.d") + F.col("y.d")) - less * (F.col("x.n") + F.col("y.n"))
    meet = (
        (F.col("x.centre") == F.col("y.centre"))
        & (F.col("x.run") == F.col("y.run"))
        & (F.col("x.group") != F.col("y.group"))
        & (2 * more * F.least("x.left", "y.left") >= needed)
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
    )
    pairs = x.join(y, meet).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()
    return direct, pairs


def group_near_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``length``-word runs overlap by ``percent`` of their union or more.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over such links) and ``kept``.  Words lie between blanks, A-Z count as a-z; a text of fewer
    words is one run; null and empty texts have none and link with nothing.  ``doc_id`` (long) names a
    document: a repeated row is grouped by its text and kept when its id is, and so is a row without an id.
    Other columns play no part.

    Documents with equal sets stand for each other.  Small buckets of a band are compared pair by pair.  In a
    larger one every document is compared with the centre, the one that shares most buckets with others; documents
    that this leaves in different groups are paired by the runs in which they differ from the centre.  So a
    large group of near copies takes about one comparison a document, and no pair that could join two groups is left out.
    """
    rows = stored(_sketched(docs, length))
    classes = rows.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
    )
    classes = stored(classes)
    placed = classes.select("id", "sketch").mapInArrow(_banded, "key long, id long")
    shared = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bucketed = stored(placed.join(shared, "key"))
    candidates = stored(bucketed.groupBy("id").agg(F.sum("n").alias("near")))
    sketches = stored(classes.select("id", "size", "sketch").join(candidates.select("id"), "id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.view(np.int64) for s in _sets(batch.column(1), length)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "runs"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(candidates.select("id"), "id")
    full = stored(texts.mapInArrow(sets, "id long, runs array<long>"))

    place = F.struct("near", "id")
    centres = bucketed.join(candidates, "id").groupBy("key").agg(F.max(place)["id"].alias("centre"))
    bucketed = stored(bucketed.join(centres, "key"))
    small = bucketed.filter(F.col("n") <= SMALL)
    pairs = small.join(small.select("key", F.col("id").alias("p")), "key").filter("id > p").select(F.col("id").alias("a"), F.col("p").alias("b"))
    large = bucketed.filter((F.col("n") > SMALL) & (F.col("id") != F.col("centre"))).select("centre", "id").distinct()
    large = stored(large)
    to_centre = large.select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b"))
    pairs = pairs.unionByName(to_centre).distinct()
    # The likelihood's error is about sqrt(j * (1 - j) / registers); four times that loses one link of 30,000 at the threshold.
    j = percent / 100
    least = j - 4 * (j * (1 - j) / (BANDS * ROWS)) ** 0.5
    likely = pairs.join(_of(sketches, "a"), "a").join(_of(sketches, "b"), "b").mapInArrow(_likely(least), "a long, b long")
    links = stored(_linking(likely, full, percent))
    components = connected_components(links)

    grouped = large.join(components, "id", "left").select("centre", "id", F.coalesce("component_id", "id").alias("group"))
    mixed_groups = grouped.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    direct, pairs = _around_centres(grouped.join(mixed_groups.select("centre"), "centre"), full, percent)
    further = stored(direct.unionByName(_linking(pairs, full, percent)).join(links, ["a", "b"], "left_anti"))
    if not further.isEmpty():
        components = connected_components(links.unionByName(further))

    classes = classes.select("digest", "id").join(components, "id", "left").select("digest", F.coalesce("component_id", "id").alias("id"))
    return rows.join(classes, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all documents by runs of four words."""
    return group_near_copies(documents(spark, data_dir), length=4)
