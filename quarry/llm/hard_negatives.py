"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Components become whole numbers, so scores are exact.  Anchors and candidates are packed into
blocks; each pair of blocks is one tile, whose scores are a matrix product by Strassen's recursion.
A tile gives each anchor its best few rows only, and Spark merges the lists of all tiles: first those of
the positives, then, in the window below each positive's score, those of the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Products with a side of at most so many numbers are multiplied plainly.
LEAF = 32
#: Anchors whose scores are compared with their windows at once.
ROWS = 64
LEAST = np.iinfo(np.int64).min


def _quarters(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    m, n = (-(-size // 2) for size in x.shape)
    if x.shape != (2 * m, 2 * n):
        x = np.pad(x, ((0, 2 * m - x.shape[0]), (0, 2 * n - x.shape[1])))
    return x[:m, :n], x[:m, n:], x[m:, :n], x[m:, n:]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, both of int64, by Strassen's seven products.

    Odd sides are padded with zeros.  Sums may wrap around on the way; the result is exact if it fits 64 bits.
    """
    if min(*a.shape, len(b)) <= LEAF:
        return a @ b.T
    a11, a12, a21, a22 = _quarters(a)
    b11, b21, b12, b22 = _quarters(b)  # of the transposed matrix
    p1 = inner_products(a11 + a22, b11 + b22)
    p2 = inner_products(a21 + a22, b11)
    p3 = inner_products(a11, b12 - b22)
    p4 = inner_products(a22, b21 - b11)
    p5 = inner_products(a11 + a12, b22)
    p6 = inner_products(a21 - a11, b11 + b12)
    p7 = inner_products(a12 - a22, b21 + b22)
    found = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return found[: len(a), : len(b)]


def _best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``n`` highest scores of each row above ``LEAST``, the first of equal ones first: rows and places. Changes ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        place = scores.argmax(axis=1)
        held = np.flatnonzero(scores[rows, place] > LEAST)
        yield held, place[held]
        scores[rows, place] = LEAST


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, shorter ones padded with zeros."""
    lists = column.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    found = np.zeros((len(lists), max(1, sizes.max(initial=0))), dtype=np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return found


class Tile:
    """One block of anchors beside one of candidates."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table):
        candidates = candidates.sort_by("id")  # so that of equal scores the smallest id comes first
        self.anchors, self.candidates = anchors["id"].to_numpy(), candidates["id"].to_numpy()
        self.of_anchor, self.of_candidate = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        a, b = _matrix(anchors["vector"]), _matrix(candidates["vector"])
        width = min(a.shape[1], b.shape[1])
        self.a, self.b = a[:, :width], b[:, :width]

    def positives(self, n: int) -> Iterator[pa.Table]:
        for label in np.intersect1d(self.of_anchor, self.of_candidate):
            rows, columns = np.flatnonzero(self.of_anchor == label), np.flatnonzero(self.of_candidate == label)
            scores = inner_products(self.a[rows], self.b[columns])
            scores[self.anchors[rows][:, None] == self.candidates[columns]] = LEAST
            kept = scores.copy()
            for row, place in _best(scores, n):
                yield pa.table({"id": self.anchors[rows[row]], "other": self.candidates[columns[place]], "score": kept[row, place]})

    def negatives(self, wanted: pa.ListArray, n: int, low: int, high: int) -> Iterator[pa.Table]:
        """The best ``n`` in the window of each (positive, score) that ``wanted`` lists for an anchor."""
        sizes, (positive, goal) = np.asarray(wanted.value_lengths()), (c.to_numpy() for c in wanted.flatten().flatten())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        all_scores = inner_products(self.a, self.b)
        all_scores[self.of_anchor[:, None] == self.of_candidate] = LEAST
        for first in range(0, len(sizes), ROWS):
            own = np.flatnonzero((owner >= first) & (owner < first + ROWS))
            scores = all_scores[owner[own]]
            # Whole numbers: 100 * score lies between low * goal and high * goal.
            least, most = -(-low * goal[own] // 100), high * goal[own] // 100
            inside = np.where((scores >= least[:, None]) & (scores <= most[:, None]), scores, LEAST)
            for row, place in _best(inside, n):
                pair = own[row]
                yield pa.table(
                    {"id": self.anchors[owner[pair]], "positive": positive[pair], "goal": goal[pair], "other": self.candidates[place], "score": scores[row, place]}
                )


def _tiles(anchors: DataFrame, candidates: DataFrame, size: int):
    """``anchors`` and ``candidates`` grouped by pairs of their blocks of about ``size`` rows."""
    n, m = (max(1, -(-t.count() // size)) for t in (anchors, candidates))
    block = lambda k: F.pmod(F.xxhash64("id"), F.lit(k)).cast("int")
    each = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    left = anchors.select("*", block(n).alias("i"), each(m).alias("j"))
    right = candidates.select("*", block(m).alias("j"), each(n).alias("i"))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))


def _first(rows: DataFrame, n: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256, block: int = 2048
) -> DataFrame:
    """Hard negatives for each anchor and each of its best ``positives`` other rows of the same label.

    ``vectors`` has ``vec_id`` and ``label``, whole numbers, and ``embedding``; ``is_anchor`` says which rows are anchors.  A
    component x counts as floor(``scale`` * x), and a score is the inner product; missing components of a shorter vector count 0.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores:
    the best ``negatives`` rows of another label whose score is between ``window`` percent of the positive's.
    Of equal scores the smaller id comes first.  Rows with a null id, label or vector or a component that is null or
    not finite take no part.  Rows that repeat a ``vec_id`` count once, with the smallest label and vector.  Other columns play no part.
    """
    x = F.transform("embedding", lambda e: e.cast("double"))
    sound = F.forall("x", lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < float("inf")), F.lit(False)))
    known = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), x.alias("x"), is_anchor.alias("anchor"))
    known = known.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & sound)
    whole = F.transform("x", lambda e: F.floor(e * scale)).alias("vector")
    rows = stored(known.select("id", F.struct("label", whole, "anchor").alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    anchors, candidates = rows.filter("anchor").drop("anchor"), rows.drop("anchor")

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(Tile(left, right).positives(positives)) if len(left) and len(right) else []
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("id", "other", "score")})

    pairs = _tiles(anchors, candidates, block).applyInArrow(near, "id long, other long, score long")
    wanted = _first(pairs, positives, "id").groupBy("id").agg(F.collect_list(F.struct("other", "score")).alias("wanted"))
    aimed = stored(anchors.join(wanted, "id"))

    def hard(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = list(Tile(left, right).negatives(left["wanted"].combine_chunks(), negatives, *window))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("id", "positive", "goal", "other", "score")})

    mined = _tiles(aimed, candidates, block).applyInArrow(hard, "id long, positive long, goal long, other long, score long")
    return _first(mined, negatives, "id", "positive").select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"), F.col("goal").alias("positive_score"), F.col("score").alias("negative_score")
    )
