"""Language of whole texts by a small convolutional network over their bytes.

Filters of several widths slide over the bytes of a window, each filter's
largest answer is kept, and a softmax layer weighs these answers.  The network is
trained with numpy on a bounded sample of labelled texts.  A text is cut into
windows of fixed length, all of them are judged, and their verdicts averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import documents, stored
from quarry.llm.words import text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"


class Network(NamedTuple):
    """Weights: for each width and place in a filter a table by byte value, then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]  # width x 256 x filters
    weights: np.ndarray
    bias: np.ndarray
    least: float = 0.0  # the smallest score among the texts it has learnt from

    def answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width every filter's answer at every place: windows x places x filters."""
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            answer = table[0][windows[:, :places]]
            for k in range(1, len(table)):
                answer += table[k][windows[:, k : k + places]]
            yield answer

    def shares(self, windows: np.ndarray) -> np.ndarray:
        """How likely each window is in each language."""
        pooled = np.concatenate([a.max(axis=1) for a in self.answers(windows)], axis=1)
        return _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes, zeros behind a text's end, and each window's text."""
    counts = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < at[text + 1][:, None], data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8), text


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 64) -> Network:
    """Fit the network by Adam on windows of bytes and the numbers of their languages."""
    rng = np.random.default_rng(0)
    net = Network(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    params = [*net.tables, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            own = order[start : start + batch]
            x, rows = windows[own], np.arange(len(own))[:, None]
            answers = list(net.answers(x))
            best = [a.argmax(axis=1) for a in answers]
            pooled = np.concatenate([a.max(axis=1) for a in answers], axis=1)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.weights + net.bias)
            error[np.arange(len(own)), labels[own]] -= 1
            error /= len(own)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = [np.zeros_like(t) for t in net.tables]
            for n, (slope, place) in enumerate(zip(slopes, best, strict=True)):
                part = back[:, n * FILTERS : (n + 1) * FILTERS]
                for k in range(len(slope)):
                    np.add.at(slope[k], (x[rows, place + k], np.arange(FILTERS)), part)
            step += 1
            for p, slope, m, s in zip(params, [*slopes, active.T @ error, error.sum(axis=0)], means, squares, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, texts: int = 400, most: int = 100_000) -> Network | None:
    """Train on about ``texts`` different labelled texts of each ``lang`` value.

    Of each text in the sample one window, from a place that depends on the text alone, goes to the driver.
    With so many languages that this would exceed ``most`` texts, each gives fewer, but one at least.
    Texts that repeat count once.  None if no text is labelled.
    """
    key = F.xxhash64("text")
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", key.alias("key"))
    counts = stored(known.select("lang", "key").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    languages = counts.count()
    if not languages:
        return None
    each = max(1, min(texts, most // languages))
    # Chance draws a few more or less than wanted, and could leave nothing of a small language, which gives all.
    draw = F.col("key").cast("double") / 2.0**64 + 0.5
    share = F.when(F.col("n") <= 4 * each + 40, 1.0).otherwise(each / F.col("n"))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    window = F.substr("text", (start + 1).cast("int"), F.lit(WINDOW))
    drawn = known.join(counts, "lang").filter(draw < share).groupBy("lang", "key").agg(F.min(window).alias("text"))
    order = Window.partitionBy("lang").orderBy("key")
    rows = sorted(map(tuple, drawn.withColumn("k", F.row_number().over(order)).filter(F.col("k") <= each).select("lang", "text").collect()))
    names = sorted({lang for lang, _ in rows})
    windows, text = cut_windows(*text_bytes(pa.array([t for _, t in rows])))
    labels = np.array([names.index(lang) for lang, _ in rows])[text]
    net = train(windows, labels, names)
    scores = [net.shares(windows[k : k + 256]) for k in range(0, len(windows), 256)]
    total = np.zeros((len(rows), len(names)))
    np.add.at(total, text, np.concatenate(scores))
    return net._replace(least=float((total.max(axis=1) / total.sum(axis=1)).min()))


def language(text: Column, net: Network | None) -> Column:
    """A struct of ``lang``, the most likely language of the whole text, and ``score``, its mean share of all windows.

    ``und`` and 0 for a null text, one without any letter, or without a trained network.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            data, at = text_bytes(column)
            total = np.zeros((len(column), len(net.languages)))
            rows = np.arange(len(column))
            for first in range(0, len(column), 200):
                own = at[first : first + 201]
                windows, row = cut_windows(data[own[0] : own[-1]], own - own[0]) if own[-1] > own[0] else ([], [])
                for k in range(0, len(windows), 256):
                    np.add.at(total, first + row[k : k + 256], net.shares(windows[k : k + 256]))
            best = total.argmax(axis=1)
            score = total[rows, best] / np.maximum(total.sum(axis=1), 1e-9)
            yield pa.StructArray.from_arrays([pa.array(np.array(net.languages, dtype=object)[best], pa.string()), pa.array(score)], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), judged(text)).otherwise(none)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, chosen by their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, learnt from ``labelled`` (``text``, ``lang``).

    Repeated rows are judged each; columns other than ``doc_id`` and ``text`` play no part.
    """
    judged = docs.select("doc_id", language(F.col("text"), learn_languages(labelled)).alias("found"))
    return judged.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all documents, learnt from those not held out."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs, docs.filter(~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
