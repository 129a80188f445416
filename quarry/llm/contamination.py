"""Passages of benchmark items in documents.

An item is cut into windows of words.  A window is the set of its shingles, short runs of
words with their places, and a document holds the window if it holds them all.  So it must
hold the window's rarest one: the corpus tells how frequent each shingle is, and documents are
joined with windows by that shingle alone.  Its place says where the window would stand, which must lie inside the
document, and there the windows' words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import documents, stored, text_blocks
from quarry.llm.words import letters_and_digits, mixed, short_batches, text_bytes, word_hashes

#: Words of a shingle; shorter windows are one shingle.
SHINGLE = 3
#: Characters of item texts that are looked for in one pass over the documents.
ITEM_BLOCK = 8 << 20

CONTAMINATION = """
    WITH doc_words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+') AS words
        FROM documents
    ), item_words AS (
        SELECT item_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+') AS words
        FROM benchmark
    ), sizes AS (
        SELECT DISTINCT least(10, len(words)) AS size FROM item_words WHERE len(words) > 0
    ), item_windows AS (
        SELECT DISTINCT item_id, size, words[start : start + size - 1] AS w
        FROM (SELECT item_id, words, least(10, len(words)) AS size,
                     unnest(range(1, len(words) - least(10, len(words)) + 2)) AS start
              FROM item_words WHERE len(words) > 0)
    ), doc_windows AS (
        SELECT doc_id, start, size, words[start : start + size - 1] AS w
        FROM (SELECT doc_id, words, size, unnest(range(1, len(words) - size + 2)) AS start
              FROM doc_words, sizes WHERE len(words) >= size)
    ), found AS (
        SELECT doc_id, item_id, start, size FROM doc_windows JOIN item_windows USING (size, w)
    ), hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit
        FROM (SELECT doc_id, unnest(range(start, start + size)) AS place FROM found) GROUP BY doc_id
    ), items AS (
        SELECT doc_id, count(*) AS n_items, string_agg(item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
        FROM (SELECT DISTINCT doc_id, item_id FROM found) GROUP BY doc_id
    )
    SELECT doc_id, coalesce(len(words), 0)::BIGINT AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM doc_words LEFT JOIN hits USING (doc_id) LEFT JOIN items USING (doc_id)
"""


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words that follow each other."""
    found = np.full(max(0, len(words) - size + 1), size, dtype=np.uint64)
    for k in range(size):
        found = mixed(found + words[k : k + len(found)])
    return found


class Windows:
    """The distinct windows of a block of items, all of one length, and the items that hold each."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        """``words``: a row of word hashes for each window; ``items``: each one's item."""
        self.words, own = np.unique(words, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([own.ravel(), items], axis=1), axis=0)
        self.items, self.cuts = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))
        self.length = words.shape[1]
        self.shingle = min(SHINGLE, self.length)
        self.shingles = np.stack([shingles(w, self.shingle) for w in self.words])
        self.known = np.unique(self.shingles)
        self.joined = self.by = self.place = np.zeros(0, dtype=np.int64)

    def count(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each shingle of the windows occurs in documents; ``ends`` says where each word's document ends."""
        at, number = _matches(self.known, shingles(words, self.shingle))
        return np.bincount(number[at + self.shingle <= ends[at]], minlength=len(self.known))

    def join_by_rarest(self, counts: np.ndarray) -> None:
        """Choose the shingle by which each window is joined."""
        number = np.searchsorted(self.known, self.shingles)
        place = counts[number].argmin(axis=1)
        joined = self.shingles[np.arange(len(place)), place]
        self.by = np.argsort(joined, kind="stable")  # windows in the order of their rarest shingles
        self.joined, self.place = joined[self.by], place[self.by]

    def found(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows stand in documents, and which."""
        at, first = _matches(self.joined, shingles(words, self.shingle))
        sharing = np.searchsorted(self.joined, self.joined[first], side="right") - first
        at, k = np.repeat(at, sharing), np.repeat(first, sharing) + _places(sharing)
        start = at - self.place[k]
        inside = (start >= starts[at]) & (start + self.length <= ends[at])
        start, window = start[inside], self.by[k[inside]]
        for n in range(self.length):
            same = words[start + n] == self.words[window, n]
            start, window = start[same], window[same]
        return start, window

    def items_of(self, windows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct pairs of a row and an item that holds one of its windows."""
        pairs = np.unique(np.stack([rows, windows], axis=1), axis=0)
        n = self.cuts[pairs[:, 1] + 1] - self.cuts[pairs[:, 1]]
        own = np.repeat(self.cuts[pairs[:, 1]], n) + _places(n)
        return np.stack([np.repeat(pairs[:, 0], n), self.items[own]], axis=1)


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, … for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _matches(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that stand in a sorted table, and each one's first place there."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    at = np.flatnonzero(table[place] == values)
    return at, place[at]


def _item_windows(texts: list[str | None], size: int) -> list[Windows]:
    words, first = word_hashes(*text_bytes(pa.array(texts, pa.string())), letters_and_digits())
    lengths = np.minimum(np.diff(first), size)
    made = []
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        n = np.diff(first)[rows] - length + 1
        start = np.repeat(first[rows], n) + _places(n)
        made.append(Windows(words[start[:, None] + np.arange(length)], np.repeat(rows, n)))
    return made


def _document_words(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, where each text starts among them, and each word's text."""
    words, first = word_hashes(*text_bytes(batch.column(column)), letters_and_digits())
    return words, first, np.repeat(np.arange(batch.num_rows), np.diff(first))


def _count_shingles(docs: DataFrame, windows: list[Windows]) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(w.known), dtype=np.int64) for w in windows]
        for batch in (part for batch in batches for part in short_batches(batch, 0)):
            words, first, own = _document_words(batch, 0)
            for total, w in zip(totals, windows, strict=True):
                total += w.count(words, first[own + 1])
        total = np.concatenate(totals)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    counts = np.zeros(sum(len(w.known) for w in windows), dtype=np.int64)
    summed = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    for shingle, n in summed.toLocalIterator():  # one row per shingle of the block of items at most
        counts[shingle] = n
    for w, own in zip(windows, np.split(counts, np.cumsum([len(w.known) for w in windows])[:-1]), strict=True):
        w.join_by_rarest(own)


def _marked(docs: DataFrame, names: list[str | None], windows: list[Windows], more: bool) -> DataFrame:
    """Add what the windows hit to ``hit``, a bit for each word of a document, and the items to ``items``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in short_batches(batch, 1)):
            words, first, own = _document_words(batch, 1)
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            pairs = [np.zeros((0, 2), dtype=np.int64)]
            for w in windows:
                start, window = w.found(words, first[own], first[own + 1])
                np.add.at(edges, start, 1)
                np.add.at(edges, start + w.length, -1)
                pairs.append(w.items_of(window, own[start]))
            covered = np.cumsum(edges[:-1]) > 0
            hits, items = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            pairs = np.concatenate(pairs)
            for row in np.unique(pairs[:, 0]):
                bits = np.packbits(covered[first[row] : first[row + 1]])
                hits[row] = (bits | np.frombuffer(hits[row] or bytes(len(bits)), dtype=np.uint8)).tobytes()
            for row, item in pairs:
                if names[item] is not None:
                    items[row] = {*(items[row] or ()), names[item]}
            text = batch.column(1) if more else pa.nulls(batch.num_rows, pa.string())
            n_hit = [int(np.bitwise_count(np.frombuffer(h, dtype=np.uint8)).sum()) if h else 0 for h in hits]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    text,
                    pa.array(hits if more else [None] * len(hits), pa.binary()),
                    pa.array([sorted(i or ()) for i in items], pa.list_(pa.string())),
                    pa.array(np.diff(first)),
                    pa.array(n_hit, pa.int64()),
                ],
                ["doc_id", "text", "hit", "items", "n_words", "n_hit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "hit", "items").mapInArrow(
        mark, f"doc_id {kind}, text string, hit binary, items array<string>, n_words long, n_hit long"
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Which words of each row of ``docs`` stand in windows of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any standing window) and ``items``, the sorted
    ids, as strings, of the items whose windows stand in the document.  Words are runs of letters, digits and non-ASCII characters,
    A-Z lower-cased.  A window is ``window`` words in a row of an item, or a shorter item as a whole.  Null and empty texts have no
    words and no windows.  Repeated rows of ``docs`` are looked at each; repeated items count once; an item
    without an id marks words but isn't listed.  Other columns play no part.  Items are looked for in blocks of ``item_block`` characters, one pass over the texts each.
    """
    marks = {"hit": F.lit(None).cast("binary"), "items": F.array().cast("array<string>")}
    found = docs.select("doc_id", "text", *[c.alias(name) for name, c in marks.items()])
    blocks = text_blocks(items.select(F.col("item_id").cast("string"), "text"), item_block)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        windows = _item_windows([text for *_, text in block], window)
        if windows:
            _count_shingles(docs, windows)
        found = _marked(found, [name for _, name, _ in block], windows, following is not None)
        if following is None:
            return found.select("doc_id", "n_words", "n_hit", "items")
        found, block = stored(found), following


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for the passages of all benchmark items in all documents."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_contamination(documents(spark, data_dir), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
