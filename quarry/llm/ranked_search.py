"""Ranked lexical search with impact-sorted lists and score intervals.

The documents that hold a term form its list, highest impact on the score first.
Lists are read from the top in steps.  What has been read of a document
is the lower end of its score; what the unread rest of the lists could still add at
most is the upper end.  Reading goes on until no document outside the best
``top`` can enter or tie with them and the scores of all that can are exact.  Each task
searches blocks of documents this way, and holds the best of its earlier blocks against
the next, so most blocks are left after a few reads.  Spark merges the tasks' lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.storage import documents, stored, text_blocks
from quarry.llm.words import letters_and_digits, short_batches, text_bytes, word_hashes

#: Characters of item texts that are searched for in one pass over the documents.
ITEM_BLOCK = 4 << 20
#: Entries of all lists together in one block of documents.
LIST_BLOCK = 1 << 19
#: Entries read of each list in the first step; every further step reads four times as many.
FIRST_READ = 32

RANKED_SEARCH = """
    WITH words AS (
        SELECT doc_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
        FROM documents
    ), tf AS (
        SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
    ), sizes AS (
        SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY ALL
    ), corpus AS (
        SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes
    ), weights AS (
        SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM tf, corpus GROUP BY term
    ), asked AS (
        SELECT item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
        FROM benchmark
    ), scores AS (
        SELECT item_id, doc_id,
               sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
        FROM asked JOIN tf USING (term) JOIN sizes USING (doc_id) JOIN weights USING (term), corpus
        GROUP BY item_id, doc_id
    )
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0
    QUALIFY rank <= 20
"""


class Item(NamedTuple):
    number: int
    terms: np.ndarray  # places in the sorted vocabulary
    repeats: np.ndarray


def _counted(terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: the text, the term and how often it occurs there."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    return text[at], terms[at], np.diff(np.append(at, len(terms)))


def index_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (its terms with repeats), ``terms`` (places in the vocabulary) and ``tf`` for every row that has a term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in short_batches(batch, 1)):
            words, first = word_hashes(*text_bytes(batch.column(1)), letters_and_digits())
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            asked = np.flatnonzero(vocabulary[place] == words)
            text, term, tf = _counted(place[asked], np.searchsorted(asked, first))
            ends = np.searchsorted(text, np.arange(len(first))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, tf)]
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), *lists], ["doc_id", "n", "terms", "tf"])
            yield found.filter(pa.array(np.diff(first) > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n long, terms array<int>, tf array<int>")


class Lists:
    """The impact-sorted lists of one block of documents."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))

    def best(self, item: Item, weights: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top`` with a score of ``floor`` or more, and their exact scores."""
        place = np.minimum(np.searchsorted(self.terms, item.terms), max(0, len(self.terms) - 1))
        held = self.terms[place] == item.terms if len(self.terms) else np.zeros(len(place), dtype=bool)
        weight = (weights[item.terms] * item.repeats)[held]
        starts, ends = self.starts[place[held]], self.ends[place[held]]
        at, step = starts.copy(), FIRST_READ
        low = np.zeros(self.n_docs, dtype=np.int64)
        least = max(1, floor)
        while True:
            # The next unread entry of each list bounds what the list can still give any document.
            bounds = np.where(at < ends, self.impacts[np.minimum(at, ends - 1)], 0) * weight
            if bounds.sum() < least:  # no document that hasn't been read yet can enter
                high = low + bounds.sum() * (low > 0)
                for k in np.flatnonzero(bounds):
                    high[self.docs[starts[k] : at[k]]] -= bounds[k]
                able = np.flatnonzero(high >= least)
                if np.array_equal(high[able], low[able]):
                    return able, low[able]
            for k in np.flatnonzero(at < ends):
                read = slice(at[k], min(at[k] + step, ends[k]))
                low[self.docs[read]] += self.impacts[read] * weight[k]
                at[k] = read.stop
            step *= 4
            if self.n_docs > top:
                least = max(least, int(np.partition(low, -top)[-top]))


def search(docs: DataFrame, items: DataFrame, top: int = 20, item_block: int = ITEM_BLOCK) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Terms are runs of letters, digits and non-ASCII
    characters, A-Z lower-cased.  A term weighs more the fewer documents hold it, and counts less with each
    repeat and in long documents.  Only scores above 0 are returned; equal scores rank by ``doc_id``, null first.
    Null and empty texts hold no term, so such documents are never found and such items find nothing.
    Repeated rows are documents or items of their own; other columns play no part.  Items are
    searched for in blocks of ``item_block`` characters, each in one pass over the texts.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"item int, item_id {item_kind}, doc_id {kind}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in text_blocks(items.select("item_id", "text"), item_block):
        words, first = word_hashes(*text_bytes(pa.array([text for *_, text in block], pa.string())), letters_and_digits())
        if len(words):
            found = found.unionByName(_search_block(docs, block, words, first, top, schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: list[tuple], words: np.ndarray, first: np.ndarray, top: int, schema: str) -> DataFrame:
    vocabulary, places = np.unique(words, return_inverse=True)
    text, term, repeats = _counted(places, first)
    cuts = np.searchsorted(text, np.arange(len(first)))
    asked = [Item(number, term[a:b], repeats[a:b]) for (number, *_), a, b in zip(block, cuts[:-1], cuts[1:], strict=True) if a < b]
    item_ids = {number: item_id for number, item_id, _ in block}

    index = stored(index_terms(docs, vocabulary))
    n_docs, n_terms = index.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for place, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, list]] = {}  # per item the highest scores so far and their documents
        for rows in _blocks(batches):
            n, ends = rows["n"].to_numpy(), rows["terms"].combine_chunks().offsets.to_numpy()
            terms, tf = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            own = np.repeat(np.arange(len(n)), np.diff(ends))
            length = 75 + 25 * n * n_docs // n_terms
            lists = Lists(terms, own, 1_000_000_000 * tf // (1000 * tf + 12 * length[own]), len(n))
            ids = rows["doc_id"]
            for item in asked:
                scores, names = best.get(item.number, (np.zeros(0, dtype=np.int64), []))
                new, high = lists.best(item, weights, top, int(scores.min()) if len(scores) >= top else 0)
                if len(new):
                    scores, names = np.append(scores, high), names + ids.take(pa.array(new)).to_pylist()
                    order = sorted(range(len(names)), key=lambda k: (-scores[k], names[k] is not None, names[k]))[:top]
                    best[item.number] = scores[order], [names[k] for k in order]
        for number, (scores, names) in best.items():
            item_id = [item_ids[number]] * len(names)
            yield pa.RecordBatch.from_pylist(
                [dict(item=number, item_id=i, doc_id=d, score=s) for i, d, s in zip(item_id, names, scores.tolist(), strict=True)], kinds
            )

    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return stored(index.mapInArrow(searched, schema))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of the index in blocks of about ``LIST_BLOCK`` entries."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            held.append(part)
            size += len(part.column("terms").flatten())
            if size >= LIST_BLOCK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that match each benchmark item best."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
