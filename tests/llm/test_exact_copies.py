"""Marked copies against a plain count by digest, hot texts included."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from conftest import data_root

from quarry.llm.exact_copies import frequent_digests, mark_copies, text_digest

KINDS = "doc_id long, text string, digest int, kept string"


def digest(text: str | None) -> str:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def expected(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append((-len(text or ""), doc_id is None, doc_id))
    found = []
    for doc_id, text in rows:
        group = groups[digest(text)]
        keep = min(group)[2]
        found.append((doc_id, keep, len(group), doc_id == keep, digest(text)))
    return sorted(found, key=repr)


def test_equals_grouping_by_digest(spark):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet")
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        assert sorted(map(tuple, mark_copies(docs).collect()), key=repr) == expected(rows)


def test_odd_rows_and_few_counters(spark):
    # Made-up rows: one text holds a third of them, ids repeat or are missing, other columns share result names.
    rows = [(i, "hot  text" if i % 3 else f"own {i}", i, "x") for i in range(300)]
    rows += [(None, "", 1, None), (400, None, 1, None), (401, " ", 1, None), (5, "hot text", 1, None), (402, "hot\n \ttext", 2, None)]
    docs = spark.createDataFrame(rows, KINDS)
    for counters in (2, 2000):
        found = sorted(map(tuple, mark_copies(docs, counters).collect()), key=repr)
        assert found == expected([r[:2] for r in rows])
    assert mark_copies(docs.limit(0)).collect() == []


def test_frequent_digests_are_few_and_hold_every_hot_one(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text")
    rows = docs.select(text_digest(docs["text"]).alias("digest"))
    found = [bytes(r[0]).hex() for r in frequent_digests(rows, counters=9).collect()]
    assert digest("hot") in found and len(found) <= 10
