"""Targets against a plain water level; every source reaches its target and no word is overused."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_root

from quarry.llm.mixing import mix, mixed_documents, permuted, run_mixing


def targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 3.0 * sum(sizes.values()) + 1
    for _ in range(200):  # the level at which capped shares add up to all words
        level = (low + high) / 2
        given = sum(min(weight[s] * level, 3 * sizes[s]) for s in sizes)
        low, high = (level, high) if given < sum(sizes.values()) else (low, level)
    return {s: min(weight[s] * high, 3 * sizes[s]) for s in sizes}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sources_reach_their_targets(spark, folder):
    path = f"{data_root()}/{folder}"
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for i, r in docs.items()}
    sizes = Counter()
    for i, r in docs.items():
        sizes[r["source"]] += words[i]
    want = targets(sizes)
    taken: dict = defaultdict(int)
    rows = run_mixing(spark, path).collect()
    assert len(rows) == len(docs)
    for r in rows:
        source = docs[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[source])
        assert r["target"] == pytest.approx(want[source], rel=1e-9)
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(rows) == sorted(run_mixing(spark, path).collect())


def test_mixed_texts_hold_the_drawn_words(spark):
    # Made-up documents: one very long, one repeated, some without words, id or source.
    rows = [(1, "a b\nc " * 40_000, "x", "en"), (2, "d  e", "y", None), (2, "d  e", "y", None), (3, None, None, "en"), (4, " ", "z", "en")]
    rows += [(i, f"word{i} and more", None, "en") for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    _, drawn = mix(docs, block=16, shard=8)
    mixed = mixed_documents(docs.dropDuplicates(), block=16, shard=8)
    assert mixed.columns == docs.columns
    count = lambda texts: Counter(w for t in texts for w in (t or "").split())
    want = drawn.groupBy().sum("n_words").first()[0]
    found = count(r["text"] for r in mixed.collect())
    assert sum(found.values()) == want
    assert all(n <= 3 * count(r[1] for r in rows)[w] for w, n in found.items())
    assert mixed_documents(docs.limit(0)).collect() == []


def test_documents_without_an_id_stay_in_the_mix(spark):
    # Made-up documents of one source: the mix takes each of their words once.
    rows = [(None, f"nameless{i} text", "x") for i in range(20)] + [(1, "first text", "x"), (1, "second text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = Counter(w for r in mixed_documents(docs, block=4, shard=2).collect() for w in r["text"].split())
    assert words == Counter(w for _, text, _ in rows for w in text.split())
    sizes, drawn = mix(docs, block=4, shard=2)
    assert sizes.filter("doc_id IS NULL").count() == 20
    assert drawn.filter("doc_id IS NULL").groupBy("row").sum("n_words").count() == 20


def test_permutation_takes_every_place_once():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 3).tolist()) == list(range(size))
