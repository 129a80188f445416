"""Benchmark passages against plain SQL over whole tables, and odd rows."""

from __future__ import annotations

import random

import duckdb
import pytest
from conftest import data_root

from quarry.llm.contamination import CONTAMINATION, find_contamination, run_contamination
from support import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    con = duckdb.connect()
    for t in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    got = rows_of_spark(run_contamination(spark, path))
    assert_same_rows(got, rows_of_sql(con, CONTAMINATION))
    assert any(r[-1] for r in got)


def plain(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = (text or "").lower().split(), set(), set()
    for name, item in items:
        asked = (item or "").lower().split()
        n = min(window, len(asked))
        for k in range(len(asked) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == asked[k : k + n]:
                    hit |= set(range(at, at + n))
                    found |= {name} - {None}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("item_block", [1 << 20, 40])
def test_few_words_equal_a_plain_search(spark, item_block):
    """Overlapping windows, repeated and short items, in one block of items and in many."""
    draw = random.Random(2)
    some = lambda least, most: " ".join(draw.choices(["aa", "Bb", "c", "d"], k=draw.randint(least, most)))
    items = [(f"i{k}", some(1, 9)) for k in range(12)] + [("i0", "aa c aa"), (None, "d d d d"), ("n", None), ("e", " ")]  # made up
    texts = [(k, some(0, 40)) for k in range(150)] + [(150, None), (None, "aa bb c"), (None, "aa bb c"), (151, "d " * 30_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS hit", "2 AS items")
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = [tuple(r) for r in find_contamination(docs, asked, window=4, item_block=item_block).collect()]
    want = [(name, *(plain(text, items, 4) if name != 151 else (30_000, 30_000, None))) for name, text in texts]
    assert sorted((r[:3] if r[0] == 151 else r for r in got), key=repr) == sorted((r[:3] if r[0] == 151 else r for r in want), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert find_contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in find_contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 2, 1, ["1"])]
