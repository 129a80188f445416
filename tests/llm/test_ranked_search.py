"""Ranked search against plain SQL over whole tables, and odd rows."""

from __future__ import annotations

import random

import pytest
from conftest import data_root

from quarry.llm import ranked_search
from quarry.llm.ranked_search import RANKED_SEARCH, run_ranked_search, search
from support import assert_same_rows, rows_of_spark, rows_of_sql


def duck(**tables):
    import duckdb

    con = duckdb.connect()
    for name, source in tables.items():
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {source}")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    con = duck(**{t: f"read_parquet('{path}/{t}.parquet')" for t in ("documents", "benchmark")})
    assert_same_rows(rows_of_spark(run_ranked_search(spark, path)), rows_of_sql(con, RANKED_SEARCH))


@pytest.mark.parametrize("entries", [40, 1 << 19])
def test_ties_repeats_and_blocks_equal_sql(spark, monkeypatch, entries):
    """Many equal scores over small blocks of documents and of items."""
    monkeypatch.setattr(ranked_search, "LIST_BLOCK", entries)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    draw = random.Random(4)
    words = ["alpha", "Beta", "gämma", "delta", "x1"]  # made-up texts of few words, so that scores tie
    texts = [(i, ", ".join(draw.choices(words, k=draw.randint(0, 4))) or None) for i in range(300)]
    texts.append((300, "alpha beta " * 20_000))
    items = [(k, " ".join(draw.choices([*words, "absent"], k=5))) for k in range(12)] + [(12, None), (13, "?!")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS tf")
    asked = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 AS doc_id", "2 AS item")
    frames = {"documents": docs.select("doc_id", "text").toPandas(), "benchmark": asked.select("item_id", "text").toPandas()}
    con = duck()
    for name, frame in frames.items():
        con.register(name, frame)
    want = rows_of_sql(con, RANKED_SEARCH)
    assert_same_rows(rows_of_spark(search(docs, asked, item_block=60)), want)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "one two"), (2, "one two"), (None, "one"), (3, None), (4, "three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one"), ("a", "one")], "item_id string, text string")
    found = sorted(map(tuple, search(docs, items).select("item_id", "rank", "doc_id").collect()))
    assert found == sorted([("a", 1, None), ("a", 2, 2), ("a", 3, 2)] * 2, key=lambda r: r[:2])
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
