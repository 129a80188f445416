"""Sales typed more than once, against a comparison of all entries with each other."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import duckdb
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.similar import rare_runs, similar_pairs
from quarry.plans import housing
from quarry.sources import read_table
from quarry.sources.tables import SALE_ENTRIES


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    least = {i: i for i in ids}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {i: root(i) for i in ids}


def expected(rows: list) -> list[tuple]:
    plain = lambda t: re.sub(r"\s+", " ", (t or "").lower()).strip()
    con = duckdb.connect()
    con.execute("CREATE TABLE e (id BIGINT, a VARCHAR, b VARCHAR, d TIMESTAMP)")
    con.executemany("INSERT INTO e VALUES (?, ?, ?, ?)", [(r["entry_id"], plain(r["property_address"]), plain(r["buyer_name"]), r["sale_date"]) for r in rows])
    # DuckDB counts edits of bytes, so letters beyond ASCII are replaced by one byte each for the comparison.
    links = con.execute("""
        WITH t AS (SELECT id, regexp_replace(a, '[^ -~]', '~', 'g') AS a, regexp_replace(b, '[^ -~]', '~', 'g') AS b, d FROM e WHERE a <> '' AND b <> '')
        SELECT x.id, y.id FROM t x JOIN t y ON x.id < y.id AND abs(date_diff('day', x.d, y.d)) <= 31
        WHERE abs(length(x.a) - length(y.a)) <= 2 AND levenshtein(x.b, y.b) <= 2 AND levenshtein(x.a, y.a) <= 2
    """).fetchall()
    sale = components([r["entry_id"] for r in rows], links)
    counts = {s: list(sale.values()).count(s) for s in set(sale.values())}
    return sorted((i, s, counts[s]) for i, s in sale.items())


def test_equals_all_pairs(spark, sf001, odd):
    for path in (sf001, odd):
        entries = read_table(spark, path, "sale_entries")
        got = sorted(map(tuple, housing.run_repeated_sale_entries(spark, path).collect()))
        assert got == expected(entries.collect())
        assert any(r[2] > 1 for r in got)


def test_short_and_blank_texts_equal_all_pairs(spark):
    draw, start = random.Random(7), datetime(2015, 1, 1)
    some = lambda: draw.choice([None, " ", *("".join(draw.choices("ab C", k=draw.randint(1, 9))) for _ in range(20))])  # made up
    rows = [(i, None, some(), some(), start + timedelta(draw.randint(0, 90)), 1.0) for i in range(250)]
    entries = spark.createDataFrame(rows, SALE_ENTRIES)
    got = sorted(map(tuple, housing.repeated_sale_entries(entries).collect()))
    assert got == expected(entries.collect())
    assert housing.repeated_sale_entries(entries.limit(0)).collect() == []


def test_a_common_text_brings_no_rows_together(spark):
    """All rows have the same buyer; rows are only paired where their addresses share a rare run as well."""
    rows = spark.range(2000).select("id", F.md5(F.col("id").cast("string")).alias("address"), F.lit("one buyer of all").alias("buyer"))
    runs = rare_runs(rows, "address", 2, 3)
    assert runs.filter(F.size("runs") != 7).count() == 0
    assert similar_pairs(rows, ["address", "buyer"], 2).collect() == []


def test_rows_out_of_reach_never_meet(spark):
    """Equal texts at places 0, 7, 14, …: pairs within reach are found, also where a stretch of places ends."""
    rows = spark.range(300).select("id", F.lit("one address").alias("address"), (F.col("id") * 7 - 500).alias("day"))
    got = {tuple(r) for r in similar_pairs(rows, ["address"], 2, near=("day", 15)).collect()}
    assert got == {(a, b) for a in range(300) for b in (a + 1, a + 2) if b < 300}
    assert similar_pairs(rows.withColumn("day", F.col("day") * 100), ["address"], 2, near=("day", 15)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(139, 200), (300, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = components([i for i in {*sum(links, ())} if i != 300], links[:-1])
    assert got == want
