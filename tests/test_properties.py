"""Properties on generated data: baskets match itertools, correlations match pandas,
ranks match a sort, and results do not depend on how rows are partitioned."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators.cleaning import keep_first_copy
from quarry.operators.ranking import competition_rank, ordered_positions
from quarry.operators.stats import correlations, pearson_pairs

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated baskets: each is a list of product names, in line order.
baskets_strategy = st.lists(st.lists(st.sampled_from(["A", "B", "C", "D"]), min_size=1, max_size=6), min_size=1, max_size=8)


def _lines(spark, baskets, partitions):
    rows = [(order, "f", line, item) for order, items in enumerate(baskets) for line, item in enumerate(items)]
    df = spark.createDataFrame(rows, "order_id long, source_file string, line_no long, product string")
    return df.repartition(partitions)


@SETTINGS
@given(baskets=baskets_strategy, partitions=st.integers(1, 5))
def test_combination_counts_match_itertools(spark, baskets, partitions):
    lines = B.basket_lines(_lines(spark, baskets, partitions), "order_id")
    order = ["source_file", "line_no"]
    multi = [b for b in baskets if len(b) >= 2]
    pairs = Counter(p for b in multi for p in combinations(b, 2))
    triples = Counter(t for b in multi for t in combinations(b, 3))
    canon = Counter(p for b in multi for p in combinations(sorted(set(b)), 2))
    got_pairs = {(r[0], r[1]): r[2] for r in B.ordered_pair_counts(lines, "order_id", "product", order).collect()}
    got_triples = {(r[0], r[1], r[2]): r[3] for r in B.ordered_triple_counts(lines, "order_id", "product", order).collect()}
    got_canon = {(r[0], r[1]): r[2] for r in B.unordered_pair_counts(lines, "order_id", "product").collect()}
    assert got_pairs == dict(pairs)
    assert got_triples == dict(triples)
    assert got_canon == dict(canon)


values = st.one_of(st.none(), st.integers(-50, 50).map(float))


@SETTINGS
@given(rows=st.lists(st.tuples(values, values, values), min_size=0, max_size=25), partitions=st.integers(1, 4))
def test_correlations_match_pandas(spark, rows, partitions):
    df = spark.createDataFrame(rows, "x double, y double, z double").repartition(partitions)
    got = {(r.col_a, r.col_b): r.r for r in pearson_pairs(df, [("x", "y"), ("x", "z"), ("y", "z")]).collect()}
    frame = pd.DataFrame(rows, columns=["x", "y", "z"], dtype="float64")
    for (a, b), r in got.items():
        both = frame[[a, b]].dropna()
        constant = len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2
        if constant:
            assert r is None
        else:
            assert r == pytest.approx(both[a].corr(both[b]), abs=1e-9)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["g", "h", None]), st.integers(0, 9)), min_size=1, max_size=40),
    partitions=st.integers(1, 5),
)
def test_positions_and_ranks_match_a_sort(spark, rows, partitions):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v long, id long").repartition(partitions)
    got = {r.id: r._position for r in ordered_positions(df, ["g"], [F.col("v").asc(), F.col("id").asc()], num_slices=3).collect()}
    want = {}
    for group in {g for g, _ in rows}:
        members = sorted((v, i) for i, (g, v) in enumerate(rows) if g == group)
        want.update({i: pos + 1 for pos, (_, i) in enumerate(members)})
    assert got == want
    ranks = {r.id: r.rank for r in competition_rank(df, "v", "rank", group_cols=["g"]).collect()}
    for i, (g, v) in enumerate(rows):
        assert ranks[i] == 1 + sum(1 for gg, vv in rows if gg == g and vv > v)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 3)), min_size=1, max_size=30))
def test_keep_first_copy_is_idempotent(spark, rows):
    df = spark.createDataFrame([(v, k, i) for i, (v, k) in enumerate(rows)], "v string, k long, pos long")
    once = keep_first_copy(df, ["v", "k"], ["pos"])
    twice = keep_first_copy(once, ["v", "k"], ["pos"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    firsts = {}
    for i, (v, k) in enumerate(rows):
        firsts.setdefault((v, k), i)
    assert sorted(r.pos for r in once.collect()) == sorted(firsts.values())


def test_correlations_with_missing_values_equal_pandas(spark):
    """Far from 0, with columns that are constant, empty, or constant where the other is present."""
    rng = np.random.default_rng(8)
    frame = pd.DataFrame(rng.normal(1e9, 1e3, (500, 4)), columns=["b", "a", "d", "c"])
    frame["d"] += frame["a"]
    frame = frame.mask(rng.random(frame.shape) < 0.3)
    frame["same"], frame["none"] = 0.1, np.nan
    frame["half"] = np.where(frame["a"].isna(), rng.random(500), 0.3)
    rows = [tuple(None if pd.isna(x) else float(x) for x in r) for r in frame.itertuples(index=False)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in frame))
    want, cols = frame.drop(columns="half").corr(), sorted(frame)
    got = {(r["col_a"], r["col_b"]): (r["r"], r["n"]) for r in correlations(table, list(frame)).collect()}
    assert len(got) == len(cols) * (len(cols) + 1) // 2
    for (x, y), (r, n) in got.items():
        assert n == int((frame[x].notna() & frame[y].notna()).sum())
        if "half" not in (x, y):
            constant = {"same", "none"} & {x, y}
            assert r is None if constant else abs(r - want.loc[x, y]) < 1e-9
    assert got["a", "half"][0] is None and got["half", "half"][0] == 1.0
    assert {r["r"] for r in correlations(table.limit(0), ["a", "b"]).collect()} == {None}
