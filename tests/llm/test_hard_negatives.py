"""Integer products, and mined negatives against a plain search over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.hard_negatives import inner_products, mine_hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 100, 129), (200, 33, 65)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(1)
    m, k, n = shape
    a, b = rng.integers(-(2**28), 2**28, (m, k)), rng.integers(-(2**28), 2**28, (n, k))
    assert np.array_equal(inner_products(a, b), a @ b.T)


def plain(rows: list[tuple]) -> list[tuple]:
    known = {}
    for i, label, e in rows:
        if i is not None and label is not None and e is not None and all(x is not None and math.isfinite(x) for x in e):
            row = (label, [math.floor(256 * x) for x in e])
            known[i] = min(known.get(i, row), row)
    found = []
    for i, (label, v) in known.items():
        if i % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), j, other == label) for j, (other, w) in known.items() if j != i)
        for p, j, _ in [s for s in scores if s[2]][:5]:
            near = [(s, k) for s, k, same in scores if not same and -50 * p <= -100 * s <= -95 * p]
            found += [(i, j, r + 1, k, -p, -s) for r, (s, k) in enumerate(near[:3])]
    return sorted(found)


@pytest.mark.parametrize("block", [2048, 30])
def test_equals_a_plain_search(spark, block):
    """Few different vectors, so that scores tie; vectors of other lengths, odd ones and repeated rows."""
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), (rng.integers(-1, 3, 6) / 4).tolist()) for i in range(200)]  # made up
    rows += [(200, 1, [0.5]), (205, 1, []), (210, 2, [1.0, 1.0, 1.0]), rows[0], (5, 2, [0.25] * 6), (None, 1, [1.0])]
    rows += [(215, None, [1.0]), (220, 1, None), (225, 1, [None, 1.0]), (230, 1, [float("nan")]), (235, 1, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 AS id", "2 AS anchor", "3 AS x")
    anchors = F.col("vec_id") % 5 == 0
    assert sorted(map(tuple, mine_hard_negatives(table, anchors, block=block).collect())) == plain(rows)
    assert mine_hard_negatives(table.limit(0), anchors).collect() == []
    assert mine_hard_negatives(table, F.lit(False)).collect() == []
