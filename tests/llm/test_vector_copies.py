"""Links and components against all pairs."""

from __future__ import annotations

import numpy as np
from conftest import data_root

from quarry.llm.vector_copies import bits_for, link_vectors, tables_needed


def expected(rows) -> list[tuple]:
    ids = [r[0] for r in rows]
    x = np.full((len(rows), 64), np.nan)
    for k, (_, e, label) in enumerate(rows):
        if e is not None and len(e) == 64 and label is not None:
            x[k] = [np.nan if v is None else v for v in e]
    with np.errstate(all="ignore"):
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        labels = np.array([-1 if r[2] is None else r[2] for r in rows])
        linked = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    least = np.array(ids)
    while True:
        near = np.minimum(least, np.where(linked, least[None, :], least.max()).min(axis=1))
        if (near == least).all():
            return sorted((i, int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), least))
        least = near


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    # Made-up vectors: 300 near copies of one, exact copies, and ones that can't be compared.
    near = [(10_000 + i, (centre + rng.standard_normal(64) * 0.1).tolist(), 1) for i in range(300)]
    odd = [(20_000 + i, e, 1) for i, e in enumerate([None, [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64, [], centre.tolist()])]
    odd += [(20_100, centre.tolist(), None), (20_101, centre.tolist(), 2), (20_102, centre.tolist(), 1), (20_103, (2 * centre).tolist(), 1)]
    for folder, block, bits in (("sf0.01", 512, None), ("odd", 50, 16)):
        table = spark.read.parquet(f"{data_root()}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
        table = table.unionByName(spark.createDataFrame(near + odd, table.schema))
        got = sorted(map(tuple, link_vectors(table, block=block, bits=bits).collect()))
        assert got == expected([tuple(r) for r in table.collect()])
    assert link_vectors(table.limit(0)).collect() == []


def test_compared_vectors_stay_level_as_a_label_grows():
    """Unrelated vectors that one vector meets in all tables, however many there are."""
    met = [tables_needed(0.98, bits_for(n), 1e-5) * n / 2 ** bits_for(n) for n in (10**5, 10**7, 10**9)]
    assert max(met) < 5 * min(met)
