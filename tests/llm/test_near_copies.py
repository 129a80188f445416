"""Groups of near copies against all pairs of full sets."""

from __future__ import annotations

import random
import re

import numpy as np
from conftest import data_root

from quarry.llm.near_copies import BANDS, ROWS, group_near_copies, likely_similarity, registers


def word_runs(text: str | None, length: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    n = min(length, len(words))
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def expected(rows, length: int) -> list[tuple]:
    sets = [word_runs(t, length) for _, t in rows]
    holders: dict = {}
    for k, s in enumerate(sets):
        for run in s:
            holders.setdefault(run, []).append(k)
    root = list(range(len(rows)))

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for near in {tuple(h) for h in holders.values() if len(h) > 1}:
        for x in near:
            for y in near:
                if x < y and find(x) != find(y):
                    both = len(sets[x] & sets[y])
                    if 100 * both >= 80 * (len(sets[x]) + len(sets[y]) - both):
                        root[find(y)] = find(x)
    least: dict = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return sorted((i, len(s), least[find(k)], i == least[find(k)]) for k, ((i, _), s) in enumerate(zip(rows, sets)))


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    base = [word() for _ in range(200)]
    odd = [(-1, None), (-2, ""), (-3, "one two"), (-4, "ONE\ttwo"), (-5, "one two three"), (-6, " ")]
    # Made-up texts: near copies of one text, a chain whose ends differ, and a passage that unlike texts share.
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(200)] = word()
        odd.append((10_000 + i, " ".join(copy)))
    for i in range(12):
        base = base[5:] + [word() for _ in range(5)]
        odd.append((20_000 + i, " ".join(base)))
    odd += [(30_000 + i, " ".join(base[:60] + [word() for _ in range(60)])) for i in range(60)]
    for folder, length in (("sf0.001", 4), ("odd", 5)):
        docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("doc_id", "text")
        docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
        rows = [tuple(r) for r in docs.collect()]
        got = sorted(map(tuple, group_near_copies(docs, length).collect()))
        assert got == expected(rows, length)
    assert group_near_copies(docs.limit(0)).collect() == []
    twice = spark.createDataFrame([(7, "a b c d e f", 1), (7, "a b c d e f", 2), (None, "a b c d e f", 3)], "doc_id long, text string, size int")
    assert sorted(tuple(r)[2:] for r in group_near_copies(twice).collect()) == [(7, False), (7, True), (7, True)]


def test_likelihood_is_close():
    rng = np.random.default_rng(1)
    for share in (0.5, 0.8, 0.95):
        pairs = []
        for _ in range(40):
            hashes = rng.integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2)
            cut = int(1000 * (1 - share) / 2)
            pairs.append((registers(hashes[: 1000 - cut]), registers(hashes[cut:])))
        sizes = np.full(40, 1000 - cut)
        found = likely_similarity(np.stack([a for a, _ in pairs]), np.stack([b for _, b in pairs]), sizes, sizes)
        assert np.abs(found - share).max() < 5 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5
        assert abs(found.mean() - share) < 0.02
