"""Accuracy on held-out texts, and texts without a language."""

from __future__ import annotations

import numpy as np
from conftest import data_root

from quarry.llm.languages import WIDTHS, WINDOW, cut_windows, identify_languages, is_held_out, learn_languages, train


def test_held_out_accuracy(spark):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("doc_id", "text", "lang")
        held = {r[0]: r[1] for r in docs.filter(is_held_out()).filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang").collect()}
        found = {r["doc_id"]: r for r in identify_languages(docs, docs.filter(~is_held_out())).collect()}
        right = [found[i]["lang_pred"] == lang for i, lang in held.items()]
        print(folder, np.mean(right), min(r["score"] for r in found.values() if r["lang_pred"] != "und"))
        assert np.mean(right) > 0.97
        assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_texts(spark):
    # Made-up texts, one far longer than a window; the columns' names clash with results.
    rows = [(1, None, "x", 1), (2, "123 !", None, 1), (3, "the and of " * 100_000, "en", 1), (None, "der die das", "de", 1), (None, "der die das", "de", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = identify_languages(docs, docs).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "en", "de", "de"]
    assert {r["lang_pred"] for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).collect() == []


def test_windows_hold_every_byte():
    data, at = np.arange(1, 601, dtype=np.int64).astype(np.uint8), np.array([0, 0, 10, 600])
    windows, text = cut_windows(data, at)
    assert text.tolist() == [1, 2, 2, 2] and windows.shape == (4, WINDOW)
    assert np.array_equal(windows[1:].ravel()[:590], data[10:])


def test_repeated_labelled_texts_and_rare_languages(spark):
    # Made-up texts: thousands of copies of one, and a language with a single text.
    rows = [(i, "the same text again and again", "en") for i in range(4000)] + [(5000, "ein anderer Text", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert learn_languages(docs.filter("lang = 'en'")).languages == ["en"]
    assert learn_languages(docs, most=1).languages == ["de", "en"]
    found = identify_languages(docs, docs).groupBy("lang_pred").count().collect()
    assert sorted(map(tuple, found)) == [("de", 1), ("en", 4000)]


def test_every_labelled_language_is_learnt(spark):
    rows = [(i, f"text number {i} of {k}", f"l{k:03}") for k in range(230) for i in range(2)]  # made up
    net = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=230)
    assert len(net.languages) == 230


def test_network_equals_a_plain_loop():
    rng = np.random.default_rng(5)
    windows = rng.integers(0, 256, (6, WINDOW)).astype(np.uint8)
    net = train(windows, np.array([0, 1, 2, 0, 1, 2]), ["a", "b", "c"], epochs=1)
    for window, got in zip(windows, net.shares(windows)):
        pooled = []
        for width, table in zip(WIDTHS, net.tables):
            for f in range(table.shape[2]):
                pooled.append(max(0.0, max(sum(float(table[k][window[p + k]][f]) for k in range(width)) for p in range(WINDOW - width + 1))))
        raw = [sum(x * float(w) for x, w in zip(pooled, net.weights[:, c])) + float(net.bias[c]) for c in range(3)]
        want = np.exp(np.array(raw) - max(raw))
        assert np.allclose(got, want / want.sum(), atol=1e-4)
