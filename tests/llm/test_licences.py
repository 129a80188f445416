"""Name phrases against a regular-expression count, notices in made-up files."""

from __future__ import annotations

import re

from conftest import data_root

from quarry.llm.licences import NAMES, NOTICES, scan_licences


def expected(doc_id, text) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts, labels = [], set()
    for name, label in NAMES.items():
        phrase = name.split()
        own = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        starts += own
        labels |= {label} if own else set()
    return doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_equal_a_plain_search(spark):
    docs = spark.read.parquet(f"{data_root()}/odd/documents.parquet").select("doc_id", "text")
    # Made-up texts: names cut by a document's end, odd blanks and cases, one very long text.
    odd = [(-1, "the MIT"), (-2, "license CC-BY cc_by, Apache\nLicense"), (-3, "é" * 10), (-4, "mit license " * 150_000), (None, None)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    got = sorted((tuple(r)[:6] for r in scan_licences(docs).collect()), key=repr)
    assert got == sorted((expected(*r) for r in docs.collect()), key=repr)


def test_notices_need_their_key_phrase(spark):
    filler = "some words of the file itself "
    rows = [(i, filler + n.text.upper().replace(" ", ", ") + ". " + filler) for i, n in enumerate(NOTICES)]
    rows += [(100, filler * 50), (101, "permission is hereby granted to any person obtaining a copy of this software"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS labels")
    found = {r["doc_id"]: r for r in scan_licences(docs).collect()}
    for i, n in enumerate(NOTICES):
        assert n.label in found[i]["labels"].split(","), n
        assert found[i]["score"] == 1.0
    assert [found[i]["labels"] for i in (100, 101, 102)] == ["", "", ""]
    assert scan_licences(docs.limit(0)).collect() == []


def test_every_notice_of_a_text_is_found(spark):
    # Made-up files: all notices in one text, and one notice among words that are rarer than its own.
    every = " some words between. ".join(n.text for n in NOTICES)
    mit = next(n for n in NOTICES if n.label == "mit")
    mentioned = "unencumbered mozilla gnu apache attribution commons redistribution and binary "
    rows = [(1, every), (2, mentioned + mit.text), *((i, mit.text) for i in range(3, 20))]
    found = {r["doc_id"]: r["labels"].split(",") for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {n.label for n in NOTICES} <= set(found[1])
    assert found[2] == ["mit"]


def test_related_licences_are_told_apart(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl,gpl-3.0",
        "GNU General Public License, version 2": "gpl,gpl-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "lgpl-3.0",
        "GNU Lesser General Public License\nVersion 2.1, February 1999": "lgpl-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "agpl-3.0",
        "Eclipse Public License version 2.0": "epl-2.0",
        "Eclipse Public License - v 1.0": "epl-1.0",
        "Mozilla Public License Version 2.0": "mpl-2.0",
        "Some Other Public License version 2": "",
        header.format("", 3): "gpl,gpl-3.0",
        header.format("", 2): "gpl,gpl-2.0",
        header.format("Lesser ", 3): "lgpl-3.0",
        header.format("Lesser ", "2.1"): "lgpl-2.1",
        header.format("Affero ", 3): "agpl-3.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licences(docs).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_names_are_found_without_any_other_licence_word(spark):
    rows = [(1, "CC BY"), (2, "Foto: CC BY-SA"), (3, "Foto")]  # made-up captions
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in scan_licences(docs).collect()) == [
        (1, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
        (2, 4, 1, 1, 1, "cc-by", "cc-by", 1.0),
        (3, 1, 0, None, None, "", "", 0.0),
    ]
