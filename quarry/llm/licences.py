"""Licence scans of whole texts with a positional index of rare licence words.

The corpus tells how rare each licence word is.  Every place of the rarest words
of each notice's key phrase is looked up in an index of the notices' words and
their positions.  Places that agree on where a notice would start make a candidate,
which counts if the key phrase stands there word for word, so no standing
key phrase is missed, however many notices a text holds.  Plain
name phrases are found beside that, wherever their words follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import documents
from quarry.llm.words import letters_and_digits, text_bytes, word_hashes

#: Names that show a licence wherever they stand, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Notice(NamedTuple):
    label: str
    text: str
    key: str  # the part that must stand word for word


#: Passages that show a licence: its title, the header it asks for in files, or a sentence of its own.
NOTICES = [
    Notice("agpl-3.0", "gnu affero general public license version 3", "gnu affero general public license version 3"),
    Notice("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license",
           "gnu affero general public license as published by the free software foundation either version 3 of the license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", "source and binary forms with or without modification"),
    Notice("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
           "retain the above copyright notice this list of conditions"),
    Notice("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0"),
    Notice("epl-1.0", "eclipse public license version 1 0", "eclipse public license version 1 0"),
    Notice("epl-1.0", "under the terms of the eclipse public license v 1 0", "eclipse public license v 1 0"),
    Notice("epl-1.0", "under the terms of the eclipse public license v1 0", "eclipse public license v1 0"),
    Notice("epl-2.0", "eclipse public license version 2 0", "eclipse public license version 2 0"),
    Notice("epl-2.0", "under the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    Notice("epl-2.0", "eclipse public license 2 0", "eclipse public license 2 0"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
           "gnu general public license as published by the free software foundation either version 2 of the license"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
           "gnu general public license as published by the free software foundation either version 3 of the license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted", "with or without fee is hereby granted"),
    Notice("lgpl-2.1", "gnu lesser general public license version 2 1", "gnu lesser general public license version 2 1"),
    Notice("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license",
           "gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    Notice("lgpl-3.0", "gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    Notice("lgpl-3.0", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license",
           "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files", "hereby granted free of charge to any person"),
    Notice("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
           "permission notice shall be included in all copies or substantial portions"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license v 2 0"),
    Notice("mpl-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
]


def _hashed(text: str) -> np.ndarray:
    return word_hashes(*text_bytes(pa.array([text])), letters_and_digits())[0]


def _standing(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` follow each other."""
    if len(words) < len(phrase):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


class Index:
    """The notices' words and the positions of their key phrases."""

    def __init__(self, notices: list[Notice]):
        self.notices = [(n.label, _hashed(n.text), _hashed(n.key)) for n in notices]
        self.keys_at = [int(_standing(text, key)[0]) for _, text, key in self.notices]
        self.words = np.unique(np.concatenate([text for _, text, _ in self.notices]))

    def numbered(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of licence words in a text, and each one's number in the index."""
        k = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.flatnonzero(self.words[k] == words)
        return at, k[at]

    def rarest(self, rarity: np.ndarray, votes: int) -> list[list[tuple[int, int]]]:
        """For each notice the numbers and places of the ``votes`` rarest words of its key phrase, rarest first."""
        found = []
        for (_, _, key), first in zip(self.notices, self.keys_at, strict=True):
            number = np.searchsorted(self.words, key)
            places = np.argsort(-rarity[number], kind="stable")[:votes]
            found.append([(int(number[p]), first + int(p)) for p in places])
        return found

    def found(self, words: np.ndarray, at: np.ndarray, number: np.ndarray, rarest: list[list[tuple[int, int]]]) -> dict[str, float]:
        """Labels of the notices in a text, with the share of the notice's words in their place."""
        places = {w: at[number == w] for w in {w for looked_up in rarest for w, _ in looked_up}}
        labels: dict[str, float] = {}
        for (label, text, key), key_at, looked_up in zip(self.notices, self.keys_at, rarest, strict=True):
            starts = None
            for w, place in looked_up:
                own = places[w] - place
                starts = own if starts is None else np.intersect1d(starts, own, assume_unique=True)
                if not len(starts):
                    break
            for start in starts:
                first = start + key_at
                if first >= 0 and np.array_equal(words[first : first + len(key)], key):
                    own = words[max(0, start) : start + len(text)]
                    share = float(np.mean(own == text[max(0, -start) :][: len(own)])) * len(own) / len(text)
                    labels[label] = max(share, labels.get(label, 0.0))
        return labels


def word_rarity(docs: DataFrame, index: Index) -> np.ndarray:
    """Inverse document frequency of each word of the index over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(index.words) + 1, dtype=np.int64)
        for batch in batches:
            words, first = word_hashes(*text_bytes(batch.column(0)), letters_and_digits())
            at, number = index.numbered(words)
            row = np.searchsorted(first, at, side="right")
            pairs = np.unique(row * len(index.words) + number)
            holding[:-1] += np.bincount(pairs % len(index.words), minlength=len(index.words))
            holding[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holding))), pa.array(holding)], ["word", "docs"])

    total = np.zeros(len(index.words) + 1)
    counted = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs"))
    for word, n in counted.collect():  # one row per word of the index
        total[word] = n
    return np.log((1 + total[-1]) / (1 + total[:-1]))


RESULT = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def scan_licences(
    docs: DataFrame, notices: list[Notice] = NOTICES, names: dict[str, str] = NAMES, votes: int = 3
) -> DataFrame:
    """What each row of ``docs`` says about licences.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of name phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, or
    null), ``base_labels`` (of the phrases), ``labels`` (of phrases and notices) and ``score``:
    1 with a phrase, else the largest share of a notice found in place.
    ``votes`` is how many of the rarest words of a notice's key phrase are looked up
    and must agree on its start.  Null and empty texts have no
    words; repeated rows are scanned each; other columns play no part.
    """
    index = Index(notices)
    phrases = [(_hashed(name), label) for name, label in names.items()]
    rarest = index.rarest(word_rarity(docs, index), votes)

    def scanned(words: np.ndarray, at: np.ndarray, number: np.ndarray) -> tuple:
        places = [(_standing(words, phrase), label) for phrase, label in phrases]
        starts = np.concatenate([p for p, _ in places]) if places else np.zeros(0)
        base = {label for p, label in places if len(p)}
        more = index.found(words, at, number, rarest)
        score = 1.0 if base else max(more.values(), default=0.0)
        first, last = (int(starts.min()), int(starts.max())) if len(starts) else (None, None)
        return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(base | more.keys())), score

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(*text_bytes(batch.column(1)), letters_and_digits())
            at, number = index.numbered(words)
            cut = np.searchsorted(at, first)
            rows = [
                scanned(words[a:b], at[i:j] - a, number[i:j])
                for a, b, i, j in zip(first[:-1], first[1:], cut[:-1], cut[1:], strict=True)
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RESULT.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *RESULT])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
    schema += "last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for licences."""
    return scan_licences(documents(spark, data_dir))
