"""The stages keep clean documents, drop copies and handle odd tables."""

from __future__ import annotations

from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

KINDS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def test_stages_on_made_up_documents(spark):
    plain = [(i, " ".join(f"word{i}x{k}" for k in range(40)), "en" if i % 2 else "de", f"s{i % 3}", 1, None) for i in range(30)]
    copies = [(100, plain[0][1] + " ", "en", "s0", 1, "x"), (101, plain[1][1] + " more", "en", None, 1, None), plain[2]]
    empty = [(102, None, "en", "s1", 1, None), (103, "1 2 3", None, "s1", 1, None)]
    docs = spark.createDataFrame(plain + copies + empty + [(None, "a row without an id", None, None, None, None)], KINDS)
    kept = []
    for _, stage in pipeline.STAGES[:3]:
        docs = pipeline.stored(stage(spark, docs, ""))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        kept.append(sorted((r["doc_id"] for r in docs.collect()), key=str))
    everyone = [*range(30), 2, 100, 101, None]
    assert kept[0] == sorted(everyone, key=str)
    assert kept[1] == sorted([*range(1, 30), 100, 101, None], key=str)  # the longer text stays
    assert kept[2] == sorted([*range(1, 30), 100, None], key=str)
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert all(r["n_tokens"] > 0 for r in pipeline.encoded(spark, mixed, "").collect())


def test_texts_without_letters_go_also_without_labels(spark):
    # Made-up documents whose other columns bear names that a stage might use itself.
    rows = [(1, "words", None, "s", 1, "f"), (2, "12 3", None, "s", 1, "f"), (3, None, None, "s", 1, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string").withColumn("doc", F.lit(1)).withColumn("place", F.lit(9))
    assert [r["doc_id"] for r in pipeline.known_languages(spark, docs, "").collect()] == [1]
    kept = pipeline.without_exact_copies(spark, pipeline.known_languages(spark, docs.withColumn("lang", F.lit("en")), ""), "")
    assert kept.collect() == [(1, "words", "en", "s", 1, "f", 1, 9)]


def test_whole_run_and_empty_tables(spark):
    assert pipeline.run(spark, f"{data_root()}/sf0.001").count() > 0
    docs = spark.createDataFrame([], KINDS)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
