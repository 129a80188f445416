"""Turn raw documents into a deduplicated, mixed and encoded training corpus, stage by stage.

A stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All stages but
the last return the columns of ``docs``.  What a stage returns is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.exact_copies import mark_copies
from quarry.llm.languages import language, learn_languages
from quarry.llm.mixing import mixed_documents
from quarry.llm.near_copies import group_near_copies
from quarry.llm.storage import documents, stored
from quarry.llm.token_ids import encode
from quarry.operators.columns import with_computed_once

#: A text is rejected below this part of the smallest score among the texts the network has learnt from.
SURE = 0.9


def _without(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` without those whose id is marked as not kept; a row without an id stays."""
    return docs.join(marked.filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without a language, and fill in a missing ``lang``.

    Null and empty texts and those without a letter go, and texts that the network places far less
    surely than any text it has learnt from.  It learns from the documents that have a ``lang``; if none has, the others stay.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    net = learn_languages(docs)
    if net is None:
        return lettered
    whole = lettered.select(F.struct(*docs.columns).alias("doc"))
    judged = with_computed_once(whole, {"found": language(F.col("doc.text"), net)}).filter(F.col("found.score") >= SURE * net.least)
    filled = {"lang": F.coalesce("doc.lang", "found.lang").alias("lang")}
    return judged.select(*[filled.get(c, F.col("doc")[c].alias(c)) for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; a row that repeats another's id and text goes too."""
    left = _without(docs, mark_copies(docs)).select(F.struct(*docs.columns).alias("doc"))
    once = Window.partitionBy("doc.doc_id", F.xxhash64("doc.text")).orderBy("doc.doc_id")
    return left.withColumn("place", F.row_number().over(once)).filter("place = 1").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: runs of five words, a similarity of 0.8 or more."""
    return _without(docs, group_near_copies(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; each row is a stretch of a document as the mix takes it."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every stretch, and the text they decode to; the tokenizer lies in ``$TOKENIZER_DIR``."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
