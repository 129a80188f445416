"""Token counts of whole texts under a SentencePiece BPE model.

A text is split only where no token can cross, before a blank that follows
another character than a blank or the model's own mark for one, so the counts of its segments add up to the count of the
text.  Segments are encoded in batches of about equal size in bytes, each
distinct one once; Spark gets back lengths only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import documents

#: Characters of text whose segments are encoded together.
BATCH = 1 << 20
#: Segments remembered by a worker between batches, and the longest that is.
KNOWN, SHORT = 400_000, 64

_CUT = re.compile("(?<=[^ ▁]) ")


def _parts(texts: Iterator[str | None]) -> Iterator[tuple[int, str]]:
    """Every non-empty text with its number, long ones in parts of about ``BATCH`` characters."""
    for row, text in enumerate(texts):
        start = 0
        while text and (cut := _CUT.search(text, start + BATCH)):
            yield row, text[start : cut.start()]
            start = cut.end()
        if text:
            yield row, text[start:]


class SegmentCounter:
    """Counts tokens of texts by adding up the counts of their segments."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_path)
        if any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in range(self.model.get_piece_size())):
            raise ValueError("tokens of this model can cross a blank between words")
        self.known = {"": 1}  # the model sets a blank before each text but the empty one

    def counts(self, texts: list[str | None]) -> list[int]:
        totals = [0] * len(texts)
        held: list[tuple[int, list[str]]] = []
        size = 0
        for row, part in _parts(texts):
            held.append((row, _CUT.split(part)))
            size += len(part)
            if size >= BATCH:
                self._add(held, totals)
                held, size = [], 0
        self._add(held, totals)
        return totals

    def _add(self, held: list[tuple[int, list[str]]], totals: list[int]) -> None:
        new = list({s for _, segments in held for s in segments if s not in self.known})
        learnt = dict(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
        self.known |= learnt
        for row, segments in held:
            totals[row] += sum(map(self.known.__getitem__, segments))
        for segment in learnt if len(self.known) > KNOWN else [s for s in learnt if len(s) > SHORT]:
            del self.known[segment]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``model_path`` names a SentencePiece BPE model that every executor can
    open.  Null and empty texts have no bytes and no tokens.  Repeated rows are counted
    each; other columns play no part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SegmentCounter(model_path)
        for batch in batches:
            found = pa.array(counter.counts(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents."""
    return count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
