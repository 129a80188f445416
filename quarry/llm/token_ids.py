"""Encoding whole texts to token ids, and decoding them again, with reuse of what documents share.

Texts are cut into chunks where a rolling hash of the last bytes says so, so
documents that share a passage share its chunks wherever it stands in them.
A chunk is encoded once by each worker that remembers it.  A cut can fall
inside a word: the words around each join are encoded again as they stand in
the text, over a wider window until its ends agree with what the chunks on
both sides have.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import documents
from quarry.llm.words import BLOCK, block_powers, byte_values, text_bytes

#: Bytes under the rolling hash, and the mean length of a chunk as a power of two.
WINDOW, MEAN_BITS = 16, 11
#: Chunks and words a worker remembers; only shorter words than ``SHORT`` bytes are.
CHUNKS, WORDS, SHORT = 3_000, 600_000, 64
#: Rows returned to Spark at once.
ROWS = 500


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after each window of bytes whose hash starts with ``MEAN_BITS`` zero bits."""
    ahead, back = block_powers()
    found = []
    for start in range(0, len(data), BLOCK):
        seen = data[max(0, start - WINDOW) : start + BLOCK]
        sums = np.cumsum(byte_values()[seen] * ahead[: len(seen)], dtype=np.uint64)
        rolled = (sums[WINDOW:] - sums[:-WINDOW]) * back[: max(0, len(seen) - WINDOW)]
        at = np.flatnonzero(rolled >> np.uint64(64 - MEAN_BITS) == 0)
        found.append(at + WINDOW + 1 + max(0, start - WINDOW))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


class Chunk(NamedTuple):
    head: bytes  # what stands before the first blank, perhaps the end of a word
    first: bytes
    ids: bytes  # of the whole words, from the first to the last
    last: bytes
    tail: bytes  # what stands after the last blank


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops blanks, lowers letters and sets a blank between decoded tokens.

    Token ids are held as bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.spellings = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.joins: dict[tuple[bytes, bytes, bytes], bytes] = {}
        self.chunks: dict[bytes, Chunk] = {}
        one, two, both = self._whole([b"one", b"two", b"One TWO"])
        if both != one + two or self.decoded(both) != self.tokenizer.decode(self.listed(both), skip_special_tokens=False):
            raise ValueError("this tokenizer doesn't treat words between blanks apart")

    @staticmethod
    def listed(ids: bytes) -> list[int]:
        return np.frombuffer(ids, dtype="<u4").tolist()

    def decoded(self, ids: bytes) -> str:
        return " ".join(map(self.spellings.__getitem__, self.listed(ids)))

    def ids(self, text: bytes) -> bytes:
        """The ids of a whole text, exactly as the tokenizer itself gives them."""
        if b"<|" not in text:  # special tokens are written with it, and only as they are spelled
            text = text.lower()
        ends = chunk_ends(np.frombuffer(text, dtype=np.uint8)).tolist()
        parts: list[bytes] = []
        before, open_word = b"", bytearray()
        for start, end in zip([0, *ends], [*ends, len(text)], strict=True):
            chunk = text[start:end]
            found = self.chunks.get(chunk) or self._chunk(chunk)
            if found is None:  # no blank: a piece of a longer word
                open_word += chunk
                continue
            joint = self._across(before, bytes(open_word + found.head), found.first)
            if joint is None:
                return self._whole([text])[0]
            parts += [joint, found.ids]
            before, open_word = found.last, bytearray(found.tail)
        joint = self._across(before, bytes(open_word), b"")
        return self._whole([text])[0] if joint is None else b"".join([*parts, joint])

    def _across(self, before: bytes, word: bytes, after: bytes) -> bytes | None:
        """The ids of a word that lies across a join, encoded together with the words beside it.

        None if the window doesn't start and end with the ids that the words
        beside it have in their chunks: then only the whole text can tell.
        """
        if not word:
            return b""
        parts = (before, word, after)  # the same words can be parted in other ways elsewhere
        found = self.joins.get(parts)
        if found is None:
            window = b" ".join([w for w in parts if w])
            ids = self._whole([window])[0]
            head, tail = self._spelled([before] * bool(before)), self._spelled([after] * bool(after))
            if not (ids.startswith(head) and ids[len(head) :].endswith(tail)):
                return None
            found = ids[len(head) : len(ids) - len(tail)]
            if len(self.joins) < WORDS // 8 and len(window) <= 3 * SHORT:
                self.joins[parts] = found
        return found

    def _chunk(self, chunk: bytes) -> Chunk | None:
        words = chunk.split()
        starts, ends = chunk[:1].isspace(), chunk[-1:].isspace()
        if len(words) == 1 and not starts and not ends:
            return None
        head = b"" if starts or not words else words.pop(0)
        tail = b"" if ends or not words else words.pop()
        sides = (words[0], words[-1]) if words else (b"", b"")
        found = Chunk(head, sides[0], self._spelled(words), sides[1], tail)
        if len(self.chunks) >= CHUNKS:
            self.chunks.clear()
        if len(chunk) <= 8 << MEAN_BITS:
            self.chunks[chunk] = found
        return found

    def _spelled(self, words: list[bytes]) -> bytes:
        """The ids of words between blanks; each distinct word is encoded once while there is room to remember it."""
        found = list(map(self.words.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found, strict=True) if ids is None})
            learnt = dict(zip(new, self._whole(new), strict=True))
            if len(self.words) < WORDS:
                self.words |= {w: ids for w, ids in learnt.items() if len(w) <= SHORT}
            found = [learnt[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        return b"".join(found)

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` for every row of ``docs``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` the text they decode to.  Both equal what the tokenizer gives
    for the whole text without special tokens added.  Null and empty texts have no
    tokens.  Repeated rows are encoded each; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path)
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            for first in range(0, batch.num_rows, ROWS):
                rows = range(first, min(first + ROWS, batch.num_rows))
                found = [encoder.ids(data[at[i] : at[i + 1]].tobytes()) for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(rows)),
                        pa.array([len(ids) // 4 for ids in found], pa.int64()),
                        pa.array(found, pa.binary()),
                        pa.array(map(encoder.decoded, found), pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids binary, decoded string")


def run_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests stand for the ids and the decoded texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(documents(spark, data_dir), path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
